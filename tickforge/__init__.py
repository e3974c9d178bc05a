"""tickforge: market-data and trading analytics on Spark DataFrames.

Order books are rebuilt from L2 feeds, bars and indicators are computed per
feed, order-manager and FIX logs are audited, and account polls are turned
into positions, wallets and alerts.  Every job takes DataFrames (or table
paths) in and returns a DataFrame, so Catalyst plans the whole pipeline.
"""

__version__ = "0.1.0"
