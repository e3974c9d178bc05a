"""Checked parsing of JSON texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_whole(text: str) -> Column:
    """The text's JSON value as VARIANT; NULL if the text isn't exactly one valid value.

    Spark's parsers stop at the end of the first value.  Inside brackets, anything that
    follows it is an error or a second element.
    """
    inside = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit("]"))), "$", "array<variant>")
    return F.when(F.size(inside) == 1, F.get(inside, F.lit(0)))
