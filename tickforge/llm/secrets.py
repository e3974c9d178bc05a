"""Secrets in texts: known forms, and strings that look random.

Assigned passwords, cloud access keys and long hexadecimal strings are always
reported.  On top of these come candidate strings without a known form: a window
slides over each, and its Shannon entropy is kept up to date from character
counts, one in and one out.  A window that reaches the limit of the string's
character class makes the string a secret, unless the allow-list knows it as
harmless: identifiers such as UUIDs, addresses, paths, and placeholder words.

Time grows in proportion to the text.  Null and empty texts have no spans.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession

from tickforge.llm.spans import Span, digest, find_spans

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
# Character classes from narrow to wide, and the least entropy in bits of a window that counts as random.
CLASSES = (
    ("digits", re.compile(r"[0-9]+"), math.inf),
    ("hexadecimal", re.compile(r"[0-9a-fA-F]+"), 3.0),
    ("letters", re.compile(r"[A-Za-z]+"), 4.1),
    ("one case", re.compile(r"[a-z0-9_=-]+|[A-Z0-9_=-]+"), 3.7),
    ("mixed", re.compile(r".+"), 3.8),
)
ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),  # UUID
    # Words in small, capital or capitalised letters, joined by signs.
    re.compile(r"([A-Z]?[a-z]+|[A-Z]+)([-_/=+]+([A-Z]?[a-z]+|[A-Z]+))*[-_/=+]*"),
    re.compile(r"(.)\1*"),  # one character repeated
    re.compile(r".*(example|sample|placeholder|changeme|xxxx).*", re.IGNORECASE),
)
# n log n for every count n.
BITS = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 2))]  # a window holds one more while it moves


def peak_entropy(string: str, window: int = WINDOW) -> float:
    """Highest Shannon entropy of any window of the string, in bits a character."""
    window = min(window, len(string))
    counts: dict[str, int] = {}
    total = least = 0.0
    for i, c in enumerate(string):
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += BITS[n + 1] - BITS[n]
        if i >= window:
            n = counts[string[i - window]]
            counts[string[i - window]] = n - 1
            total -= BITS[n] - BITS[n - 1]
        if i == window - 1 or i >= window and total < least:
            least = total
    return math.log2(window) - least / window if window else 0.0


def secrets(text: str) -> list[Span]:
    """All spans of one text."""
    spans = [("assign", *m.span(), 0.9) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span(), 1.0) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [("hex", *m.span(), 0.7) for m in HEX.finditer(text)]
    known = {p for _, start, end, _ in spans for p in (start, end)}
    for m in CANDIDATE.finditer(text):
        string = m[0]
        if m.start() in known or m.end() in known or any(a.fullmatch(string) for a in ALLOWED):
            continue
        limit = next(limit for _, form, limit in CLASSES if form.fullmatch(string))
        if limit < math.inf and (entropy := peak_entropy(string)) >= limit:
            spans.append(("random", *m.span(), round(entropy / math.log2(WINDOW), 2)))
    return spans


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``spans`` with kind, place and score; see :func:`find_spans`."""
    return find_spans(docs, secrets)


def documents_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts, a checksum of the three known forms, and all spans."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return digest(find_secrets(docs), KINDS, by_kind=False)
