"""Personal data: patterns propose, checksums confirm, context decides how sure a span is.

E-mail addresses, IP addresses, payment cards (Luhn) and phone numbers are
always reported when they are well formed.  Bank account numbers (IBAN, mod-97)
come on top.  Words such as "phone" or "card" shortly before a span raise its
score; words such as "version" or "order" lower it.  Unconfirmed account numbers
are reported only when context speaks for them.

Patterns run in time proportional to the text, also over very long runs of
letters or digits.  Null and empty texts have no spans.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tickforge.llm.spans import Span, digest, find_spans

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}\b")
# Length of each country's account numbers.
IBAN_LENGTH = {c[:2]: int(c[2:]) for c in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 ES24 "
    "FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 "
    "LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 "
    "RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30").split()}
WORD = re.compile(r"[a-z]+")

# Words near a span that speak for it or against it, by kind.
FOR = {
    "email": {"email", "mail", "contact", "write"},
    "ip": {"ip", "address", "host", "server", "login"},
    "card": {"card", "visa", "mastercard", "credit", "payment", "carte", "tarjeta", "karte"},
    "phone": {"phone", "call", "tel", "mobile", "fax", "telefon", "telefono"},
    "iban": {"iban", "account", "bank", "transfer", "konto", "compte", "cuenta"},
}
AGAINST = {
    "email": {"example", "noreply"},
    "ip": {"version", "release", "section"},
    "card": {"order", "invoice", "tracking", "serial"},
    "phone": {"order", "serial", "score"},
    "iban": {"serial", "product", "part"},
}
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8}
UNCONFIRMED = 0.35  # an account number that fails its checksum, as a misread one does
LEAST = 0.5
WINDOW = 40  # characters before a span in which context words count


def luhn(digits: str) -> bool:
    """Checksum of payment card numbers."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(number: str) -> bool:
    """Checksum of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def emails(text: str):
    """Each address starts at the earliest character that can belong to it."""
    free = 0
    for domain in DOMAIN.finditer(text):
        start = at = domain.start()
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            yield start, domain.end()
            free = domain.end()


def _ends(groups: str) -> list[int]:
    """Where an account number at the start of ``groups`` can end: at its country's length, else after any group."""
    ends, length = {}, 0
    for group in re.finditer("[^ ]+", groups):
        length += len(group[0])
        if length >= 15:
            ends[length] = group.end()
    own = ends.get(IBAN_LENGTH.get(groups[:2]))
    if own:
        return [own]
    return [len(groups)] if groups[:2] in IBAN_LENGTH else [*ends.values()][::-1]


def accounts(text: str):
    """Start and end of each account number, and whether its checksum holds.

    The search goes on right behind a confirmed number; one that fails ends before the next confirmed one.
    """
    at, doubt = 0, None
    while m := IBAN.search(text, at):
        start, ends = m.start(), _ends(m[0])
        end = next((e for e in ends if mod97(m[0][:e].replace(" ", ""))), 0)
        if doubt and (end or start > doubt[1]):
            last = min(doubt[1], start - 1)
            if len(text[doubt[0]:last].replace(" ", "")) >= 15:
                yield doubt[0], last, False
            doubt = None
        if end:
            yield start, start + end, True
        elif not doubt:
            doubt = start, start + ends[0]
        at = start + (end or 1)
    if doubt:
        yield *doubt, False


def _scored(text: str, kind: str, start: int, end: int, prior: float) -> Span:
    near = set(WORD.findall(text[max(0, start - WINDOW):start].lower()))
    score = prior + 0.2 * bool(near & FOR[kind]) - 0.3 * bool(near & AGAINST[kind])
    return kind, start, end, round(min(1.0, max(0.0, score)), 2)


def personal_data(text: str) -> list[Span]:
    """All spans of one text."""
    found = [("email", *s) for s in emails(text)] if "@" in text else []
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    spans = [_scored(text, *f, PRIOR[f[0]]) for f in found]
    for start, end, sure in accounts(text):
        span = _scored(text, "iban", start, end, PRIOR["iban"] if sure else UNCONFIRMED)
        if span[3] >= LEAST:
            spans.append(span)
    return spans


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans`` with kind, place and score; see :func:`find_spans`."""
    return find_spans(docs, personal_data)


def documents_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts, a checksum of the four basic kinds, and all spans."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return digest(find_personal_data(docs), KINDS, by_kind=True)
