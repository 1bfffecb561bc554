"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from segmint.llm.batches import with_columns

# Kinds in the order in which spans with one start are listed. The first four
# are reported wherever they are valid; the others need a high enough score.
KINDS = ("email", "ip", "card", "phone", "iban", "secret", "local_phone")
ALWAYS = KINDS[:4]

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
# The look-behind and the possessive repeats only spare attempts that must fail.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_CARD_SEPARATORS = re.compile(r"[^0-9]")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN_START = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
_IBAN_REST = re.compile(r"(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
# Characters of an account number by country, without spaces.
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_IBAN_RESTS = {n: re.compile(rf"(?: ?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])") for n in set(_IBAN_LENGTHS.values())}
_SECRET = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+")
_LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?0[0-9]{1,4}\)?[ /-][0-9][0-9 -]{4,10}[0-9](?![0-9])")
# Words shortly before a span that make its kind likelier.
_CONTEXT = {
    "email": re.compile(r"(?i)\b(?:e-?mail|mail|contact|write)\b"),
    "ip": re.compile(r"(?i)\b(?:ip|address|host|server|login)\b"),
    "card": re.compile(r"(?i)\b(?:card|visa|mastercard|credit|payment)\b"),
    "phone": re.compile(r"(?i)\b(?:phone|tel|call|mobile|fax)\b"),
    "iban": re.compile(r"(?i)\b(?:iban|account|bank|konto)\b"),
    "secret": re.compile(r"(?i)(?:token|secret|password|passwd|api[_ -]?key)\W{0,5}$"),
    "local_phone": re.compile(r"(?i)\b(?:phone|tel|call|mobile|fax|telefon)\b"),
}
_START_SCORE = {
    "email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "secret": 0.3, "local_phone": 0.3,
}
_CONTEXT_SCORE, _CONTEXT_CHARS = 0.4, 40
_LUHN = [[0, 1, 2, 3, 4, 5, 6, 7, 8, 9], [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]]


def luhn_valid(digits: str) -> bool:
    """The check of payment card numbers."""
    return sum(_LUHN[i % 2][int(d)] for i, d in enumerate(reversed(digits))) % 10 == 0


def iban_valid(code: str) -> bool:
    """The mod-97 check of bank account numbers."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """An address is the longest run of name characters before an @ with a dotted domain after it."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL_PART.match(text, start - 1, start):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield start, free
        else:
            free = at + 1
        at = text.find("@", at + 1 if free <= at else free)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Valid account numbers, as long as their country's are; other countries' reach as far as the pattern does."""
    free = 0
    for m in _IBAN_START.finditer(text):
        rest = _IBAN_RESTS.get(_IBAN_LENGTHS.get(m[0][:2]), _IBAN_REST).match(text, m.end())
        if m.start() >= free and rest and iban_valid((m[0] + rest[0]).replace(" ", "")):
            free = rest.end()
            yield m.start(), free


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that their kind's pattern and check accept."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = _CARD_SEPARATORS.sub("", m[0])
            if 12 <= len(digits) <= 19 and luhn_valid(digits):
                yield "card", m.start(), m.end()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(m[0].count, "0123456789")) <= 15:
                yield "phone", m.start(), m.end()
    for start, end in _ibans(text):
        yield "iban", start, end
    for m in _SECRET.finditer(text):
        if any(map(m[0].__contains__, "0123456789")):
            yield "secret", m.start(), m.end()
    for m in _LOCAL_PHONE.finditer(text):
        yield "local_phone", m.start(), m.end()


def find_spans(text: str, min_score: float = 0.5) -> list[dict]:
    """Personal data in one text: kind, start, end (code points, end exclusive) and score."""
    found = []
    for kind, start, end in _proposed(text):
        score = _START_SCORE[kind]
        if _CONTEXT[kind].search(text[max(0, start - _CONTEXT_CHARS) : start]):
            score = min(1.0, score + _CONTEXT_SCORE)
        if kind in ALWAYS or score >= min_score:
            found.append({"kind": kind, "start": start, "end": end, "score": score})
    return sorted(found, key=lambda s: (s["start"], KINDS.index(s["kind"])))


def masked(text: str, spans: list[dict]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans are replaced as one."""
    parts, done = [], 0
    for s in spans:
        if s["start"] >= done:
            parts += [text[done : s["start"]], f"[{s['kind'].upper()}]"]
        done = max(done, s["end"])
    return "".join(parts) + text[done:]


SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("start", T.LongType()),
            T.StructField("end", T.LongType()),
            T.StructField("score", T.DoubleType()),
        ]
    )
)


def detect(docs: DataFrame, text: str = "text", min_score: float = 0.5, mask: bool = False) -> DataFrame:
    """Add ``pii``, the spans of personal data of every text; with ``mask``, also replace them in the text.

    A null or empty text has no spans and stays as it is. Repeated rows get
    equal results. A column named ``pii`` in ``docs`` is replaced.
    """
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = batch.column(text).to_pylist()
        spans = [find_spans(t, min_score) if t else [] for t in texts]
        out = {"pii": pa.array(spans, kinds)}
        if mask:
            out[text] = pa.array([masked(t, s) if s else t for t, s in zip(texts, spans, strict=True)], pa.string())
        return out

    fields: dict[str, T.DataType] = {"pii": SPANS} | ({text: T.StringType()} if mask else {})
    return with_columns(docs, compute, fields)
