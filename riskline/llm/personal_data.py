"""Personal data in text: patterns propose spans, checksums confirm them, nearby words adjust their score."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.llm.storage import with_workers

BASE_KINDS = ("email", "ip", "card", "phone")  # reported wherever pattern and check agree
KINDS = BASE_KINDS + ("iban", "social", "local_phone")  # the others also need a score of LEAST_SCORE
LEAST_SCORE = 0.5
NEAR = 60  # characters before a span in which words count as its context
NEARBY_BONUS = 0.35

# How sure a confirmed span is without any context.
PLAIN_SCORE = {"email": 0.9, "ip": 0.5, "card": 0.6, "phone": 0.6, "iban": 0.8, "social": 0.3, "local_phone": 0.2}
CONTEXT = {
    "email": ("email", "e-mail", "mail", "contact"), "ip": ("ip", "address", "host", "login"),
    "card": ("card", "visa", "mastercard", "credit", "payment"), "phone": ("phone", "tel", "call", "mobile", "fax"),
    "iban": ("iban", "account", "bank"), "social": ("ssn", "social security"),
    "local_phone": ("phone", "tel", "call", "mobile", "fax"),
}
# Length of an account number by its country's code, from the public IBAN registry.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "CH": 21, "CR": 22,
    "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "ES": 24, "FI": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22,
    "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30,
    "KZ": 20, "LB": 28, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31,
    "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SE": 24,
    "SI": 19, "SK": 24, "SM": 27, "TN": 24, "TR": 26, "UA": 29, "VG": 24,
}

# Possessive repeats keep the search linear in texts of any length.
_EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
EMAIL_HERE = re.compile(_EMAIL)
EMAIL_AHEAD = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL)
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,27}")
SOCIAL = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
LOCAL_PHONE = re.compile(r"(?<![0-9+-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9-])")


class Span(NamedTuple):
    """A place in a text, in code points with the end exclusive. Sorts by kind as listed in ``KINDS``, then start."""

    kind: int
    start: int
    end: int
    score: float


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in number[-2::-2]]
    return (sum(map(int, number[-1::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether the check digits of an international account number are right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    # A match begins where the last one ended or where a run of its characters does.
    while "@" in text and (found := EMAIL_HERE.match(text, end) or EMAIL_AHEAD.search(text, end)):
        yield found.span()
        end = found.end()


def _checked(pattern: re.Pattern, check: Callable[[str], bool] = lambda found: True) -> Callable:
    return lambda text: (m.span() for m in pattern.finditer(text) if check(m.group()))


def _small_parts(address: str) -> bool:
    return all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in address.split("."))


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers of their country's length; what follows them may look like a part of them."""
    for found in IBAN.finditer(text):
        length, ends = IBAN_LENGTHS.get(found.group()[:2], 0), [m.end() for m in re.finditer("[A-Z0-9]", found.group())]
        if 0 < length <= len(ends) and mod97(found.group()[:ends[length - 1]].replace(" ", "")):
            yield found.start(), found.start() + ends[length - 1]


FINDERS = {
    "email": _emails,
    "ip": _checked(IP, _small_parts),
    "card": _checked(CARD, lambda s: 13 <= len(n := _digits(s)) <= 19 and luhn(n)),
    "phone": _checked(PHONE, lambda s: 9 <= len(_digits(s)) <= 15),
    "iban": _accounts,
    "social": _checked(SOCIAL),
    "local_phone": _checked(LOCAL_PHONE),
}


_NAMED = {kind: re.compile(rf"(?<![a-z])(?:{'|'.join(words)})(?![a-z])") for kind, words in CONTEXT.items()}


def score(text: str, kind: str, start: int) -> float:
    """How likely a confirmed span is personal data: more so behind a word that announces it."""
    named = _NAMED[kind].search(text[max(0, start - NEAR):start].lower())
    return min(1.0, PLAIN_SCORE[kind] + (NEARBY_BONUS if named else 0.0))


def find_spans(text: str) -> list[Span]:
    """All personal data in a text, sorted.

    A span of a kind outside ``BASE_KINDS`` counts only where it does not overlap one of those.
    """
    spans = [Span(i, start, end, score(text, kind, start))
             for i, kind in enumerate(KINDS) for start, end in FINDERS[kind](text)]
    base = sorted((s.start, s.end) for s in spans if s.kind < len(BASE_KINDS))
    starts, reach = [start for start, _ in base], list(accumulate((end for _, end in base), max))

    def free(span: Span) -> bool:
        before = bisect_right(starts, span.end - 1)
        return not before or reach[before - 1] <= span.start

    return [s for s in spans if s.kind < len(BASE_KINDS) or (s.score >= LEAST_SCORE and free(s))]


def personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every document's whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row, repeated ones included: ``doc_id``, ``text`` and ``spans``, an
    array of (kind, start, end, score) by kind as in ``KINDS``, then start.
    Positions are code points, the end exclusive. Null and empty texts have no spans.
    """
    kind = pa.list_(pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[(KINDS[s.kind], *s[1:]) for s in find_spans(text.as_py() or "")] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], ["doc_id", "text", "spans"])

    return with_workers(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, text string, spans array<struct<kind:string,start:int,end:int,score:double>>")


def masked_text(text: str, spans: list[tuple]) -> str:
    """The text with each span replaced by its kind in brackets; of overlapping ones the first gives the name."""
    parts, at = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def personal_data_summary(found: DataFrame) -> DataFrame:
    """Per document the number of spans of each base kind, a digest of those, and all spans as text."""
    base = "filter(spans, s -> s.kind IN ({}))".format(", ".join(f"'{k}'" for k in BASE_KINDS))
    count = [F.expr(f"CAST(size(filter(spans, s -> s.kind = '{k}')) AS long)").alias(f"n_{k}") for k in BASE_KINDS]
    listed = lambda spans: F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")
    return found.select("doc_id", *count, F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))
