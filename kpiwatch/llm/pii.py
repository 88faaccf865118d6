"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Everything runs as column expressions. Each pattern is applied once to cut the text and
once to list its matches; the lengths of both give the positions, in code points.

| kind  | confirmed by                         |
| ----- | ------------------------------------ |
| email | its form                             |
| ip    | four parts of at most 255            |
| card  | 13 to 19 digits with a Luhn checksum |
| phone | 9 to 15 digits after a plus          |
| iban  | remainder 1 modulo 97                |

Defined cases: a null text counts as empty and has no spans. A match that fails its check
is dropped and not searched again. Spans of different kinds may overlap; masking covers
their union. Each row stands alone, so repeated rows and null ids need no special care.
Other columns pass through masking unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,value:string,score:double>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits has a correct Luhn check digit."""

    def value(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = digit * (F.lit(1) + i % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def mod97_valid(iban: Column) -> Column:
    """Whether an account number without blanks leaves 1 modulo 97, its first four
    characters moved to the end and letters read as 10 to 35."""
    moved = F.concat(F.substring(iban, F.lit(5), F.length(iban)), F.substring(iban, 1, 4))

    def step(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(iban)), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``hint`` is a cheap pattern without which no match can
    pass. Possessive quantifiers keep long texts from deep recursion; they change no
    match, as what follows never overlaps what they take. ``words`` are looked for near a
    match."""

    name: str
    hint: str
    pattern: str
    check: object
    base_score: float
    words: str


IP_PART = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"

KINDS = [
    Kind(
        "email",
        "@",
        # A match can only start where a run of its characters starts, or after a match.
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        0.8,
        "mail|contact|write|kontakt|correo|courriel",
    ),
    Kind(
        "ip",
        r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda match: match.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"),
        0.6,
        r"\bip\b|address|server|host|login",
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12}",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda match: F.length(_digits(match)).between(13, 19) & luhn_valid(_digits(match)),
        0.8,
        "card|visa|credit|karte|carte|tarjeta|payment",
    ),
    Kind(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_digits(match)).between(9, 15),
        0.6,
        "phone|call|tel|mobile|fax|llam|appel",
    ),
    Kind(
        "iban",
        r"[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}"
        r"(?:(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?|[A-Z0-9]{11,30})(?![A-Za-z0-9])",
        lambda match: mod97_valid(F.replace(match, F.lit(" "), F.lit(""))),
        0.9,
        "iban|account|bank|konto|compte|cuenta",
    ),
]
BASE_KINDS = ["email", "ip", "card", "phone"]

# How many characters before a match are searched for context words, and what one adds.
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.15


def _spans(kind: Kind, text: Column) -> Column:
    """Confirmed spans of one kind, in order."""
    gaps, matches = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    found = F.arrays_zip(gaps.alias("gap"), matches.alias("match"))

    def place(done: Column, item: Column) -> Column:
        start = done["at"] + F.length(item["gap"])
        end = start + F.coalesce(F.length(item["match"]), F.lit(0))
        near = F.right(item["gap"], F.lit(CONTEXT_CHARS)).rlike(f"(?i){kind.words}")
        span = F.struct(
            F.lit(kind.name).alias("kind"),
            start.alias("start"),
            end.alias("end"),
            item["match"].alias("value"),
            (F.lit(kind.base_score) + F.when(near, CONTEXT_SCORE).otherwise(0.0)).alias("score"),
        )
        # The last gap has no match.
        keep = item["match"].isNotNull() & kind.check(item["match"])
        spans = F.when(keep, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    nothing = F.from_json(F.lit("[]"), f"array<{SPAN}>")
    placed = F.aggregate(found, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), place)["spans"]
    return F.when(text.rlike(kind.hint), placed).otherwise(nothing)


def find_personal_data(docs: DataFrame, text_col: str = "text", out_col: str = "spans") -> DataFrame:
    """``docs`` with an array of spans: kind, start, end (exclusive), value and score,
    ordered by kind as listed and then by start. A column named ``out_col`` is replaced."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumn(out_col, F.concat(*[_spans(kind, text) for kind in KINDS]))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets."""
    spans = "personal data spans"
    text = F.col(text_col)

    def cut(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        before = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        parts = F.concat(done["parts"], F.array(before, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(fresh, parts).otherwise(done["parts"]).alias("parts"),
        )

    by_start = F.array_sort(
        F.transform(F.col(f"`{spans}`"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate(
        by_start,
        start,
        cut,
        lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))),
    )
    found = find_personal_data(docs, text_col, spans)
    return found.withColumn(text_col, F.when(F.size(f"`{spans}`") > 0, masked).otherwise(text)).drop(spans)
