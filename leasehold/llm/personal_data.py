"""Personal data in text: patterns propose spans, checksums confirm them, and
words nearby adjust their score.

Every kind has a pattern, a check and a base score. E-mail addresses, IP
addresses, payment cards (Luhn) and international phone numbers are certain
enough to report on their own. IBANs are confirmed by their mod-97 check, and
national phone numbers and short card numbers are reported only when a word
near them says what they are. Everything is built from Spark functions.

The patterns begin at ``\\G`` (where the last match ended) or where the
character before cannot belong to the match. They find what the plain patterns
find from left to right, without trying again inside every long run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasehold.llm.rows import bound, packed, unpacked

NEAR = 40
REPORT_FROM = 0.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """True when the digits pass the Luhn check."""
    each = F.filter(F.split(F.reverse(digits), ""), lambda d: d != "")
    twice = F.transform(each, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.when(d.cast("int") > 4, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2)))
    return F.aggregate(twice, F.lit(0), lambda a, b: a + b) % 10 == 0


def mod97(iban: Column) -> Column:
    """True when the letters and digits of an IBAN leave 1 after division by 97."""
    plain = F.upper(F.regexp_replace(iban, "[^A-Za-z0-9]", ""))
    turned = F.filter(F.split(F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4)), ""), lambda c: c != "")
    return F.aggregate(turned, F.lit(0), lambda rest, c: F.when(
        c >= "A", (rest * 100 + F.ascii(c) - 55) % 97).otherwise((rest * 10 + F.ascii(c) - 48) % 97)) == 1


def _card(low: int, high: int) -> Callable[[Column], Column]:
    return lambda value: F.when(F.length(_digits(value)).between(low, high), luhn(_digits(value))).otherwise(False)


@dataclass(frozen=True)
class Kind:
    """``needs`` is a short pattern without which a text cannot hold a match; it
    spares most texts the two passes that find and split."""

    name: str
    needs: str
    pattern: str
    check: Callable[[Column], Column]
    score: float
    words: str


BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

#: Reported wherever they are found.
CERTAIN = [
    Kind("email", r"@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda v: v.rlike(rf"\A{BYTE}(?:\.{BYTE}){{3}}\z"), 0.6, "address|host|server|login"),
    Kind("card", r"[0-9][\x20-]?[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _card(16, 19), 0.8, "card|visa|credit|debit|pay"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(8, 15), 0.7,
         "phone|tel|call|mobile|fax"),
]

#: Reported when the check or the words nearby lift them to ``REPORT_FROM``.
LIKELY = [
    Kind("iban", r"[A-Z]{2}[0-9]{2}", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", mod97, 0.8,
         "iban|bank|account|konto|cuenta|compte"),
    Kind("short_card", r"[0-9][\x20-]?[0-9]", r"(?<![0-9+.])[0-9](?:[\x20-]?[0-9])++", _card(13, 15), 0.3, "card|visa|credit|debit|amex"),
    Kind("local_phone", r"0[0-9]", r"(?<![0-9+.])\(?0[0-9]{1,4}\)?(?:[\x20/-]?[0-9]{2,5}){2,4}+(?![0-9])",
         lambda v: F.length(_digits(v)).between(8, 12), 0.3, "phone|tel|call|mobile|fax"),
]


def _spans(text: Column, kind: Kind) -> Column:
    """The confirmed matches of one kind, in order, with places and scores."""
    def placed(gaps: Column, values: Column) -> Column:
        """The places of the matches that pass the check, with their numbers."""
        empty = F.array().cast("array<struct<start:int,stop:int,i:int>>")

        def step(acc: Column, i: Column) -> Column:
            start = acc["at"] + F.length(gaps[i])
            stop = start + F.length(values[i])
            span = F.struct(start.alias("start"), stop.alias("stop"), i.alias("i"))
            return F.struct(stop.alias("at"), F.when(kind.check(values[i]), F.concat(acc["found"], F.array(span))).otherwise(
                acc["found"]).alias("found"))

        return F.aggregate(F.sequence(F.lit(0), F.size(values) - 1), F.struct(F.lit(0).alias("at"), empty.alias("found")),
                           step, lambda acc: acc["found"])

    def scored(gaps: Column, values: Column) -> Column:
        def one(span: Column) -> Column:
            near = F.concat_ws(" ", F.substring(gaps[span["i"]], -NEAR, NEAR), F.substring(gaps[span["i"] + 1], 1, NEAR))
            lift = F.when(F.lower(near).rlike(kind.words), 0.3).otherwise(0.0)
            return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["stop"].alias("stop"),
                            F.least(F.lit(1.0), F.lit(kind.score) + lift).alias("score"), F.lit(True).alias("valid"))
        return F.transform(placed(gaps, values), one)

    none = F.array().cast("array<struct<kind:string,start:int,stop:int,score:double,valid:boolean>>")
    found = bound(
        F.struct(F.split(text, kind.pattern, -1).alias("gaps"),
                 F.regexp_extract_all(text, F.lit(kind.pattern), 0).alias("values")),
        lambda m: F.when(F.size(m["values"]) == 0, none).otherwise(scored(m["gaps"], m["values"])))
    return F.when(text.rlike(kind.needs), F.filter(
        found, lambda s: s["score"] >= REPORT_FROM)).otherwise(none)


def personal_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``certain_spans`` and ``likely_spans``, arrays of (kind,
    start, stop, score, valid) in code points, stop exclusive.

    Spans are ordered by kind, then start. A null or empty text has none. A
    likely span inside a certain one is left out, since it is already covered.
    """
    whole = F.coalesce(docs[text].cast("string"), F.lit(""))
    rows = packed(docs, whole=whole)
    rows = rows.select("row", F.concat(*[_spans(F.col("whole"), k) for k in CERTAIN]).alias("certain_spans"),
                       F.concat(*[_spans(F.col("whole"), k) for k in LIKELY]).alias("likely"))
    new = F.filter("likely", lambda s: ~F.exists(
        "certain_spans", lambda c: (s["start"] < c["stop"]) & (c["start"] < s["stop"])))
    return unpacked(rows.withColumn("likely_spans", new), "certain_spans", "likely_spans")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("certain_spans", lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = personal_spans(docs)
    counts = [_count(k.name).alias(f"n_{k.name}") for k in CERTAIN]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("certain_spans")), 256).alias("base_sha256"),
                        _joined(F.concat("certain_spans", "likely_spans")).alias("spans"))
