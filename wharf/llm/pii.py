"""Find and mask personal data in whole texts.

Regular expressions propose spans, validators confirm them (Luhn for payment
cards, mod 97 for bank accounts, number ranges for addresses), and words near
a span raise its score.  Everything is a column expression over one row, so a
search needs no shuffle.

The expressions start only where a longer match could not have begun earlier
and never give characters back, so they stay linear on very long runs of
digits or letters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.jobs.common import read_table

#: Characters before and after a span that are searched for context words.
NEARBY = 40
SPAN = "array<struct<kind:string,start:int,end:int,score:double>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _card(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)


def _address(match: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return match.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _phone(match: Column) -> Column:
    return F.length(_digits(match)).between(8, 15)


def _account(match: Column) -> Column:
    """ISO 13616: the first four characters go to the end, letters count 10 to 35, the number leaves 1 modulo 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    symbols = F.split(F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4))), "")

    def value(symbol: Column) -> Column:
        return F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), symbol) - 1

    rest = F.aggregate(
        symbols, F.lit(0), lambda left, c: (left * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97
    )
    return F.length(plain).between(15, 34) & (rest == 1)


@dataclass(frozen=True)
class Kind:
    """One way to recognise a kind of personal data."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    context: str
    #: A character without which no match exists; saves the search.
    needs: str | None = None


#: The kinds every search reports.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        "mail|contact|write to",
        "@",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _address,
        r"\bip\b|address|host|server",
        ".",
    ),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){15,18}+(?![\x20-]?[0-9])",
        _card,
        "card|visa|master|credit|payment",
    ),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _phone, "phone|call|tel|mobile|fax", "+"),
)
#: Found besides: bank accounts, and cards and phone numbers in their usual
#: grouping that stand directly beside other numbers.
MORE_KINDS = (
    Kind(
        "card",
        r"(?<![0-9])[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        _card,
        "card|visa|master|credit|payment",
    ),
    Kind(
        "phone",
        r"\+[0-9]{1,3}\x20?\([0-9]{3}\)\x20?[0-9]{3}[\x20-][0-9]{4}(?![0-9])",
        _phone,
        "phone|call|tel|mobile|fax",
        "+",
    ),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        _account,
        "iban|account|bank",
    ),
)


def running_sums(values: Column, block: int = 256) -> Column:
    """Sums of all leading parts of an array, worked out in blocks to stay fast on long arrays."""

    def naive(xs: Column) -> Column:
        return F.aggregate(
            xs,
            F.array().cast("array<int>"),
            lambda sums, x: F.concat(sums, F.array((x + F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0))).cast("int"))),
        )

    last = F.greatest(F.ceil(F.size(values) / block).cast("int") - 1, F.lit(0))
    blocks = F.transform(F.sequence(F.lit(0), last), lambda b: naive(F.slice(values, b * block + 1, block)))
    totals = F.transform(blocks, lambda b: F.coalesce(F.try_element_at(b, F.lit(-1)), F.lit(0)))
    before = F.concat(F.array(F.lit(0)), naive(totals))
    return F.flatten(F.zip_with(blocks, F.slice(before, 1, F.size(totals)), lambda b, n: F.transform(b, lambda x: x + n)))


def _search(docs: DataFrame, kind: Kind, text: str, out: str) -> DataFrame:
    """Adds ``out``: the spans of one kind."""
    worth = F.contains(F.col(text), F.lit(kind.needs)) if kind.needs else F.col(text).rlike(kind.pattern)
    found = docs.withColumn("_match", F.when(worth, F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))))
    found = found.withColumn("_between", F.when(F.size("_match") > 0, F.split(text, kind.pattern, -1)))
    n = F.size("_match")
    steps = F.zip_with(
        F.slice("_between", 1, n),
        F.concat(F.array(F.lit("")), F.slice("_match", 1, n - 1)),
        lambda between, match: F.length(between) + F.length(match),
    )
    found = found.withColumn("_start", F.when(n > 0, running_sums(steps)))
    parts = F.arrays_zip(
        F.col("_match").alias("match"),
        F.col("_start").alias("start"),
        F.slice("_between", 1, n).alias("before"),
        F.slice("_between", 2, n).alias("after"),
    )

    def span(p: Column) -> Column:
        near = F.lower(F.concat_ws(" ", F.right(p["before"], F.lit(NEARBY)), F.left(p["after"], F.lit(NEARBY))))
        return F.struct(
            F.lit(kind.name).alias("kind"),
            p["start"].alias("start"),
            (p["start"] + F.length(p["match"])).alias("end"),
            F.when(near.rlike(kind.context), 0.95).otherwise(0.75).alias("score"),
        )

    spans = F.transform(F.filter(parts, lambda p: kind.valid(p["match"])), span).cast(SPAN)
    spans = F.when(n > 0, spans).otherwise(F.array().cast(SPAN))
    return found.withColumn(out, spans).drop("_match", "_between", "_start")


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``base`` and ``spans``.

    Both list kind, start, end (characters from 0, end exclusive) and score.
    ``base`` holds the matches of ``KINDS`` in that order; ``spans`` adds those
    of ``MORE_KINDS`` that are not among them.  NULL and empty texts have none.
    Repeated rows stay; other columns are left out.
    """
    found = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    columns = [f"_{i}" for i in range(len(KINDS + MORE_KINDS))]
    for kind, column in zip(KINDS + MORE_KINDS, columns, strict=True):
        found = _search(found, kind, "_text", column)
    found = found.withColumn("base", F.concat(*columns[: len(KINDS)]))
    more = F.filter(
        F.concat(*columns[len(KINDS) :]),
        lambda m: ~F.exists("base", lambda b: (b["kind"] == m["kind"]) & (b["start"] < m["end"]) & (m["start"] < b["end"])),
    )
    order = F.lit(",".join(dict.fromkeys(kind.name for kind in KINDS + MORE_KINDS)))
    ordered = F.transform(F.concat("base", more), lambda s: F.struct(F.instr(order, s["kind"]), s["start"], s["end"], s["kind"], s["score"]))
    spans = F.transform(F.array_sort(ordered), lambda s: F.struct(s["kind"], s["start"], s["end"], s["score"])).cast(SPAN)
    return found.select(id_col, "base", spans.alias("spans"))


def _mask(docs: DataFrame, kind: Kind, text_col: str) -> DataFrame:
    text = F.col(text_col)
    worth = F.contains(text, F.lit(kind.needs)) if kind.needs else text.rlike(kind.pattern)
    found = docs.withColumn("_match", F.when(worth, F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))))
    found = found.withColumn("_between", F.when(F.size("_match") > 0, F.split(text, kind.pattern, -1)))

    def piece(between: Column, match: Column) -> Column:
        masked = F.when(kind.valid(match), F.lit(f"<{kind.name.upper()}>")).otherwise(match)
        return F.concat(between, F.when(match.isNull(), F.lit("")).otherwise(masked))

    pieces = F.array_join(F.zip_with("_between", "_match", piece), "")
    return found.withColumn(text_col, F.when(F.size("_match") > 0, pieces).otherwise(text)).drop("_match", "_between")


def mask_personal_data(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, as in ``<EMAIL>``.

    Texts without personal data, NULL and empty ones included, stay as they are.
    """
    order = ("email", "phone", "card", "iban", "ip")  # what takes in more text goes first
    for kind in sorted(KINDS + MORE_KINDS, key=lambda kind: order.index(kind.name)):
        docs = _mask(docs, kind, text_col)
    return docs


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where each span lies."""
    found = find_personal_data(read_table(spark, folder, "documents"))

    def count(name: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    return found.select(
        "doc_id",
        *[count(kind.name) for kind in KINDS],
        F.sha2(_listed("base"), 256).alias("base_sha256"),
        _listed("spans").alias("spans"),
    )
