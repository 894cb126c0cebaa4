"""Delimited records: the one record encoding tables and topics share.

A record is its fields joined by byte 0x01, with a field that is SQL NULL
written as the two characters ``\\N``.  Splitting keeps every field: n
delimiters give n + 1 fields, so leading and trailing empty fields survive
and an empty record is one empty field.

Everything here is a column expression, so it runs inside Spark's generated
code on the executors and never in a Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEP = "\x01"
NULL_TOKEN = "\\N"

# Field positions (1-based) of the application log record carried by log
# files and by the record topics: day, platform, app_id, user_key, action,
# amount_cents, duration_ms, note.
LOG_RECORD_FIELDS = (
    "ds",
    "platform",
    "app_id",
    "user_key",
    "action",
    "amount_cents",
    "duration_ms",
    "note",
)

_INTEGER = r"^-?[0-9]+\z"
_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(value: Column | str) -> Column:
    """Decode bytes as UTF-8; NULL for NULL or for bytes that are not UTF-8."""
    v = _col(value)
    return F.when(F.is_valid_utf8(v), F.decode(v, "UTF-8"))


def split_record(text: Column | str) -> Column:
    """Fields of a delimited record, ``\\N`` read back as a NULL element."""
    parts = F.split(_col(text), FIELD_SEP, -1)
    return F.transform(parts, lambda x: F.when(x != F.lit(NULL_TOKEN), x))


def join_record(fields: Sequence[Column | str] | Column, strict: bool = True) -> Column:
    """Join fields into one record, NULL written as ``\\N``.

    With ``strict`` a field that contains the delimiter fails the query, since
    it would shift every later field when read back.
    """
    if isinstance(fields, Column):
        arr = fields
    else:
        arr = F.array(*[_col(c).cast("string") for c in fields])
    joined = F.array_join(arr, FIELD_SEP, NULL_TOKEN)
    if not strict:
        return joined
    return F.when(
        F.exists(arr, lambda x: F.contains(x, F.lit(FIELD_SEP))),
        F.raise_error(F.lit("a field contains the record delimiter 0x01")),
    ).otherwise(joined)


def has_delimiter(fields: Sequence[Column | str]) -> Column:
    """True when any field contains the record delimiter."""
    arr = F.array(*[_col(c).cast("string") for c in fields])
    return F.coalesce(F.exists(arr, lambda x: F.contains(x, F.lit(FIELD_SEP))), F.lit(False))


def strip_one_cr(value: Column | str) -> Column:
    """Remove one trailing carriage-return byte from binary data."""
    v = _col(value)
    n = F.octet_length(v)
    return F.when(
        (n > 0) & (F.substring(v, -1, 1) == F.lit(bytearray(b"\r"))),
        F.substring(v, 1, n - 1),
    ).otherwise(v)


def decimal_integer(text: Column, as_type: str = "bigint") -> Column:
    """An integer written in plain decimal with an optional minus, if it fits the type; NULL for other texts."""
    return F.when(text.rlike(_INTEGER), text.try_cast(as_type))


def log_record_check(value: Column | str, duration: str = "int") -> Column:
    """First failed check of an application log record given as bytes.

    Returns one of ``null``, ``empty``, ``utf8``, ``arity``, ``date``,
    ``number`` or ``ok``.  Fields 3, 4 and 7 must be decimal integers (an
    optional minus, digits only, nothing trimmed) that fit their column
    (``duration`` is the type of field 7), and
    field 6 such an integer or ``\\N``; field 1 must be a real day written
    ``YYYY-MM-DD``.
    """
    v = _col(value)
    text = utf8_text(v)
    parts = F.split(text, FIELD_SEP, -1)

    def f(i: int) -> Column:
        return F.get(parts, i - 1)

    day_ok = f(1).rlike(_DAY) & F.try_to_date(f(1), "yyyy-MM-dd").isNotNull()
    num_ok = (
        f(3).rlike(_INTEGER)
        & f(3).try_cast("bigint").isNotNull()
        & f(4).rlike(_INTEGER)
        & f(4).try_cast("bigint").isNotNull()
        & f(7).rlike(_INTEGER)
        & f(7).try_cast(duration).isNotNull()
        & (
            (f(6) == F.lit(NULL_TOKEN))
            | (f(6).rlike(_INTEGER) & f(6).try_cast("bigint").isNotNull())
        )
    )
    return (
        F.when(v.isNull(), "null")
        .when(F.octet_length(v) == 0, "empty")
        .when(text.isNull(), "utf8")
        .when(F.size(parts) != 8, "arity")
        .when(~day_ok, "date")
        .when(~num_ok, "number")
        .otherwise("ok")
    )


def log_record_columns(value: Column | str) -> list[Column]:
    """Typed columns of an application log record given as bytes.

    Meant for records that passed :func:`log_record_check`; ``\\N`` reads
    back as NULL and nothing is trimmed.
    """
    parts = split_record(utf8_text(_col(value)))

    def f(i: int) -> Column:
        return F.get(parts, i - 1)

    return [
        F.try_to_date(f(1), "yyyy-MM-dd").alias("ds"),
        f(2).alias("platform"),
        f(3).try_cast("bigint").alias("app_id"),
        f(4).try_cast("bigint").alias("user_key"),
        f(5).alias("action"),
        f(6).try_cast("bigint").alias("amount_cents"),
        f(7).try_cast("int").alias("duration_ms"),
        f(8).alias("note"),
    ]


def record_user_key(value: Column | str) -> Column:
    """user_key of a record payload that is UTF-8 with exactly 8 fields and a
    decimal integer in field 4; NULL otherwise."""
    parts = F.split(utf8_text(_col(value)), FIELD_SEP, -1)
    key = F.get(parts, 3)
    return F.when(
        (F.size(parts) == 8) & key.rlike(_INTEGER), key.try_cast("bigint")
    )
