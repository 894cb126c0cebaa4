"""Serialized device messages, decoded with column expressions.

A message is byte 0x08 and the device id, 0x10 and the time of the reading in
seconds, 0x18 and the battery level, 0x25 and the latitude in four bytes
(signed, lowest first), and optionally 0x2A with a length and so many further
bytes.  Numbers but the latitude are *varints*: 1 to 9 bytes of 7 bits each,
lowest first, with the top bit set on all but the last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_VARINT = r"([\x80-\xFF]{0,8}[\x00-\x7F])"
_ANY = r"[\x00-\xFF]"
#: One character stands for one byte.
_RECORD = rf"(?s)^\x08{_VARINT}\x10{_VARINT}\x18{_VARINT}\x25({_ANY}{{4}})(?:\x2A{_VARINT}({_ANY}*))?\z"


def _byte(text: Column, place: int) -> Column:
    """The byte at ``place`` (from 0) as a number, 0 beyond the end."""
    return F.ascii(F.substring(text, place + 1, 1))


def varint(text: Column) -> Column:
    """The number that a varint, given with one character per byte, stands for."""
    parts = (F.shiftleft(_byte(text, i).bitwiseAND(F.lit(127)).cast("bigint"), 7 * i) for i in range(9))
    return reduce(Column.__add__, parts)


def device_reading(value: Column) -> Column:
    """A struct of ``device_id``, ``read_s``, ``battery`` and ``latitude``; NULL for NULL or any other bytes."""
    text = F.decode(value, "ISO-8859-1")

    def group(number: int) -> Column:
        return F.regexp_extract(text, _RECORD, number)

    latitude = reduce(Column.bitwiseOR, (F.shiftleft(_byte(group(4), i), 8 * i) for i in range(4)))
    # without the last field both the length and the rest are empty
    whole = text.rlike(_RECORD) & (varint(group(5)) == F.length(group(6)))
    return F.when(
        whole,
        F.struct(
            varint(group(1)).alias("device_id"),
            varint(group(2)).alias("read_s"),
            varint(group(3)).alias("battery"),
            latitude.alias("latitude"),
        ),
    )
