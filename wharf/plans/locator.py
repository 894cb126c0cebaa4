"""Table locators: one string in place of database, table and partitions.

Grammar: ``table://DB/TABLE[/PRI[,PRI...][/SUB[,SUB...]]]``; ``*`` or an
absent part selects the whole level.  Database and table names match without
regard to case, partition names exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCATOR_PATTERN = r"^table://([^/]+)/([^/]+)(?:/([^/]+)(?:/([^/]+))?)?$"
_LOCATOR = re.compile(LOCATOR_PATTERN)


@dataclass(frozen=True)
class Locator:
    db: str
    table: str
    primary: tuple[str, ...] = ()
    sub: tuple[str, ...] = ()

    @property
    def qualified(self) -> str:
        return f"{self.db}.{self.table}"


def parse_locator(text: str) -> Locator:
    m = _LOCATOR.match(text or "")
    if not m:
        raise ValueError(f"not a table locator: {text!r}")
    if "*" in (m.group(1), m.group(2)):
        raise ValueError(f"a locator names one database and one table: {text!r}")

    def names(part: str | None) -> tuple[str, ...]:
        if part is None or part == "*":
            return ()
        found = tuple(part.split(","))
        if not all(found):
            raise ValueError(f"an empty partition name in a locator: {text!r}")
        return found

    return Locator(m.group(1), m.group(2), names(m.group(3)), names(m.group(4)))


def locator_parts(url: Column | str) -> list[Column]:
    """Column expressions for db, table, primary and sub part of a locator.

    A part that is ``*`` or absent is NULL; a string that does not follow the
    grammar gives NULL for every part.
    """
    u = F.col(url) if isinstance(url, str) else url
    ok = u.rlike(LOCATOR_PATTERN)

    def part(i: int) -> Column:
        v = F.regexp_extract(u, LOCATOR_PATTERN, i)
        return F.when(ok & (v != "") & (v != "*"), v)

    return [
        part(1).alias("url_db"),
        part(2).alias("url_table"),
        part(3).alias("url_pri"),
        part(4).alias("url_sub"),
    ]
