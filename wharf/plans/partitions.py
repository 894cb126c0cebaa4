"""Named partitions: definitions, the rules they obey, and routing.

A table has up to two partition levels, 0 (primary) and 1 (sub).  Each level
is either ``range`` or ``list`` on one key field and holds named partitions:

* a range covers ``[previous bound, bound)``, the first one open below;
  bounds compare in the key's type and must strictly increase;
* a list holds one or more key values, disjoint from the other lists;
* at most one ``default`` partition per level takes unmatched and NULL keys.

Sub-partitions are a template shared by every primary partition, so a leaf is
one (primary, sub) pair.  Physically a table stores the partition *names* in
two string columns, ``part_l0`` and ``part_l1``, which are its Spark
``PARTITIONED BY`` columns; a level the table does not declare stores
:data:`NO_LEVEL`.  Routing a row is a column expression, so Catalyst keeps it
inside generated code and selection by name prunes directories.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")
DEFAULT = "default"
NO_LEVEL = "_"
PART_COLUMNS = ("part_l0", "part_l1")
LEVEL_TYPES = ("range", "list")
INTEGRAL_TYPES = ("tinyint", "smallint", "int", "integer", "bigint", "long")


class PartitionError(ValueError):
    """A partition declaration or selection that breaks the partition rules."""

    def __init__(self, problem: str, message: str):
        super().__init__(message)
        self.problem = problem


@dataclass(frozen=True)
class Partition:
    name: str
    kind: str
    values: tuple[str, ...] = ()

    def to_dict(self) -> dict:
        return {"name": self.name, "kind": self.kind, "values": list(self.values)}


@dataclass(frozen=True)
class Level:
    type: str
    field: str
    partitions: tuple[Partition, ...] = ()

    @property
    def names(self) -> list[str]:
        return [p.name for p in self.partitions]

    @property
    def has_default(self) -> bool:
        return any(p.kind == DEFAULT for p in self.partitions)

    def get(self, name: str) -> Partition | None:
        for p in self.partitions:
            if p.name == name:
                return p
        return None

    def to_dict(self) -> dict:
        return {
            "type": self.type,
            "field": self.field,
            "partitions": [p.to_dict() for p in self.partitions],
        }


@dataclass(frozen=True)
class Layout:
    levels: tuple[Level, ...] = field(default_factory=tuple)

    def level(self, i: int) -> Level:
        if i < 0 or i >= len(self.levels):
            raise PartitionError("bad_level", f"the table has no partition level {i}")
        return self.levels[i]

    def with_level(self, i: int, level: Level) -> Layout:
        levels = list(self.levels)
        levels[i] = level
        return Layout(tuple(levels))

    def leaves(self) -> list[tuple[str, str]]:
        """Every declared (part_l0, part_l1) pair."""
        l0 = self.levels[0].names if len(self.levels) > 0 else [NO_LEVEL]
        l1 = self.levels[1].names if len(self.levels) > 1 else [NO_LEVEL]
        return [(a, b) for a in l0 for b in l1]

    def to_json(self) -> str:
        return json.dumps({"levels": [lv.to_dict() for lv in self.levels]})

    @staticmethod
    def from_json(text: str) -> Layout:
        data = json.loads(text)
        return Layout(
            tuple(
                Level(
                    lv["type"],
                    lv["field"],
                    tuple(
                        Partition(p["name"], p["kind"], tuple(p["values"]))
                        for p in lv["partitions"]
                    ),
                )
                for lv in data["levels"]
            )
        )


def parse_bound(text: str, key_type: str | None = None) -> datetime | Decimal | str | None:
    """A range bound as a value that compares like the key; None if it is not one.

    Text keys compare as text and numeric keys as numbers.  For other keys, and
    for one whose type is unknown, a bound is a date or timestamp, else a number.
    """
    kind = (key_type or "").strip().lower()
    if kind == "string":
        return text
    if kind in INTEGRAL_TYPES or kind.startswith(("decimal", "double", "float")):
        return _number(text)
    try:
        return datetime.fromisoformat(text)
    except (TypeError, ValueError):
        pass
    try:
        d = date.fromisoformat(text)
        return datetime(d.year, d.month, d.day)
    except (TypeError, ValueError):
        pass
    return _number(text)


def _number(text: str) -> Decimal | None:
    try:
        number = Decimal(text)
    except (TypeError, InvalidOperation):
        return None
    return number if number.is_finite() else None


def _list_key(value: str, key_type: str | None) -> object:
    if key_type and key_type.lower() in INTEGRAL_TYPES:
        try:
            return int(value)
        except ValueError:
            return value
    return value


def check_partition(
    level_type: str | None,
    earlier: Sequence[Partition],
    earlier_valid: Sequence[Partition],
    p: Partition,
    key_type: str | None = None,
) -> str | None:
    """The first rule ``p`` breaks when declared after the given partitions.

    ``earlier`` are all partitions declared before on the level and
    ``earlier_valid`` those of them that were accepted.  Returns ``None`` for
    a valid declaration, else one of ``bad_level``, ``bad_name``,
    ``bad_kind``, ``duplicate_name``, ``empty_list``, ``overlap`` or
    ``bound_order``.
    """
    if level_type is None:
        return "bad_level"
    if not NAME_PATTERN.fullmatch(p.name or "") or ((p.name == DEFAULT) != (p.kind == DEFAULT)):
        return "bad_name"
    if p.kind != DEFAULT and p.kind != level_type:
        return "bad_kind"
    if any(q.name == p.name for q in earlier):
        return "duplicate_name"
    if p.kind == "list":
        if not p.values:
            return "empty_list"
        taken = {
            _list_key(v, key_type)
            for q in earlier_valid
            if q.kind == "list"
            for v in q.values
        }
        if any(_list_key(v, key_type) in taken for v in p.values):
            return "overlap"
    if p.kind == "range":
        bound = parse_bound(p.values[0], key_type) if len(p.values) == 1 else None
        if bound is None:
            return "bound_order"
        for q in earlier_valid:
            if q.kind == "range":
                other = parse_bound(q.values[0], key_type)
                if other is not None and not (type(other) is type(bound) and bound > other):
                    return "bound_order"
    return None


def validate_level(
    level_type: str | None, partitions: Iterable[Partition], key_type: str | None = None
) -> list[str | None]:
    """Problems of partitions declared in order on one level (None = valid)."""
    earlier: list[Partition] = []
    valid: list[Partition] = []
    out: list[str | None] = []
    for p in partitions:
        problem = check_partition(level_type, earlier, valid, p, key_type)
        out.append(problem)
        earlier.append(p)
        if problem is None:
            valid.append(p)
    return out


def add_partition(layout: Layout, level: int, p: Partition, key_type: str | None) -> Layout:
    """The layout with ``p`` declared on ``level``; refuses a rule-breaking one."""
    lv = layout.level(level)
    problem = check_partition(lv.type, lv.partitions, lv.partitions, p, key_type)
    if problem is not None:
        raise PartitionError(problem, f"cannot declare {p.name!r} on level {level}: {problem}")
    ordered = list(lv.partitions)
    if p.kind == "range":
        # Keep ranges in bound order ahead of the default.
        ordered = [q for q in ordered if q.kind != DEFAULT] + [p] + [
            q for q in ordered if q.kind == DEFAULT
        ]
    else:
        ordered.append(p)
    return layout.with_level(level, replace(lv, partitions=tuple(ordered)))


def remove_partition(layout: Layout, level: int, name: str) -> Layout:
    lv = layout.level(level)
    if lv.get(name) is None:
        raise PartitionError("unknown_partition", f"no partition {name!r} on level {level}")
    return layout.with_level(
        level, replace(lv, partitions=tuple(p for p in lv.partitions if p.name != name))
    )


def _typed_literal(value: str, key_type: str) -> Column:
    if key_type.lower() == "string":
        return F.lit(value)
    return F.lit(value).cast(spark_type(key_type))


def spark_type(declared: str) -> str:
    """The Spark SQL type for a declared column type."""
    t = declared.strip()
    return "timestamp_ntz" if t.lower() == "timestamp" else t


def route(level: Level, key: Column, key_type: str) -> Column:
    """Name of the partition of ``level`` that takes ``key``; NULL for none.

    Ranges are searched as a balanced tree of comparisons, so a level with
    thousands of daily ranges costs a dozen comparisons per row.  Lists use
    ``IN``, which Spark turns into a hash-set probe for long lists.
    """
    default = F.lit(DEFAULT) if level.has_default else F.lit(None).cast("string")
    if level.type == "range":
        ranges = [p for p in level.partitions if p.kind == "range"]
        bounds = [_typed_literal(p.values[0], key_type) for p in ranges]
        names = [F.lit(p.name) for p in ranges] + [default]

        def tree(lo: int, hi: int) -> Column:
            if lo == hi:
                return names[lo]
            mid = (lo + hi) // 2
            return F.when(key < bounds[mid], tree(lo, mid)).otherwise(tree(mid + 1, hi))

        return F.when(key.isNull(), default).otherwise(tree(0, len(ranges)))
    expr = None
    for p in level.partitions:
        if p.kind != "list":
            continue
        cond = key.isin([_typed_literal(v, key_type) for v in p.values])
        expr = F.when(cond, F.lit(p.name)) if expr is None else expr.when(cond, F.lit(p.name))
    if expr is None:
        return default
    return F.when(key.isNull(), default).otherwise(expr.otherwise(default))


def selection(
    layout: Layout, primary: Sequence[str] | str | None, sub: Sequence[str] | str | None
) -> Column:
    """Predicate on the partition columns for a selection by name.

    Names are OR-ed within a level and AND-ed across levels; ``None`` or an
    empty list selects the whole level.  An undeclared name is an error.
    """
    cond = F.lit(True)
    for i, names in enumerate((primary, sub)):
        if names is None:
            continue
        if isinstance(names, str):
            names = [names]
        names = list(names)
        if not names:
            continue
        lv = layout.level(i)
        unknown = [n for n in names if lv.get(n) is None]
        if unknown:
            raise PartitionError(
                "unknown_partition", f"partitions {unknown} are not declared on level {i}"
            )
        cond = cond & F.col(PART_COLUMNS[i]).isin(names)
    return cond
