"""Warehouse tables with named partitions, on Spark's own catalog.

:class:`Warehouse` creates, changes, reads and writes tables whose rows live
in named range / list / default partitions (see :mod:`wharf.plans.partitions`).
A table is an ordinary managed Spark table in Parquet, ORC or delimited text,
partitioned by the two name columns ``part_l0`` and ``part_l1``.  Its
declaration (columns as declared, format, compression, delimiter, partition
levels and partitions) is kept as JSON in the table's properties, so any
Spark session on the same catalog sees the same partitions.

Writes follow one protocol:

1. check the named target partitions;
2. select and cast the columns in table order;
3. add the partition names with a routing expression that fails the job for a
   row that matches no partition or falls outside the target;
4. rebalance by leaf and ``insertInto`` with dynamic partition overwrite
   (a table option), observing which leaves received rows;
5. when overwriting, truncate the leaves in scope that received none.

A failed job commits nothing, so a failed write leaves the table as it was.
Steps 4 and 5 are not one transaction: one writer per table is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wharf.plans.locator import Locator, parse_locator
from wharf.plans.partitions import (
    DEFAULT,
    LEVEL_TYPES,
    NO_LEVEL,
    PART_COLUMNS,
    Layout,
    Level,
    Partition,
    PartitionError,
    add_partition,
    remove_partition,
    route,
    selection,
    spark_type,
)
from wharf.session import new_run_dir, observed_metric

FORMATS = ("parquet", "orc", "text")
#: Size of the files that compaction makes.
FILE_BYTES = 64 << 20
_SPEC_KEY = "wharf.spec"
_LAYOUT_KEY = "wharf.layout"


class DefinitionError(ValueError):
    """A table declaration that cannot be created."""


@dataclass(frozen=True)
class ColumnDef:
    name: str
    type: str
    comment: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table declaration: columns, storage and up to two partition levels."""

    db: str
    name: str
    columns: tuple[ColumnDef, ...]
    comment: str | None = None
    format: str | None = None
    compress: bool = False
    delimiter: str | None = None
    pri_type: str | None = None
    pri_field: str | None = None
    sub_type: str | None = None
    sub_field: str | None = None

    @property
    def storage_format(self) -> str:
        return self.format or "parquet"

    def column_type(self, name: str) -> str | None:
        for c in self.columns:
            if c.name == name:
                return c.type
        return None

    @property
    def binary_only(self) -> bool:
        return len(self.columns) == 1 and self.columns[0].type.lower() == "binary"

    def level_defs(self) -> list[tuple[str, str]]:
        out = []
        if self.pri_type is not None:
            out.append((self.pri_type, self.pri_field))
            if self.sub_type is not None:
                out.append((self.sub_type, self.sub_field))
        return out

    def problem(self) -> str | None:
        """The first declaration rule this spec breaks, or None."""
        if self.format is not None and self.format not in FORMATS:
            return f"unsupported file format {self.format!r}"
        for t in (self.pri_type, self.sub_type):
            if t is not None and t not in LEVEL_TYPES:
                return f"unsupported partition type {t!r}"
        if self.sub_type is not None and self.pri_type is None:
            return "a sub partition level needs a primary level"
        if not self.columns:
            return "a table needs at least one column"
        names = [c.name for c in self.columns]
        if len(set(n.lower() for n in names)) != len(names):
            return "repeated column name"
        if any(n.lower() in PART_COLUMNS for n in names):
            return "part_l0 and part_l1 are reserved column names"
        for t, f in self.level_defs():
            if f is None:
                return "a partition level needs a key field"
            if f not in names and not self.binary_only:
                return f"partition field {f!r} is not a column"
        if self.storage_format == "text":
            for c in self.columns:
                t = c.type.lower()
                if t == "binary" or t.startswith(("array", "map", "struct")):
                    return f"text tables cannot store {c.type} column {c.name!r}"
        return None

    def to_json(self) -> str:
        d = asdict(self)
        return json.dumps(d)

    @staticmethod
    def from_json(text: str) -> TableSpec:
        d = json.loads(text)
        d["columns"] = tuple(ColumnDef(**c) for c in d["columns"])
        return TableSpec(**d)


def sql_str(s: str) -> str:
    """A Spark SQL string literal for ``s``."""
    out = []
    for ch in s:
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'":
            out.append("\\'")
        elif ord(ch) < 0x20 or ord(ch) == 0x7F:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def _storage(spec: TableSpec) -> tuple[str, dict[str, str]]:
    fmt = spec.storage_format
    if fmt == "parquet":
        using, opts = "parquet", {"compression": "snappy" if spec.compress else "none"}
    elif fmt == "orc":
        using, opts = "orc", {"compression": "zlib" if spec.compress else "none"}
    else:
        using = "csv"
        opts = {
            "sep": spec.delimiter or "\x01",
            "nullValue": "\\N",
            "quote": '"',
            "escape": '"',
            "quoteAll": "true",
            "multiLine": "true",
            "lineSep": "\n",
            "header": "false",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "dateFormat": "yyyy-MM-dd",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
            "compression": "gzip" if spec.compress else "none",
        }
    opts["partitionOverwriteMode"] = "dynamic"
    return using, opts


class Warehouse:
    """Named-partition tables in one Spark catalog.

    ``namespace`` prefixes every physical database name, so several
    environments (or runs) can share one catalog; ``root`` is the folder for
    databases this warehouse creates (the catalog default when None).
    """

    def __init__(self, spark: SparkSession, namespace: str | None = None, root: str | None = None):
        self.spark = spark
        self.namespace = namespace
        self.root = root.rstrip("/") if root else None

    @classmethod
    def for_run(cls, spark: SparkSession, label: str = "run") -> Warehouse:
        """A warehouse of its own under the shared folder, for one job run."""
        root = new_run_dir(spark, label)
        return cls(spark, namespace="w" + root.rsplit("-", 1)[-1], root=root)

    # -- names -------------------------------------------------------------

    def physical_db(self, db: str) -> str:
        d = db.lower()
        return f"{self.namespace}_{d}" if self.namespace else d

    @staticmethod
    def _split(table: str) -> tuple[str, str]:
        if "." not in table:
            raise ValueError(f"name the table as db.table, not {table!r}")
        db, name = table.split(".", 1)
        return db, name

    def ident(self, table: str) -> str:
        db, name = self._split(table)
        return f"`{self.physical_db(db)}`.`{name.lower()}`"

    def _sql(self, text: str) -> DataFrame:
        return self.spark.sql(text)

    # -- definitions -------------------------------------------------------

    def create_table(self, spec: TableSpec, layout: Layout | None = None) -> None:
        """Create a table; ``layout`` may carry partitions declared up front."""
        problem = spec.problem()
        if problem:
            raise DefinitionError(problem)
        table = f"{spec.db}.{spec.name}"
        if self.table_exists(table):
            raise DefinitionError(f"table {table} already exists")
        pdb = self.physical_db(spec.db)
        location = f" LOCATION {sql_str(f'{self.root}/{pdb}.db')}" if self.root else ""
        self._sql(f"CREATE DATABASE IF NOT EXISTS `{pdb}`{location}")
        cols = []
        for c in spec.columns:
            comment = f" COMMENT {sql_str(c.comment)}" if c.comment is not None else ""
            cols.append(f"`{c.name}` {spark_type(c.type)}{comment}")
        cols += [f"`{p}` STRING" for p in PART_COLUMNS]
        using, opts = _storage(spec)
        options = ", ".join(f"{sql_str(k)} = {sql_str(v)}" for k, v in opts.items())
        bare = Layout(tuple(Level(t, f) for t, f in spec.level_defs()))
        if layout is None:
            layout = bare
        elif [(lv.type, lv.field) for lv in layout.levels] != [(lv.type, lv.field) for lv in bare.levels]:
            raise DefinitionError("the partition layout does not match the declared levels")
        comment = f" COMMENT {sql_str(spec.comment)}" if spec.comment is not None else ""
        self._sql(
            f"CREATE TABLE {self.ident(table)} ({', '.join(cols)}) USING {using} "
            f"OPTIONS ({options}) PARTITIONED BY ({', '.join(PART_COLUMNS)}){comment} "
            f"TBLPROPERTIES ({sql_str(_SPEC_KEY)} = {sql_str(spec.to_json())}, "
            f"{sql_str(_LAYOUT_KEY)} = {sql_str(layout.to_json())})"
        )

    def metadata(self, table: str) -> tuple[TableSpec, Layout]:
        """The table's definition and layout as the catalog has them now, whoever changed them."""
        # SHOW TBLPROPERTIES is for display: it masks values that hold words like "token", column comments included
        state = self.spark._jsparkSession.sessionState()
        try:
            name = state.sqlParser().parseTableIdentifier(self.ident(table))
            props = state.catalog().getTableMetadata(name).properties()
        except AnalysisException as e:
            raise DefinitionError(f"table {table} does not exist") from e
        if not props.contains(_SPEC_KEY):
            raise DefinitionError(f"table {table} was not created by wharf")
        return TableSpec.from_json(props.apply(_SPEC_KEY)), Layout.from_json(props.apply(_LAYOUT_KEY))

    def _store_layout(self, table: str, layout: Layout, before: Layout) -> None:
        """Replace the layout ``before``; refused if the table has another one by now."""
        key = self.ident(table)
        if self.metadata(table)[1] != before:
            raise DefinitionError(f"the partitions of {table} were changed by another writer")
        self._sql(
            f"ALTER TABLE {key} SET TBLPROPERTIES ({sql_str(_LAYOUT_KEY)} = {sql_str(layout.to_json())})"
        )

    def add_range_partition(self, table: str, name: str, upper_bound: str, level: int = 0) -> None:
        """Declare range ``name`` below ``upper_bound``; it must exceed every bound."""
        self._declare(table, level, Partition(name, "range", (str(upper_bound),)))

    def add_list_partition(self, table: str, name: str, values: Sequence[str], level: int = 0) -> None:
        """Declare list ``name``; its values may not belong to another list."""
        self._declare(table, level, Partition(name, "list", tuple(str(v) for v in values)))

    def add_default_partition(self, table: str, level: int = 0) -> None:
        """Declare the catch-all partition of a level."""
        self._declare(table, level, Partition(DEFAULT, DEFAULT, ()))

    def declare_partitions(self, table: str, level: int, partitions: Sequence[Partition]) -> None:
        """Declare several partitions of one level in order, as one change."""
        spec, layout = self.metadata(table)
        lv = layout.level(level)
        key_type = spec.column_type(lv.field)
        new_layout = layout
        for p in partitions:
            new_layout = add_partition(new_layout, level, p, key_type)
        if lv.has_default and key_type is not None and any(p.kind != DEFAULT for p in partitions):
            self._reroute_default(table, spec, new_layout, level)
        self._store_layout(table, new_layout, layout)

    def _declare(self, table: str, level: int, p: Partition) -> None:
        spec, layout = self.metadata(table)
        lv = layout.level(level)
        key_type = spec.column_type(lv.field)
        new_layout = add_partition(layout, level, p, key_type)
        if p.kind != DEFAULT and lv.has_default and key_type is not None:
            self._reroute_default(table, spec, new_layout, level)
        self._store_layout(table, new_layout, layout)

    def _reroute_default(self, table: str, spec: TableSpec, layout: Layout, level: int) -> None:
        """Move rows that a new partition now takes out of ``default``."""
        key = self.ident(table)
        pc = PART_COLUMNS[level]
        lv = layout.level(level)
        key_type = spec.column_type(lv.field)
        new_route = route(lv, F.col(lv.field), key_type)
        src = self.spark.table(key).where(F.col(pc) == DEFAULT)
        if src.where(new_route != DEFAULT).isEmpty():
            return
        moved = src.withColumn(pc, new_route)
        written = self._insert(key, moved, overwrite=True, scope=None, truncate=False)
        for leaf in self._existing_leaves(key):
            if leaf[level] == DEFAULT and leaf not in written:
                self._truncate_leaf(key, leaf)

    def drop_partition(self, table: str, name: str, level: int = 0) -> None:
        """Remove a partition and its rows (at level 1, under every primary)."""
        spec, layout = self.metadata(table)
        new_layout = remove_partition(layout, level, name)
        key = self.ident(table)
        for leaf in self._existing_leaves(key):
            if leaf[level] == name:
                self._sql(
                    f"ALTER TABLE {key} DROP IF EXISTS PARTITION ({self._leaf_spec(leaf)})"
                )
        self._store_layout(table, new_layout, layout)

    def truncate_partition(self, table: str, name: str, sub_name: str | None = None) -> None:
        """Empty a primary partition, or one leaf; definitions stay."""
        _, layout = self.metadata(table)
        selection(layout, [name], [sub_name] if sub_name else None)
        key = self.ident(table)
        for leaf in self._existing_leaves(key):
            if leaf[0] == name and (sub_name is None or leaf[1] == sub_name):
                self._truncate_leaf(key, leaf)

    def truncate_table(self, table: str) -> None:
        self.metadata(table)
        self._sql(f"TRUNCATE TABLE {self.ident(table)}")

    def drop_table(self, table: str) -> None:
        self._sql(f"DROP TABLE IF EXISTS {self.ident(table)}")

    # -- metadata ----------------------------------------------------------

    def table_exists(self, table: str) -> bool:
        db, name = self._split(table)
        pdb = self.physical_db(db)
        if not self.spark.catalog.databaseExists(pdb):
            return False
        return self.spark.catalog.tableExists(f"`{pdb}`.`{name.lower()}`")

    def partition_exists(self, table: str, name: str) -> bool:
        """Whether ``name`` is declared at level 0 or 1; rows are not needed."""
        if not self.table_exists(table):
            return False
        _, layout = self.metadata(table)
        return any(lv.get(name) is not None for lv in layout.levels)

    def table_info(self, table: str) -> dict:
        spec, _ = self.metadata(table)
        return {
            "db_name": spec.db,
            "tbl_name": spec.name,
            "comment": spec.comment,
            "format": spec.storage_format,
            "compressed": spec.compress,
            "col_names": [c.name for c in spec.columns],
            "col_types": [c.type.lower() for c in spec.columns],
            "col_comments": [c.comment for c in spec.columns],
            "pri_part_field": spec.pri_field if spec.pri_type else None,
            "pri_part_type": spec.pri_type,
            "sub_part_field": spec.sub_field if spec.sub_type else None,
            "sub_part_type": spec.sub_type,
            "field_delimiter": spec.delimiter,
        }

    def list_partitions(self, table: str) -> list[dict]:
        _, layout = self.metadata(table)
        return [
            {"level": i, "name": p.name, "kind": p.kind, "values": list(p.values)}
            for i, lv in enumerate(layout.levels)
            for p in lv.partitions
        ]

    def declared_leaves(self, table: str) -> DataFrame:
        """One row (part_l0, part_l1) per declared leaf, NULL for a missing level."""
        _, layout = self.metadata(table)
        rows = [
            (a if a != NO_LEVEL else None, b if b != NO_LEVEL else None)
            for a, b in layout.leaves()
        ]
        return self.spark.createDataFrame(rows, "part_l0 string, part_l1 string")

    def row_count(self, table: str, partitions=None, subpartitions=None) -> int:
        return self.read(table, partitions, subpartitions).count()

    def count_rows(self, table: str, partitions=None, subpartitions=None) -> DataFrame:
        """A one-row DataFrame ``n_rows`` for a selection; 0 when empty."""
        return self.read(table, partitions, subpartitions).agg(F.count(F.lit(1)).alias("n_rows"))

    def location(self, table: str) -> str:
        rows = (
            self._sql(f"DESCRIBE TABLE EXTENDED {self.ident(table)}")
            .where(F.col("col_name") == "Location")
            .collect()
        )
        return rows[0]["data_type"]

    def stored_files(self, table: str) -> DataFrame:
        """Data files of a table: (part_l0, part_l1, length); listing only."""
        self.metadata(table)
        files = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(self.location(table))
        )

        def part(i: int) -> Column:
            name = F.regexp_extract(F.col("path"), f"/{PART_COLUMNS[i]}=([^/]+)/", 1)
            return F.reflect(F.lit("java.net.URLDecoder"), F.lit("decode"), name, F.lit("UTF-8"))

        return files.select(part(0).alias("part_l0"), part(1).alias("part_l1"), F.col("length"))

    def leaf_files(self, table: str) -> DataFrame:
        """Data files and their bytes per declared leaf: ``n_files`` and ``size_bytes``, 0 for an empty one."""
        files = self.stored_files(table).groupBy(*PART_COLUMNS).agg(F.count("*").alias("n_files"), F.sum("length").alias("size_bytes"))
        files = files.select(*[F.when(F.col(p) != NO_LEVEL, F.col(p)).alias(p) for p in PART_COLUMNS], "n_files", "size_bytes")
        leaves, known = self.declared_leaves(table).alias("leaf"), files.alias("file")
        same = [F.col(f"leaf.{p}").eqNullSafe(F.col(f"file.{p}")) for p in PART_COLUMNS]
        counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_files", "size_bytes")]
        return leaves.join(known, same, "left").select("leaf.*", *counts)

    def leaf_sizes(self, table: str) -> DataFrame:
        """Stored bytes per declared leaf (0 for a leaf without files)."""
        sizes = self.stored_files(table).groupBy("part_l0", "part_l1").agg(
            F.sum("length").alias("size_bytes")
        )
        leaves = self.declared_leaves(table).select(
            F.coalesce("part_l0", F.lit(NO_LEVEL)).alias("k0"),
            F.coalesce("part_l1", F.lit(NO_LEVEL)).alias("k1"),
            "part_l0",
            "part_l1",
        )
        return leaves.join(
            sizes.withColumnRenamed("part_l0", "k0").withColumnRenamed("part_l1", "k1"),
            ["k0", "k1"],
            "left",
        ).select("part_l0", "part_l1", F.coalesce("size_bytes", F.lit(0)).cast("bigint").alias("size_bytes"))

    def table_size(self, table: str, partitions=None, subpartitions=None) -> int:
        _, layout = self.metadata(table)
        cond = selection(layout, partitions, subpartitions)
        row = self.stored_files(table).where(cond).agg(F.sum("length")).collect()[0][0]
        return int(row or 0)

    # -- reads -------------------------------------------------------------

    def read(
        self,
        table: str,
        partitions: Sequence[str] | str | None = None,
        subpartitions: Sequence[str] | str | None = None,
        with_partitions: bool = False,
    ) -> DataFrame:
        """Typed rows of the selected partitions (all when None or empty)."""
        spec, layout = self.metadata(table)
        df = self.spark.table(self.ident(table)).where(selection(layout, partitions, subpartitions))
        cols: list[Column] = [F.col(f"`{c.name}`") for c in spec.columns]
        if with_partitions:
            cols += [
                F.when(F.col(p) != NO_LEVEL, F.col(p)).alias(p) for p in PART_COLUMNS
            ]
        return df.select(*cols)

    def read_strings(self, table: str, partitions=None, subpartitions=None) -> DataFrame:
        """Each row as ``fields ARRAY<STRING>`` in column order; NULL stays NULL."""
        spec, _ = self.metadata(table)
        df = self.read(table, partitions, subpartitions)
        return df.select(F.array(*[F.col(f"`{c.name}`").cast("string") for c in spec.columns]).alias("fields"))

    def read_bytes(self, table: str, partitions=None, subpartitions=None) -> DataFrame:
        """Each row as ``fields ARRAY<BINARY>``: the UTF-8 bytes of each field."""
        spec, _ = self.metadata(table)
        df = self.read(table, partitions, subpartitions)
        fields = []
        for c in spec.columns:
            col = F.col(f"`{c.name}`")
            fields.append(col if c.type.lower() == "binary" else col.cast("string").cast("binary"))
        return df.select(F.array(*fields).alias("fields"))

    def read_records(self, table: str, partitions=None, subpartitions=None) -> DataFrame:
        """The opaque records of a binary table, one ``value`` per row."""
        spec, _ = self.metadata(table)
        if not spec.binary_only:
            raise DefinitionError(f"{table} is not a binary record table")
        return self.read(table, partitions, subpartitions)

    def read_url(self, url: str, view: str = "typed") -> DataFrame:
        loc = parse_locator(url)
        table = self._resolve(loc)
        reader = {"typed": self.read, "strings": self.read_strings, "bytes": self.read_bytes, "records": self.read_records}[view]
        return reader(table, list(loc.primary), list(loc.sub))

    def _resolve(self, loc: Locator) -> str:
        table = loc.qualified
        if not self.table_exists(table):
            raise DefinitionError(f"table {table} does not exist")
        return table

    # -- writes ------------------------------------------------------------

    def write(
        self,
        df: DataFrame,
        table: str,
        partition: str | None = None,
        subpartition: str | None = None,
        overwrite: bool = True,
        keep_untouched: bool = False,
    ) -> set[tuple[str, str]]:
        """Write typed rows, matching columns by name.

        Without a target every row is routed; with one, a row routed
        elsewhere fails the write.  Overwrite (the default) replaces the
        whole addressed scope, even with empty input, and nothing else; with
        ``keep_untouched`` it replaces only the leaves that ``df`` has rows for.
        Returns the leaves that received rows.
        """
        spec, layout = self.metadata(table)
        selection(layout, partition, subpartition)
        cols = [
            F.col(f"`{c.name}`").cast(spark_type(c.type)).alias(c.name) for c in spec.columns
        ]
        return self._write_rows(table, spec, layout, df.select(*cols), partition, subpartition, overwrite, not keep_untouched)

    def write_strings(
        self,
        df: DataFrame,
        table: str,
        partition: str | None = None,
        subpartition: str | None = None,
        overwrite: bool = True,
        column: str = "fields",
    ) -> set[tuple[str, str]]:
        """Write lists of strings by position, casting each to its column type.

        A list of the wrong length or an element that does not cast fails the
        whole write before anything is committed.
        """
        spec, layout = self.metadata(table)
        selection(layout, partition, subpartition)
        arr = F.col(column)
        n = len(spec.columns)
        cols = []
        for i, c in enumerate(spec.columns):
            elem = F.get(arr, i)
            typed = elem.try_cast(spark_type(c.type))
            checked = F.when(
                elem.isNotNull() & typed.isNull(),
                F.raise_error(F.concat(F.lit(f"field {i + 1} does not cast to {c.type}: "), elem)),
            ).otherwise(typed)
            if i == 0:
                checked = F.when(
                    arr.isNull() | (F.size(arr) != n),
                    F.raise_error(F.concat(F.lit(f"a list must have {n} fields, not "), F.coalesce(F.size(arr).cast("string"), F.lit("NULL")))),
                ).otherwise(checked)
            cols.append(checked.alias(c.name))
        return self._write_rows(table, spec, layout, df.select(*cols), partition, subpartition, overwrite)

    def write_records(
        self,
        df: DataFrame,
        table: str,
        partition: str | None = None,
        subpartition: str | None = None,
        overwrite: bool = True,
        column: str = "value",
    ) -> set[tuple[str, str]]:
        """Store serialized messages byte for byte into a binary table.

        When the partition key is not stored the target is mandatory and every
        row goes to it.
        """
        spec, layout = self.metadata(table)
        if not spec.binary_only:
            raise DefinitionError(f"{table} is not a binary record table")
        selection(layout, partition, subpartition)
        value = spec.columns[0].name
        rows = df.select(F.col(column).cast("binary").alias(value), *[c for c in df.columns if c != column])
        return self._write_rows(table, spec, layout, rows, partition, subpartition, overwrite)

    def write_url(self, df: DataFrame, url: str, overwrite: bool = True, view: str = "typed") -> set[tuple[str, str]]:
        loc = parse_locator(url)
        if len(loc.primary) > 1 or len(loc.sub) > 1:
            raise ValueError("a write locator names at most one partition per level")
        table = self._resolve(loc)
        writer = {"typed": self.write, "strings": self.write_strings, "records": self.write_records}[view]
        return writer(
            df,
            table,
            loc.primary[0] if loc.primary else None,
            loc.sub[0] if loc.sub else None,
            overwrite,
        )

    def routes(self, table: str, df: DataFrame) -> list[Column]:
        """Partition-name columns for rows of ``df`` (NULL where none takes it)."""
        spec, layout = self.metadata(table)
        out = []
        for i in range(2):
            if i >= len(layout.levels):
                out.append(F.lit(None).cast("string").alias(PART_COLUMNS[i]))
                continue
            lv = layout.levels[i]
            t = spec.column_type(lv.field)
            out.append(route(lv, F.col(lv.field).cast(spark_type(t)), t).alias(PART_COLUMNS[i]))
        return out

    def _write_rows(
        self,
        table: str,
        spec: TableSpec,
        layout: Layout,
        rows: DataFrame,
        partition: str | None,
        subpartition: str | None,
        overwrite: bool,
        truncate: bool = True,
    ) -> set[tuple[str, str]]:
        targets = (partition, subpartition)
        parts = []
        for i in range(2):
            target = targets[i]
            if i >= len(layout.levels):
                parts.append(F.lit(NO_LEVEL).alias(PART_COLUMNS[i]))
                continue
            lv = layout.levels[i]
            key_type = spec.column_type(lv.field)
            if key_type is None:
                if target is None:
                    raise DefinitionError(
                        f"the level {i} key {lv.field!r} is not stored: name the target partition"
                    )
                parts.append(F.lit(target).alias(PART_COLUMNS[i]))
                continue
            key = F.col(f"`{lv.field}`")
            r = route(lv, key, key_type)
            checked = F.when(
                r.isNull(),
                F.raise_error(
                    F.concat(
                        F.lit(f"no partition of level {i} takes {lv.field} = "),
                        F.coalesce(key.cast("string"), F.lit("NULL")),
                    )
                ),
            )
            if target is not None:
                checked = checked.when(
                    r != F.lit(target),
                    F.raise_error(
                        F.concat(F.lit(f"row belongs to partition "), r, F.lit(f", not to the target {target}"))
                    ),
                )
            parts.append(checked.otherwise(r).alias(PART_COLUMNS[i]))
        data = rows.select(*[F.col(f"`{c}`") for c in rows.columns[: len(spec.columns)]], *parts)
        return self._insert(self.ident(table), data, overwrite, targets, truncate)

    def _insert(
        self,
        key: str,
        data: DataFrame,
        overwrite: bool,
        scope: tuple[str | None, str | None] | None,
        truncate: bool,
    ) -> set[tuple[str, str]]:
        obs = Observation(f"leaves_{uuid.uuid4().hex}")
        observed = data.observe(
            obs, F.collect_set(F.struct(F.col("part_l0"), F.col("part_l1"))).alias("leaves")
        )
        observed.hint("rebalance", *PART_COLUMNS).write.insertInto(key, overwrite=overwrite)
        leaves = observed_metric(obs, "leaves")
        if leaves is None:  # no task reported: ask the rows themselves before any leaf counts as untouched
            leaves = data.select(*PART_COLUMNS).distinct().collect()
        written = {(r[0], r[1]) for r in leaves}
        if overwrite and truncate:
            pri, sub = scope if scope else (None, None)
            for leaf in self._existing_leaves(key):
                in_scope = (pri is None or leaf[0] == pri) and (sub is None or leaf[1] == sub)
                if in_scope and leaf not in written:
                    self._truncate_leaf(key, leaf)
        return written

    # -- upkeep ------------------------------------------------------------

    def delete_rows(self, table: str, keys: DataFrame, on: str) -> set[tuple[str, str]]:
        """Delete the rows whose column ``on`` is among ``keys``; returns the leaves rewritten or emptied.

        Only leaves that hold such rows are written anew, so all other files
        stay as they are.  Rows with NULL in ``on`` stay.  If the job fails the
        old rows are still there, and running it again deletes what is left.
        """
        self.metadata(table)
        key = self.ident(table)
        rows, keys = self.spark.table(key), keys.select(on).distinct()
        touched = {tuple(r) for r in rows.join(keys, on, "left_semi").select(*PART_COLUMNS).distinct().collect()}
        if not touched:
            return touched
        inside = F.struct(*PART_COLUMNS).isin([F.struct(F.lit(a), F.lit(b)) for a, b in sorted(touched)])
        # the partition columns alone prune folders; the pair then picks the leaves
        primary, sub = (sorted({leaf[i] for leaf in touched}) for i in (0, 1))
        kept = rows.where(F.col(PART_COLUMNS[0]).isin(primary) & F.col(PART_COLUMNS[1]).isin(sub) & inside)
        kept = kept.join(keys, on, "left_anti").select(rows.columns)
        written = self._insert(key, kept, overwrite=True, scope=None, truncate=False)
        for leaf in touched - written:
            self._truncate_leaf(key, leaf)
        return touched

    def compact(self, table: str, file_bytes: int = FILE_BYTES) -> set[tuple[str, str]]:
        """Rewrite leaves of many small files into files of about ``file_bytes``; returns those leaves.

        A leaf may keep one file and another one for every ``file_bytes`` it
        holds.  Leaves within that bound are left alone.  If the job fails the
        old files are still there.
        """
        self.metadata(table)
        key = self.ident(table)
        done: set[tuple[str, str]] = set()
        while True:
            files = self.stored_files(table).groupBy(*PART_COLUMNS).agg(F.count("*").alias("n"), F.sum("length").alias("size"))
            allowed = (1 + F.floor(F.col("size") / file_bytes)).cast("int")
            worn = {(r[0], r[1]): r[2] for r in files.where(F.col("n") > allowed).select(*PART_COLUMNS, allowed).collect()}
            if not worn:
                return done
            # rewritten rows can take less room than before, so the next turn may find a leaf that needs still fewer files
            targets = self.spark.createDataFrame([(*leaf, n) for leaf, n in worn.items()], "part_l0 string, part_l1 string, _files int")
            rows = self.spark.table(key)
            dealt = rows.withColumn("_row", F.monotonically_increasing_id()).join(F.broadcast(targets), list(PART_COLUMNS))
            dealt = dealt.repartition(*PART_COLUMNS, F.col("_row") % F.col("_files"))
            dealt.select(rows.columns).write.insertInto(key, overwrite=True)
            done |= set(worn)

    # -- leaves on disk ----------------------------------------------------

    def _existing_leaves(self, key: str) -> list[tuple[str, str]]:
        out = []
        for r in self._sql(f"SHOW PARTITIONS {key}").collect():
            kv = dict(p.split("=", 1) for p in r[0].split("/"))
            out.append((unquote(kv["part_l0"]), unquote(kv["part_l1"])))
        return out

    @staticmethod
    def _leaf_spec(leaf: tuple[str, str]) -> str:
        return f"part_l0 = {sql_str(leaf[0])}, part_l1 = {sql_str(leaf[1])}"

    def _truncate_leaf(self, key: str, leaf: tuple[str, str]) -> None:
        self._sql(f"TRUNCATE TABLE {key} PARTITION ({self._leaf_spec(leaf)})")


def spec_from_row(row) -> TableSpec:
    """A :class:`TableSpec` from a row shaped like a table-definition record."""
    return TableSpec(
        db=row["db_name"],
        name=row["tbl_name"],
        columns=tuple(ColumnDef(c["name"], c["type"], c["comment"]) for c in row["cols"]),
        comment=row["tbl_comment"],
        format=row["file_format"],
        compress=bool(row["compress"]),
        delimiter=row["field_delimiter"],
        pri_type=row["pri_part_type"],
        pri_field=row["pri_part_field"],
        sub_type=row["sub_part_type"],
        sub_field=row["sub_part_field"],
    )


__all__ = [
    "ColumnDef",
    "DefinitionError",
    "PartitionError",
    "TableSpec",
    "Warehouse",
    "sql_str",
    "spec_from_row",
]
