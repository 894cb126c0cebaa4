"""Exact copies of texts, found by radix tries that own the texts of one length and hash.

1. Each task puts the texts it reads into a trie of its own, so a text leaves
   the task once, with the ids of its copies there, however often it occurs.
2. Texts are dealt by length and content hash, so all copies of a text meet in
   one task.  That task owns them: it inserts the whole byte strings into one
   compressed trie, whose terminal nodes hold the id that stays.
3. A trie that has reached its size limit grows no new subtrees.  A text that
   would need one is passed on whole, and so is every later copy of it, to the
   tries of the next round; texts that the trie already holds still end there.

Texts are compared byte by byte; the hash only decides where they meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.jobs.common import read_table
from wharf.llm.stored import stored

#: Bytes of different texts that a reading task and an owning task hold at once.
READ_BYTES, OWNED_BYTES = 32 << 20, 192 << 20
#: Bytes of text, or rows, that are handed back to Spark at once.
OUT_BYTES, OUT_ROWS = 4 << 20, 10_000


class _Node:
    __slots__ = ("children", "label", "value")

    def __init__(self, label: bytes, value=None):
        self.label = label
        self.children: dict[int, _Node] = {}
        self.value = value


def _shared(a: bytes, b: bytes) -> int:
    """How many bytes two strings have in common at the beginning."""
    same, differ = 0, min(len(a), len(b)) + 1
    while differ - same > 1:
        middle = (same + differ) // 2
        if a[same:middle] == b[same:middle]:
            same = middle
        else:
            differ = middle
    return same


class RadixTrie:
    """A compressed trie over byte strings with a value at each string's terminal node."""

    def __init__(self):
        self.root = _Node(b"")
        self.size = 0

    def place(self, text: bytes, new_value: Callable[[], object], *, grow: bool = True):
        """The value held for ``text``; a new text gets ``new_value()``, or None and no place unless ``grow``."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                if not grow:
                    return None
                child = node.children[text[at]] = _Node(text[at:])
                self.size += len(child.label)
            elif not text.startswith(child.label, at):
                if not grow:
                    return None
                cut = _shared(child.label, text[at : at + len(child.label)])
                upper = node.children[text[at]] = _Node(child.label[:cut])
                child.label = child.label[cut:]
                upper.children[child.label[0]] = child
                child = upper
            node, at = child, at + len(child.label)
        if node.value is None and grow:
            node.value = new_value()
        return node.value


def _in_parts(rows: Iterator[tuple[int, tuple]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows, each with the bytes it holds, as record batches of bounded size."""
    held, weight = [], 0
    for size, row in rows:
        held.append(row)
        weight += size
        if weight >= OUT_BYTES or len(held) >= OUT_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_READ = pa.schema([("text", pa.binary()), ("ids", pa.list_(pa.int64()))])
_OWNED = pa.schema(
    [("first", pa.int64()), ("keep", pa.int64()), ("copies", pa.int64()), ("sha256", pa.string()), *_READ]
)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each different text among those of a task, with the ids of its rows."""

    def groups() -> Iterator[tuple[int, tuple]]:
        trie, found = RadixTrie(), []
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            for key, text in zip(batch.column(0).to_pylist(), texts, strict=True):
                text = text.as_py() or b""

                def first_copy(text: bytes = text) -> list:
                    found.append((text, []))
                    return found[-1][1]

                trie.place(text, first_copy).append(key)
            if trie.size > READ_BYTES:
                yield from ((len(text), (text, ids)) for text, ids in found)
                trie, found = RadixTrie(), []
        yield from ((len(text), (text, ids)) for text, ids in found)

    yield from _in_parts(groups(), _READ)


def _own(keep: Callable, limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Three kinds of rows: members of a text's group, then the groups themselves, and texts passed on."""

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[int, tuple]]:
            trie, groups = RadixTrie(), []
            for batch in batches:
                for text, ids in zip(batch.column(0), batch.column(1), strict=True):
                    text, ids = text.as_py(), ids.as_py()

                    def group(text: bytes = text, ids: list = ids) -> list:
                        groups.append([len(groups), None, 0, hashlib.sha256(text).hexdigest()])
                        return groups[-1]

                    owner = trie.place(text, group, grow=trie.size < limit)
                    if owner is None:
                        yield len(text), (None, None, None, None, text, ids)
                        continue
                    known = [key for key in (owner[1], *ids) if key is not None]
                    owner[1] = keep(known) if known else None
                    owner[2] += len(ids)
                    yield 8 * len(ids), (owner[0], None, None, None, None, ids)
            yield from ((64, (*owner, None, None)) for owner in groups)

        yield from _in_parts(rows(), _OWNED)

    return own


def exact_copies(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "largest",
    owned_bytes: int = OWNED_BYTES,
) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of documents with equal texts the one of the ``largest`` (or ``smallest``)
    id stays.  NULL counts as the empty text.  Ids are integers; a NULL id stays
    only if no copy has an id, and then ``keep_id`` is NULL and ``kept`` true.
    Rows that share an id and a text are kept or dropped together.  An empty
    table gives no rows; other columns are left out.
    """
    choose = {"largest": max, "smallest": min}[keep]
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    waiting = texts.mapInArrow(_read, "text binary, ids array<long>")
    schema = "first long, keep long, copies long, sha256 string, text binary, ids array<long>"
    found = None
    while True:
        dealt = waiting.repartition(F.octet_length("text"), F.xxhash64("text"))
        owned = dealt.mapInArrow(_own(choose, owned_bytes), schema)
        # a group's number is its own within a task only
        owned = stored(owned.withColumn("task", F.spark_partition_id()), "copies")
        members = owned.where("first is not null and ids is not null").select("task", "first", "ids")
        groups = owned.where("copies is not null").select("task", "first", "keep", "copies", "sha256")
        part = members.join(groups, ["task", "first"])
        found = part if found is None else found.unionByName(part)
        waiting = owned.where("text is not null").select("text", "ids")
        if waiting.isEmpty():
            break
    rows = found.select(F.explode("ids").alias("id"), "keep", "copies", "sha256")
    return rows.select(
        F.col("id").alias(id_col),
        F.col("keep").alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep")).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )


def without_exact_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each text, the one of the largest id; all columns stay as they were."""
    found = exact_copies(docs, id_col=id_col, text_col=text_col)
    return docs.join(found.where("not kept").select(id_col).distinct(), id_col, "left_anti").select(docs.columns)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat the text of another one, and which of them stays."""
    return exact_copies(read_table(spark, folder, "documents"))
