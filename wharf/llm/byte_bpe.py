"""Byte-level BPE token ids of whole texts, and the texts back from the ids.

Encoding is a tree reduction.  A long text is cut in half, the halves are
encoded on their own, and neighbours are joined by encoding a window around
the seam again.  The window grows until the tokens outside it cannot change:

* between a visible character and a following space the split pattern always
  ends a match, so tokens beyond such a place never depend on the other side;
* within one match (a very long run without spaces), a token sequence is the
  encoding exactly when each neighbouring pair of tokens is the encoding of
  its own bytes, so two pairs at the window's edges prove the rest.

Short texts are a single leaf of that tree.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.jobs.common import read_table

#: How the vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Characters of a text, or bytes of one match, that are encoded in one go.
LEAF = 4096


class TreeEncoder:
    """Encodes and decodes with the ranks of one ``.tiktoken`` file."""

    def __init__(self, rank_file: bytes, leaf: int = LEAF):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self._base = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._matches = regex.compile(SPLIT_PATTERN)
        self._leaf = leaf

    def encode(self, text: str) -> list[int]:
        if len(text) <= self._leaf:
            return self._base.encode_ordinary(text)
        middle = len(text) // 2
        left, right = self.encode(text[:middle]), self.encode(text[middle:])
        start, end = self._settled(text, middle)
        return self._before(left, text[start:middle]) + self._window(text[start:end]) + self._after(right, text[middle:end])

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self._leaf:
            return self._base.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    @staticmethod
    def _settled(text: str, middle: int) -> tuple[int, int]:
        """The nearest places on both sides of the seam where a match must end."""

        def ends_match(i: int) -> bool:
            return text[i] in " \n" and not text[i - 1].isspace()

        start, end = middle, middle
        while start > 0 and not ends_match(start):
            start -= 1
        while end < len(text) and not ends_match(end):
            end += 1
        return start, end

    def _before(self, ids: list[int], dropped: str) -> list[int]:
        """``ids`` without the tokens that spell ``dropped`` at their end."""
        left, at = len(dropped.encode()), len(ids)
        while left > 0:
            at -= 1
            left -= len(self._base.decode_single_token_bytes(ids[at]))
        return ids[:at]

    def _after(self, ids: list[int], dropped: str) -> list[int]:
        """``ids`` without the tokens that spell ``dropped`` at their start."""
        left, at = len(dropped.encode()), 0
        while left > 0:
            left -= len(self._base.decode_single_token_bytes(ids[at]))
            at += 1
        return ids[at:]

    def _window(self, text: str) -> list[int]:
        if len(text) <= self._leaf:
            return self._base.encode_ordinary(text)
        return [token for match in self._matches.findall(text) for token in self._run(match.encode())]

    def _run(self, data: bytes) -> list[int]:
        """The tokens of one match of the split pattern."""
        if len(data) <= self._leaf:
            return self._base._encode_single_piece(data)
        middle = len(data) // 2
        left, right = self._run(data[:middle]), self._run(data[middle:])
        width = 4
        while True:
            window = self._base._encode_single_piece(self._base.decode_bytes(left[-width:] + right[:width]))
            if self._stable(left[:-width][-1:] + window[:1]) and self._stable(window[-1:] + right[width:][:1]):
                return left[:-width] + window + right[width:]
            width *= 2

    def _stable(self, pair: list[int]) -> bool:
        return len(pair) < 2 or self._base._encode_single_piece(self._base.decode_bytes(pair)) == pair


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes) -> TreeEncoder:
    return TreeEncoder(rank_file)


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's bytes; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, rank_file: bytes, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``token_ids`` and the ``decoded`` bytes.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers, the
    layout training shards use.  A NULL text counts as an empty one, which has
    no tokens.  Repeated rows stay; other columns are left out.
    """

    @F.pandas_udf("token_ids binary, decoded binary")
    def tokens(texts: pd.Series) -> pd.DataFrame:
        encoder = _encoder(rank_file)
        rows = []
        for text in texts:
            ids = encoder.encode(text or "")
            rows.append((np.array(ids, "<u4").tobytes(), encoder.decode(ids)))
        return pd.DataFrame(rows, columns=["token_ids", "decoded"])

    return docs.select(F.col(id_col), tokens(F.col(text_col)).alias("tokens")).select(id_col, "tokens.*")


def token_digests(spark: SparkSession, folder: str, *, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text they decode to."""
    encoded = encode_texts(read_table(spark, folder, "documents"), read_vocabulary(VOCABULARY, tokenizer_dir))
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
