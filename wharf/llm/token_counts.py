"""Token counts of whole texts by a compiled finite-state transducer.

The vocabulary's merge rules are compiled into a deterministic transducer: it
reads a word symbol by symbol, and each transition says by how much the number
of tokens changes.  A state holds, for every place where a token that is still
open could have begun, the token before that place and the count up to it.
Only places within the longest token matter, so the machine is finite.  It is
compiled as texts need it: a transition is worked out once and then looked up.

A text is cut into chunks after white space.  There the machine is always back
in its start state, so a chunk's map from entry state to exit state and count
is a constant, and composing the maps of all chunks is a running sum.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache
from itertools import accumulate

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.jobs.common import read_table
from wharf.llm.byte_bpe import read_vocabulary

VOCABULARY = "word_bpe_49k.json"
#: Texts with more tokens than this do not fit one training sequence.
TOKEN_LIMIT = 2048
#: Characters of a text that are read at once.
CHUNK = 1 << 16
#: Counts and states kept for looking up; beyond that the worker starts afresh.
MAX_WORDS, MAX_STATES = 400_000, 300_000
#: ``str.split`` takes these for spaces, the tokenizer does not.
NOT_SPACE = re.compile("[\x1c-\x1f]")
#: Marks the last symbol of a word; no byte maps to it.
END = "Ā"


def _byte_symbols() -> dict[int, str]:
    """Byte-level vocabularies write each byte as a printable character: itself, or the next free one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {ord(chr(b)): chr(b) for b in printable} | {256 + i: chr(b) for i, b in enumerate(others)}


class State(dict):
    """Transitions of one state: symbol to (next state, change of the token count).

    ``open`` lists (text since a place where a token may have begun, token
    before that place, tokens up to there minus tokens up to here).
    """

    __slots__ = ("machine", "open")

    def __init__(self, machine: Transducer, opened: tuple):
        self.machine, self.open = machine, opened

    def __missing__(self, symbol: str) -> tuple[State | None, int]:
        step = self[symbol] = self.machine.compile(self.open, symbol)
        return step


class Counts(dict):
    """Token counts of the stretches between spaces that were read before."""

    def __init__(self, machine: Transducer):
        self._machine = machine

    def __missing__(self, run: str) -> int:
        if run.isalpha():
            n = self._machine.word(run)
        elif run[-1] in ".,!?;:" and run[:-1].isalpha():
            n = self[run[:-1]] + self._machine.word(run[-1])
        else:
            n = sum(map(self._machine.word, self._machine.words.findall(run)))
        self[run] = n
        return n


class Transducer:
    def __init__(self, tokenizer_file: bytes):
        model = json.loads(tokenizer_file)
        suffix, symbols = model["model"]["end_of_word_suffix"], _byte_symbols()

        def raw(token: str) -> str:
            return token.removesuffix(suffix).translate(symbols) + END * token.endswith(suffix)

        merges = [(raw(a), raw(b)) for a, b in model["model"]["merges"]]
        self._rank = {pair: rank for rank, pair in enumerate(merges)}
        self._parts = {a + b: (a, b) for a, b in merges}
        self._prefixes = {token[:i] for token in self._parts for i in range(1, len(token.removesuffix(END)))}
        self._tokens = {raw(token) for token in model["model"]["vocab"]}
        self._specials = re.compile("|".join(re.escape(t["content"]) for t in model["added_tokens"]))
        self.words = regex.compile(model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._states: dict[tuple, State] = {}
        self._counts = Counts(self)
        self._start = State(self, (("", "", 0),))
        self._edges: dict[tuple[str, bool], list[tuple[str, float, float]]] = {}

    def _edge(self, token: str, last: bool) -> list[tuple[str, float, float]]:
        """Parts at one end of ``token``, each with the ranks at which it forms and is merged away."""
        if (found := self._edges.get((token, last))) is None:
            found, gone = [], float("inf")
            part = token
            while part in self._parts:
                made = self._rank[self._parts[part]]
                found.append((part, made, gone))
                part, gone = self._parts[part][last], made
            found.append((part, -1, gone))
            self._edges[token, last] = found
        return found

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether no merge rule applies across the border of two tokens while both sides are being formed."""
        for a, a_made, a_gone in self._edge(left, True):
            for b, b_made, b_gone in self._edge(right, False):
                rank = self._rank.get((a, b))
                if rank is not None and max(a_made, b_made) < rank < a_gone and rank <= b_gone:
                    return False
        return True

    def compile(self, opened: tuple, symbol: str) -> tuple[State | None, int]:
        for text, before, count in opened:
            token = text + symbol
            if token in self._tokens and (not before or self._stay_apart(before, token)):
                break
        change = count + 1
        if symbol.endswith(END):
            return None, change
        still = [(t + symbol, b, n - change) for t, b, n in opened if t + symbol in self._prefixes]
        return self._state((*still, ("", token, 0))), change

    def _state(self, opened: tuple) -> State:
        if opened not in self._states:
            self._states[opened] = State(self, opened)
        return self._states[opened]

    def word(self, word: str) -> int:
        state, total = self._start, 0
        symbols = word.encode().decode("latin-1")
        for symbol in symbols[:-1]:
            state, change = state[symbol]
            total += change
        return total + state[symbols[-1] + END][1]

    def _chunk(self, text: str) -> int:
        runs = text.split() if not NOT_SPACE.search(text) else [text]
        total = sum(map(self._counts.__getitem__, runs))
        if len(self._counts) > MAX_WORDS:
            self._counts.clear()
        if len(self._states) > MAX_STATES:
            self._states.clear()
            self._start.clear()
        return total

    def count(self, text: str) -> int:
        """Tokens of a text; strings of special tokens count one each."""
        plain = self._specials.split(text)
        total = len(plain) - 1
        for part in plain:
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            *_, n = accumulate(map(self._chunk, _chunks(part)), initial=0)
            total += n
        return total


def _chunks(text: str):
    """Pieces of about ``CHUNK`` characters that end before a space; longer where there is none."""
    start = 0
    while len(text) - start > CHUNK:
        end = text.find(" ", start + CHUNK)
        if end < 0:
            break
        yield text[start:end]
        start = end
    yield text[start:]


@lru_cache(maxsize=2)
def _transducer(tokenizer_file: bytes) -> Transducer:
    return Transducer(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_file: bytes, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` of UTF-8 and ``n_tokens``.

    A NULL text counts as an empty one, which has no tokens.  Repeated rows
    stay; other columns are left out.
    """

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        machine = _transducer(tokenizer_file)
        return pd.Series([machine.count(text or "") for text in texts], dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))


def token_budget(spark: SparkSession, folder: str, *, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, and which of them exceed one training sequence."""
    counted = count_tokens(read_table(spark, folder, "documents"), read_vocabulary(VOCABULARY, tokenizer_dir))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
