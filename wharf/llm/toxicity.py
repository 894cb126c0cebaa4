"""Toxicity of whole texts by compression distance.

Two zstandard dictionaries are learnt from labelled text: one is trained on
ordinary text, the other goes on with what toxic texts say and ordinary ones do
not.  Each window of a text is compressed with both; where the toxic dictionary
makes it shorter, the window resembles toxic text.  Both share the entropy
tables learnt from ordinary text, so windows that hold nothing toxic come out
equally long and the difference measures only what toxic text adds.

A logistic curve turns a document's length differences into a score between 0
and 1.  It is fitted to labelled texts, each compressed with dictionaries that
were trained without it.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Container, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.jobs.common import read_table
from wharf.llm.samples import is_held_out, sample_classes

#: Bytes of a window, and bytes that neighbouring windows share.
WINDOW, OVERLAP = 256, 12
#: About so many labelled documents of each class are sampled, and so many windows of each train the ordinary dictionary.
SAMPLE_DOCS, SAMPLE_WINDOWS = 2000, 6
#: Bytes of the dictionaries for ordinary and toxic text.
ORDINARY_SIZE, TOXIC_SIZE = 6144, 2048
#: Characters of a word beginning that may be typical of toxic text.
STEM = range(4, 13)
#: A telling word or phrase stands in this share of toxic documents, this many times as often as in as much ordinary text.
SHARE, TIMES = 0.02, 20
#: The curve is fitted in so many parts, each judged by dictionaries from the others.
FOLDS = 3
#: Takes the toxic dictionary's place where only the ordinary one is used, and fills the ends of both, which are
#: never matched; lower-cased text holds no capitals.
FILLER = bytes(65 + i * i * 7 % 26 for i in range(1 << 14))


def _unrelated(texts: Iterable[str]) -> list[str]:
    """Lower-cased ``texts``, one of each group of near copies: those that share their smallest hash of five words."""
    found = {}
    for text in map(str.lower, texts):
        words = text.split()
        runs = (" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
        found.setdefault(min(zlib.crc32(run.encode()) for run in runs), text)
    return list(found.values())


def _phrases(words: Sequence[str]) -> list[str]:
    return [" ".join(three) for three in zip(words, words[1:], words[2:], strict=False)]


def _beginnings(word: str) -> list[str]:
    return [word[:n] for n in range(STEM.start, min(len(word) + 1, STEM.stop))]


def _counted(texts: Iterable[str], among: Container[str] | None = None) -> Counter[str]:
    """How often words begin alike, and in how many texts a phrase of three words stands.

    A word counts once for each different word before it in a text, so a text
    that repeats itself adds little.
    """
    counts = Counter()
    for text in texts:
        words = text.split()
        units = [start for _, word in set(zip(["", *words], words, strict=False)) for start in _beginnings(word)]
        units += set(_phrases(words))
        counts.update(units if among is None else [unit for unit in units if unit in among])
    return counts


def telling(toxic: Sequence[str], ordinary: Sequence[str]) -> set[str]:
    """Word beginnings, and phrases of three words, that are typical of toxic texts."""
    often = {unit: n for unit, n in _counted(toxic).items() if n >= max(3, SHARE * len(toxic))}
    usual = _counted(ordinary, among=often)
    # measured by words, so that classes of longer and shorter texts compare
    ratio = TIMES * sum(len(text.split()) for text in toxic) / max(1, sum(len(text.split()) for text in ordinary))
    often = {unit: n for unit, n in often.items() if n >= ratio * (usual[unit] + 0.5)}
    # of one word's beginnings the longest that is about as frequent, and of a family of words their common beginning
    longest = often.keys() - {unit[:-1] for unit, n in often.items() if n >= 0.7 * often.get(unit[:-1], 2 * n)}
    return {unit for unit in longest if not any(start in longest for start in _beginnings(unit[:-1]))}


def telling_passages(text: str, units: set[str]) -> list[bytes]:
    """What is telling in ``text``: the shortest telling beginning of each word, and whole phrases."""
    words = text.split()
    cut = (next((start for start in _beginnings(word) if start in units), "") for word in words)
    return [f" {found}".encode() for found in (*cut, *(phrase for phrase in _phrases(words) if phrase in units)) if found]


def _windows(text: str) -> list[bytes]:
    """Windows spread evenly over the whole text."""
    data = text.encode()
    n = max(1, -(-len(data) // WINDOW))
    return [data[i * WINDOW : (i + 1) * WINDOW] for i in sorted({n * j // SAMPLE_WINDOWS for j in range(SAMPLE_WINDOWS)})]


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...] = ()

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        settings = zstandard.ZstdCompressionParameters(
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=0,
            write_checksum=0,
            write_dict_id=0,
            window_log=13,
            hash_log=12,
            chain_log=12,
            search_log=5,
            min_match=5,
            strategy=zstandard.STRATEGY_GREEDY,
        )
        kind = zstandard.DICT_TYPE_FULLDICT
        return [
            zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d, dict_type=kind), compression_params=settings)
            for d in (self.ordinary, self.toxic)
        ]

    def distances(self, text: str) -> list[float]:
        """What the toxic dictionary saves: in the best window, in clear and very clear ones, and overall."""
        data = text.lower().encode()
        step = WINDOW - OVERLAP
        windows = [data[i : i + WINDOW] for i in range(0, max(1, len(data) - OVERLAP), step)]
        ordinary, toxic = ([len(c.compress(w)) for w in windows] for c in self._compressors)
        saved = np.subtract(ordinary, toxic)
        root = len(saved) ** 0.5
        clear, very_clear = (saved[saved >= least].sum() for least in (2, 3))
        return [saved.max(), very_clear, clear / root, very_clear / root, saved.sum() / root, 1]

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.dot(self.distances(text), self.weights))))


def train_dictionaries(toxic: Sequence[str], ordinary: Sequence[str]) -> ToxicityModel:
    """A model without a curve."""
    pieces = [window for text in ordinary for window in _windows(text)]
    try:
        common = zstandard.train_dictionary(ORDINARY_SIZE, pieces, k=64, d=8).as_bytes()
    except zstandard.ZstdError:  # too little text to learn from: repeat it
        common = zstandard.train_dictionary(1024, [*pieces, b"the quick brown fox "] * 200, k=64, d=8).as_bytes()
    units = telling(toxic, ordinary)
    passages = Counter(passage for text in toxic for passage in telling_passages(text, units))
    # the most frequent last, where matches are cheapest
    typical = b"".join(sorted(passages, key=lambda passage: (passages[passage], passage)))[-TOXIC_SIZE:] + b" "
    return ToxicityModel(common + FILLER[: len(typical) + 16], common + typical + FILLER[:16])


def train(toxic: Sequence[str], ordinary: Sequence[str]) -> ToxicityModel:
    """Dictionaries from both classes, and the curve that separates their distances."""
    classes = [_unrelated(toxic), _unrelated(ordinary)]
    x, y = [], []
    for fold in range(FOLDS):
        others = [[text for i, text in enumerate(texts) if i % FOLDS != fold] or texts for texts in classes]
        model = train_dictionaries(*others)
        for label, texts in zip((1.0, 0.0), classes, strict=True):
            x += [model.distances(text) for text in texts[fold::FOLDS]]
            y += [label] * len(texts[fold::FOLDS])
    x, y = np.array(x, float), np.array(y)
    weights = np.zeros(x.shape[1])
    for _ in range(4000):
        weights -= 0.05 * (x.T @ (1 / (1 + np.exp(-x @ weights)) - y) / len(y) + 1e-4 * weights)
    return replace(train_dictionaries(*classes), weights=tuple(weights))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel | None:
    """A model trained on about ``SAMPLE_DOCS`` labelled documents of each class; None if a class has none."""
    chosen = sample_classes(labels.dropDuplicates([id_col]), SAMPLE_DOCS, id_col=id_col, class_col=label_col)
    sample = (
        docs.where(F.col(text_col).isNotNull())
        .select(id_col, F.col(text_col).alias("text"))
        .join(F.broadcast(chosen.select(id_col, F.col(label_col).alias("label"))), id_col)
        .toPandas()
        .sort_values([id_col, "text"])
    )
    toxic, ordinary = (sample.loc[sample["label"] == value, "text"].tolist() for value in (1, 0))
    return train(toxic, ordinary) if toxic and ordinary else None


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``score``, near 1 for toxic texts.

    A NULL text is scored as an empty one.  Without a model every score is 0.
    Repeated rows stay; other columns are left out.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(text or "") for text in texts], dtype="float64")

    return docs.select(F.col(id_col), (F.lit(0.0) if model is None else score(F.col(text_col))).alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labelled ones never serves for training."""
    docs, held_out = read_table(spark, folder, "documents"), is_held_out("doc_id", 5, 0)
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
