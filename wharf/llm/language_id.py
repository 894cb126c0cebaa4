"""Language of whole texts by a small convolutional network over bytes.

Filters of several widths slide over fixed-length byte windows, the largest
response of each filter is kept, and a softmax layer turns the responses into
language probabilities.  The network is trained in numpy on the Spark driver
from a bounded sample of labelled documents and then applied to every window
of every text; a document's probabilities are the mean over its windows,
weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.jobs.common import read_table
from wharf.llm.byte_windows import byte_windows
from wharf.llm.samples import is_held_out, sample_classes

#: Bytes of a window, filter widths, and filters of each width.
LENGTH, WIDTHS, FILTERS = 256, (2, 3, 4), 16
#: About so many labelled documents of each language are sampled, and so many characters of each.
SAMPLE_DOCS, SAMPLE_CHARS = 1500, 400
#: The answer for texts without a letter.
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """``filters[i][j]`` holds what each byte at place ``j`` adds to the filters of width ``WIDTHS[i]``."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, every filter's response at every place: (window, place, filter)."""
        for table in self.filters:
            places = windows.shape[1] - len(table) + 1
            out = table[0].take(windows[:, :places], axis=0)
            for j in range(1, len(table)):
                out += table[j].take(windows[:, j : j + places], axis=0)
            yield out

    def probabilities(self, windows: np.ndarray, batch: int = 64) -> np.ndarray:
        scores = np.empty((len(windows), len(self.languages)), np.float32)
        for i in range(0, len(windows), batch):
            pooled = np.concatenate([largest(r) for r in self.responses(windows[i : i + batch])], axis=1)
            scores[i : i + batch] = np.maximum(pooled, 0) @ self.weights + self.bias
        return softmax(scores)


def largest(responses: np.ndarray) -> np.ndarray:
    """Maximum over places; halving is much faster here than numpy's reduction over a middle axis."""
    while (places := responses.shape[1]) > 1:
        half = (places + 1) // 2
        responses = np.maximum(responses[:, :half], responses[:, -half:])
    return responses[:, 0]


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 6, seed: int = 7) -> ByteNetwork:
    """Gradient descent (Adam) on the cross-entropy of labelled windows."""
    rng = np.random.default_rng(seed)
    filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    weights = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
    net = ByteNetwork(languages, filters, weights, np.zeros(len(languages), np.float32))
    params = [*filters, net.weights, net.bias]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), 64):
            rows = order[start : start + 64]
            x = windows[rows]
            best, pooled = [], []
            for response in net.responses(x):
                best.append(response.argmax(axis=1))
                pooled.append(np.take_along_axis(response, best[-1][:, None], axis=1)[:, 0])
            hidden = np.maximum(np.concatenate(pooled, axis=1), 0)
            error = softmax(hidden @ net.weights + net.bias)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            back = (error @ net.weights.T) * (hidden > 0)
            gradients = []
            for i, table in enumerate(net.filters):
                gradient, own = np.zeros_like(table), back[:, i * FILTERS : (i + 1) * FILTERS]
                for j in range(len(table)):
                    seen = np.take_along_axis(x, best[i] + j, axis=1)
                    np.add.at(gradient[j], (seen, np.arange(FILTERS)), own)
                gradients.append(gradient)
            gradients += [hidden.T @ error, error.sum(axis=0)]
            step += 1
            for p, g, m, s in zip(params, gradients, means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return net


def fit_language_model(labelled: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> ByteNetwork | None:
    """A network trained on about ``SAMPLE_DOCS`` documents of each language; None without labelled text.

    The sample is chosen by a hash of the id, so it is the same on every run.
    Rows without a language or without a letter teach nothing.
    """
    usable = sample_classes(labelled, SAMPLE_DOCS, id_col=id_col, class_col=lang_col)
    chosen = usable.where(F.col(text_col).rlike(r"\p{L}"))
    start = F.pmod(F.xxhash64(F.lit(1), id_col), F.greatest(F.length(text_col) - SAMPLE_CHARS, F.lit(1))) + 1
    sample = chosen.select(F.substr(text_col, start.cast("int"), F.lit(SAMPLE_CHARS)).alias("text"), F.col(lang_col).alias("lang")).toPandas()
    if sample.empty:
        return None
    languages = sorted(sample["lang"].unique())
    rng = np.random.default_rng(3)
    cut = [text[: rng.integers(12, SAMPLE_CHARS)] if i % 2 else text for i, text in enumerate(sample["text"])]
    windows, owner = byte_windows(cut, LENGTH)
    labels = np.searchsorted(languages, sample["lang"])[owner]
    return train(windows, labels, languages)


def predict_language(docs: DataFrame, network: ByteNetwork | None, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its probability.

    NULL texts, texts without a letter, and all texts if there was nothing to
    learn from get ``und`` and 0.  Columns of the same names are replaced.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=texts.index)
        for start in range(0, len(texts), 500):
            part = texts.iloc[start : start + 500]
            windows, owner = byte_windows(part.tolist(), LENGTH)
            length = (windows > 0).sum(axis=1, dtype=np.float32)
            total = np.zeros((len(part), len(network.languages)))
            np.add.at(total, owner, network.probabilities(windows) * length[:, None])
            total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
            out.iloc[start : start + 500, 0] = np.array(network.languages, object)[total.argmax(axis=1)]
            out.iloc[start : start + 500, 1] = total.max(axis=1)
        return out

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if network is None:
        return docs.withColumns({"lang_pred": nothing["lang_pred"], "score": nothing["score"]})
    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("_found", predict(F.coalesce(F.col(text_col), F.lit(""))))
    chosen = F.when(has_letter, F.col("_found")).otherwise(nothing)
    return found.withColumns({"lang_pred": chosen["lang_pred"], "score": chosen["score"]}).drop("_found")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them never serves for training."""
    docs = read_table(spark, folder, "documents")
    held_out = is_held_out("doc_id", 4, 2)
    network = fit_language_model(docs.where(~held_out))
    return predict_language(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
