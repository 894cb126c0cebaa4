"""A training corpus from raw documents, in stages that each write their result.

Documents without a recognisable language go, one document of each group of
near copies stays, contaminated documents go, personal data is masked, and the
remaining texts become token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.jobs.common import read_table
from wharf.llm import byte_bpe, decontamination, language_id, ngram_join, pii
from wharf.llm.stored import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language cannot be told: NULL texts and texts without a letter.

    Without a document of known language there is nothing to learn from, and all texts with a letter stay.
    """
    network = language_id.fit_language_model(docs.where(F.col("lang") != language_id.UNDETERMINED))
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # columns of the documents that are named like the prediction's own step aside meanwhile
    aside = {name: f"own {name}" for name in ("lang_pred", "score") if name in docs.columns}
    judged = language_id.predict_language(docs.withColumnsRenamed(aside), network)
    kept = judged.where(F.col("lang_pred") != language_id.UNDETERMINED).drop("lang_pred", "score")
    return kept.withColumnsRenamed({new: name for name, new in aside.items()}).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of linked near copies; NULL and empty texts have no links and stay."""
    return ngram_join.without_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that consist of benchmark passages to a twentieth or more; NULL and empty texts stay."""
    return decontamination.decontaminate(docs, read_table(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by its kind and counts the characters anew; a NULL text stays NULL."""
    return pii.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, packed as in training shards, with their number; NULL and empty texts have none."""
    ids = byte_bpe.encode_texts(docs, byte_bpe.read_vocabulary(byte_bpe.VOCABULARY)).drop("decoded")
    return ids.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` table; each stage reads what the one before wrote."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
