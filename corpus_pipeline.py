"""Prepare a corpus of documents for training: filter, deduplicate, clean and tokenise.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before it kept and the folder of the other tables. All but the last
return documents with their columns; the last returns token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import decontamination, ngram_join, quality_classifier, secret_scan, sentence_pieces
from cartwheel.session import fresh_dir


# Texts that are handed to a Python process at a time.
TEXTS_AT_ONCE = 1000


def hand_over_few_texts(spark: SparkSession) -> None:
    """Lower the session's Arrow batches to what suits whole texts.

    Spark's default of 10,000 rows takes over a hundred MB outside the heap of
    each executor. A smaller setting stays.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= TEXTS_AT_ONCE:
        spark.conf.set(name, TEXTS_AT_ONCE)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, trained on the labels of those at hand."""
    hand_over_few_texts(spark)
    model = quality_classifier.fit_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_classifier.quality_score(spark, F.col("text"), model) >= 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose shingles of five words agree to 80 %."""
    hand_over_few_texts(spark)
    return ngram_join.drop_near_duplicates(docs, size=5, percent=80)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    hand_over_few_texts(spark)
    return decontamination.remove_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a mark in place of each secret."""
    ratios = secret_scan.fit_pair_ratios(secret_scan.labelled_strings(spark))
    return secret_scan.redact_secrets(docs, ratios)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Ids of the pieces of each text."""
    hand_over_few_texts(spark)
    return sentence_pieces.encode_documents(docs, sentence_pieces.Pieces.read(sentence_pieces.model_path()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontaminate", cut_benchmarks),
    ("secrets", redact_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written as Parquet and read again."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
