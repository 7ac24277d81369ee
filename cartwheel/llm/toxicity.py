"""Toxicity severity: ordinal regression on the words of a text.

A cumulative-link model gives each text one score, the sum of the weights of
its words, and compares it with rising thresholds, one for each step between
grades. All thresholds share the word weights. The expected severity is the sum
of the chances of passing each threshold.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.decontamination import normal_words

# Grades: none, mild, strong, severe.
GRADES = 4


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def features(text: str | None) -> set[bytes]:
    """Different words of a text, and the stems that recur in it.

    A stem is the first six or seven bytes of a longer word. It counts when at
    least two words, and one in three hundred, begin with it, so inflected forms
    of one word are seen together and chance beginnings in long texts are not.
    """
    words = normal_words(text)
    found = set(words)
    least = max(2, len(words) / 300)
    for size in (6, 7):
        stems = Counter([w[:size] for w in words if len(w) > size])
        found.update([stem + b"*" for stem, n in stems.items() if n >= least])
    return found


@dataclass
class SeverityModel:
    """Weights of the features that count, and the thresholds between grades in rising order."""

    weights: dict[bytes, float]
    thresholds: np.ndarray

    def passed(self, text: str | None) -> np.ndarray:
        """Chance of passing each threshold."""
        known = self.weights.keys() & features(text)
        return _sigmoid(sum(self.weights[w] for w in sorted(known)) - self.thresholds)


def severity_from_marks(toxic: list[int], marks: list[int]) -> np.ndarray:
    """Grades for texts labelled only as toxic or not: 1, 2 or 3 for one, two or three, or more different marked words."""
    steps = np.searchsorted([2, 4], np.maximum(marks, 1), side="right") + 1
    return np.where(np.array(toxic, dtype=bool), steps, 0)


def marked_words(
    texts: list[set[bytes]], toxic: list[int], least_texts: int = 5, least_spread: float = 0.05, least_share: float = 0.9
) -> set[bytes]:
    """Words that many toxic texts hold, ``least_texts`` and a ``least_spread`` of them all, and hardly any other."""
    counts: dict[bytes, list[int]] = {}
    for words, bad in zip(texts, toxic):
        for word in words:
            counts.setdefault(word, [0, 0])[bad] += 1
    least = max(least_texts, least_spread * sum(toxic))
    return {w for w, (clean, bad) in counts.items() if bad >= least and bad >= least_share * (clean + bad)}


def train(
    texts: list[set[bytes]], grades: np.ndarray, least_texts: int = 5, steps: int = 400, penalty: float = 0.005
) -> SeverityModel:
    """Fit the model to sets of words and their grades by proximal gradient descent.

    Words in fewer than ``least_texts`` texts are left out; the penalty on the
    absolute weights sets those of words without bearing to zero. Without any
    text above grade 0 no word gets a weight.
    """
    counts: dict[bytes, int] = {}
    for words in texts:
        for word in words:
            counts[word] = counts.get(word, 0) + 1
    vocabulary = sorted(w for w, n in counts.items() if n >= least_texts)
    thresholds = np.arange(1.0, GRADES)
    if not vocabulary or not np.any(grades > 0):
        return SeverityModel({}, thresholds + 4)
    number = {w: i for i, w in enumerate(vocabulary)}
    columns = [np.array([number[w] for w in words if w in number], dtype=np.int64) for words in texts]
    row = np.repeat(np.arange(len(texts)), [len(c) for c in columns])
    column = np.concatenate(columns)
    weights, bias = np.zeros(len(vocabulary)), thresholds.copy()
    above = grades[:, None] > np.arange(GRADES - 1)[None, :]
    # Toxic texts are few; together they weigh as much as the others.
    toxic = grades > 0
    share = np.where(toxic, 0.5 / toxic.sum(), 0.5 / max((~toxic).sum(), 1))
    # Words of many texts get small steps and rare words large ones.
    scale = 4.0 / np.sqrt(np.bincount(column, weights=share[row], minlength=len(vocabulary)))
    for _ in range(steps):
        score = np.bincount(row, weights=weights[column], minlength=len(texts))
        # Each threshold is a logistic regression of "graded above it" with shared weights.
        error = (_sigmoid(score[:, None] - bias[None, :]) - above) * share[:, None]
        slope = np.bincount(column, weights=error.sum(axis=1)[row], minlength=len(vocabulary))
        moved = weights - scale * slope
        weights = np.sign(moved) * np.maximum(np.abs(moved) - scale * penalty, 0)
        bias = np.maximum.accumulate(bias + 2.0 * error.sum(axis=0))
    return SeverityModel({w: float(x) for w, x in zip(vocabulary, weights) if x}, bias)


def fit_severity_model(documents: DataFrame, labels: DataFrame, sample_rows: int = 4000) -> SeverityModel:
    """Train on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    Only the features of each text are gathered. Copies of a text count
    once. Rows without a label, id or text are left out.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows)

    @F.arrow_udf("array<binary>")
    def text_features(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(features(t.as_py())) for t in texts], pa.list_(pa.binary()))

    rows = (
        documents.where("text is not null")
        .select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select(text_features(F.col("text")).alias("words"), "toxic")
        .collect()
    )
    unique = sorted({(tuple(bytes(w) for w in r.words), r.toxic) for r in rows})
    texts, toxic = [set(words) for words, _ in unique], [bad for _, bad in unique]
    marked = marked_words(texts, toxic)
    return train(texts, severity_from_marks(toxic, [len(words & marked) for words in texts]))


def severity(spark: SparkSession, text: Column, model: SeverityModel) -> Column:
    """Struct of the likeliest number of passed thresholds and the expected severity of each text."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("grade int, expected_severity double")
    def graded(texts: pa.Array) -> pa.Array:
        passed = [shared.value.passed(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [
                pa.array([int((p >= 0.5).sum()) for p in passed], pa.int32()),
                pa.array([float(p.sum()) for p in passed], pa.float64()),
            ],
            names=["grade", "expected_severity"],
        )

    return graded(text)


def grade_toxicity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Grade and expected severity of every document; ``toxic`` from grade 1 on.

    Null and empty texts have no words and get grade 0.
    """
    rows = documents.select("doc_id", severity(documents.sparkSession, F.col("text"), model).alias("s"))
    return rows.select("doc_id", "s.*").withColumn("toxic", F.col("grade") > 0)


def grade_toxicity_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Severity of every document, with a model trained on the labelled ones."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return grade_toxicity(documents, fit_severity_model(documents, spark.read.parquet(f"{sf_dir}/labels.parquet")))
