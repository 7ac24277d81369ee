"""Quality classifier: averaged subword vectors with a softmax output.

Every word, pair of neighbouring words and run of four bytes of a text is
hashed to a learned vector. Their average goes through a softmax layer that
gives the chance of good quality. The vectors are trained with stochastic
gradient descent on a bounded sample of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.word_arrays import RunHashes, Words, blocks, byte_codes, mixed, text_bytes

BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every feature of a slice."""
    data, offsets = text_bytes(texts)
    words = Words(data, offsets)
    codes = RunHashes(byte_codes(data))
    hashes = codes.of(words.starts, words.ends)
    text = words.text_of()
    # A pair is hashed by its difference, so that every repeated word shares one bucket.
    pair = np.flatnonzero(text[1:] == text[:-1])
    pairs = mixed(hashes[pair + 1] - hashes[pair] + np.uint64(1))
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    at = np.arange(max(len(data) - 3, 0))
    at = at[owner[at] == owner[at + 3]] if len(at) else at
    grams = codes.of(at, at + 4)
    found = np.concatenate([hashes, pairs, grams]) >> np.uint64(64 - BUCKET_BITS)
    return found.astype(np.int64), np.concatenate([text, text[pair], owner[at]])


def feature_shares(text: Column) -> Column:
    """Struct of the buckets of a text's features and their shares among all of them.

    There are at most ``BUCKETS`` of them, however long the text is.
    """

    @F.arrow_udf("buckets array<int>, shares array<float>")
    def shares(texts: pa.Array) -> pa.Array:
        buckets: list[np.ndarray] = []
        parts: list[np.ndarray] = []
        for one in blocks(texts, most_bytes=1):
            counts = np.bincount(_features(one)[0], minlength=BUCKETS)
            used = np.flatnonzero(counts)
            buckets.append(used.astype(np.int32))
            parts.append((counts[used] / max(counts.sum(), 1)).astype(np.float32))
        return pa.StructArray.from_arrays(
            [pa.array(buckets, pa.list_(pa.int32())), pa.array(parts, pa.list_(pa.float32()))],
            names=["buckets", "shares"],
        )

    return shares(text)


@dataclass
class QualityModel:
    """What one feature of each bucket adds to the log odds of good quality, and their bias."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Chance of good quality for each text of a slice; a text without features gets the bias alone."""
        buckets, text = _features(texts)
        n = len(texts)
        total = np.bincount(text, weights=self.weights[buckets], minlength=n)
        logit = total / np.maximum(np.bincount(text, minlength=n), 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


def train(
    rows: list[tuple[np.ndarray, np.ndarray, int]], size: int = 8, epochs: int = 8, rate: float = 0.3, batch: int = 64
) -> QualityModel:
    """Fit vectors and output layer to (buckets, shares, label) rows.

    Steps are scaled by the root of the squared gradients so far. Without rows
    of both labels the model gives the only label's score, or 0.5 without rows.
    """
    labels = np.array([r[2] for r in rows], dtype=np.int64)
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(BUCKETS), 0.0 if not len(rows) else 5.0 * (2 * int(labels[0]) - 1))
    random = np.random.default_rng(11)
    vectors = random.normal(0, 0.1, (BUCKETS, size))
    layer, bias = random.normal(0, 0.5, (size, 2)), np.zeros(2)
    past = [np.full_like(x, 1e-6) for x in (vectors, layer, bias)]
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for start in range(0, len(order), batch):
            chosen = order[start : start + batch]
            buckets = np.concatenate([rows[i][0] for i in chosen])
            shares = np.concatenate([rows[i][1] for i in chosen])
            owner = np.repeat(np.arange(len(chosen)), [len(rows[i][0]) for i in chosen])
            means = np.stack(
                [np.bincount(owner, weights=vectors[buckets, k] * shares, minlength=len(chosen)) for k in range(size)],
                axis=1,
            )
            logits = means @ layer + bias
            chances = np.exp(logits - logits.max(axis=1, keepdims=True))
            chances /= chances.sum(axis=1, keepdims=True)
            chances[np.arange(len(chosen)), labels[chosen]] -= 1
            error = chances / len(chosen)
            back = error @ layer.T
            slopes = (
                np.stack(
                    [np.bincount(buckets, weights=back[owner, k] * shares, minlength=BUCKETS) for k in range(size)],
                    axis=1,
                ),
                means.T @ error,
                error.sum(axis=0),
            )
            for values, slope, squares in zip((vectors, layer, bias), slopes, past):
                squares += slope**2
                values -= rate * slope / np.sqrt(squares)
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def fit_quality_model(documents: DataFrame, labels: DataFrame, sample_rows: int = 3000) -> QualityModel:
    """Train on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    Rows without a label, id or text are left out.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int"))
    # Ties in the hash are broken by id, so the sample is always the same.
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    rows = (
        documents.where("text is not null")
        .select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select(feature_shares(F.col("text")).alias("f"), "quality", "doc_id")
        .select("doc_id", "f.buckets", "f.shares", "quality")
    )

    def fit(sampled: pa.Table) -> pa.Table:
        # Rows are taken in order where they are; a sorted copy would stay in the process's memory for later tasks.
        buckets, shares, quality = (sampled[name] for name in ("buckets", "shares", "quality"))
        order = pc.sort_indices(sampled["doc_id"]).to_pylist()
        model = train([(buckets[i].values.to_numpy(), shares[i].values.to_numpy(), quality[i].as_py()) for i in order])
        return pa.table({"weights": pa.array([model.weights], pa.list_(pa.float64())), "bias": [model.bias]})

    # The sample is small enough for one task; only the finished weights come to the driver.
    fitted = rows.groupBy().applyInArrow(fit, "weights array<double>, bias double").toArrow()
    if not fitted.num_rows:
        return train([])
    return QualityModel(fitted["weights"][0].values.to_numpy(), fitted["bias"][0].as_py())


def quality_score(spark: SparkSession, text: Column, model: QualityModel) -> Column:
    """Chance of good quality of each text, from 0 to 1; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.scores(part) for part in blocks(texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score(text)


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents whose labels are kept for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_quality_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, from labels outside the held-out third."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    model = fit_quality_model(documents, labels)
    scored = documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(spark, F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
