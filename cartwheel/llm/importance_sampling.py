"""Draw documents so that the sample resembles a target collection.

Words and pairs of words are hashed into a fixed number of buckets. A bucket's
gain says how much more frequent it is in the target than in the corpus, and a
document's weight is the mean gain of its features. Random noise that depends on
the id alone turns "the highest scores" into a draw without replacement.

No task sorts all scores to find where the draw ends. A quantile sketch brackets
that place, exact counts outside the bracket say whether it holds, and only
scores within it are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.word_arrays import LOWER_ASCII, Words, blocks, text_bytes
from cartwheel.operators.ranking import sequence_numbers
from cartwheel.session import fresh_dir

BUCKETS = 10_000
LEAST_WORDS = 20
SEED = 7
# Words are runs of digits, letters and bytes beyond ASCII.
IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]] = True
# Longer words are hashed one by one.
FEW_BYTES = 64
# CRC-32 moves on a byte at a time by this table, here taken from the values for single bytes.
CRC_TABLE = np.array([zlib.crc32(bytes([i ^ 0xFF])) ^ 0xFF000000 for i in range(256)], dtype=np.uint32)


def continued_crc(before: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each run of bytes, where ``before`` holds that of the bytes ahead of it (0 for none)."""
    sizes = ends - starts
    order = np.argsort(-sizes, kind="stable")
    crc = ~before[order]
    starts, ends, sizes = starts[order], ends[order], sizes[order]
    long = int(np.searchsorted(-sizes, -FEW_BYTES))
    for i in range(long):
        crc[i] = ~np.uint32(zlib.crc32(data[starts[i] : ends[i]].tobytes(), int(~crc[i])))
    active = np.searchsorted(-sizes, -np.arange(FEW_BYTES))
    for step in range(int(sizes[long]) if long < len(sizes) else 0):
        now = slice(long, int(active[step]))
        crc[now] = CRC_TABLE[(crc[now] ^ data[starts[now] + step]) & 0xFF] ^ (crc[now] >> 8)
    found = np.empty_like(crc)
    found[order] = ~crc
    return found


def feature_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each word and of each pair of neighbouring words of a slice, the text it is in, and each text's words."""
    data, offsets = text_bytes(texts)
    data = LOWER_ASCII[data]
    words = Words(data, offsets, IN_WORD)
    text = words.text_of()
    single = continued_crc(np.zeros(len(text), np.uint32), data, words.starts, words.ends)
    first = np.flatnonzero(text[1:] == text[:-1])
    space = np.full(len(first), ord(" "), np.uint8)
    at = np.arange(len(first))
    pair = continued_crc(single[first], space, at, at + 1)
    pair = continued_crc(pair, data, words.starts[first + 1], words.ends[first + 1])
    return np.concatenate([single, pair]) % np.uint32(buckets), np.concatenate([text, text[first]]), words.counts


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Number of features of all texts in each bucket. Each task passes on one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in blocks(batch.column(0)):
                total += np.bincount(feature_buckets(part, buckets)[0], minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = counted.toArrow()
    total = np.zeros(buckets, np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def bucket_gains(documents: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """A thousand times the logarithm of each bucket's share in the target over that in the documents, smoothed by one."""
    corpus, wanted = bucket_counts(documents, buckets).tolist(), bucket_counts(target, buckets).tolist()
    all_corpus, all_wanted = sum(corpus) + buckets, sum(wanted) + buckets
    ratios = ((t + 1) * all_corpus / ((s + 1) * all_wanted) for s, t in zip(corpus, wanted))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def text_weight(spark: SparkSession, text: Column, gains: np.ndarray) -> Column:
    """Struct of a text's numbers of words and features, and the floored mean gain of its features; 0 for none."""
    shared = spark.sparkContext.broadcast(gains)

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weight(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = ["n_words", "n_features", "weight"]
        for texts in batches:
            for part in blocks(texts):
                found, text_of, n_words = feature_buckets(part, len(shared.value))
                n_features = n_words + np.maximum(n_words - 1, 0)
                # Sums of whole numbers below 2 ** 53 are exact.
                total = np.bincount(text_of, shared.value[found], minlength=len(part)).astype(np.int64)
                mean = total // np.maximum(n_features, 1)
                yield pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (n_words, n_features, mean)], names)

    return weight(text)


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """A thousand times a Gumbel-distributed number that depends on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(uniform)))


@dataclass
class Cut:
    """The last row drawn, in order of falling score and rising id, and the number of rows drawn."""

    score: int
    doc_id: object
    drawn: int

    def takes(self, score: Column, doc_id: Column) -> Column:
        """Whether a row is drawn. Rows without an id come before others of their score."""
        tied = doc_id.isNull() if self.doc_id is None else doc_id.isNull() | (doc_id <= F.lit(self.doc_id))
        return (score > self.score) | ((score == self.score) & tied)


def falling() -> list[Column]:
    """The order in which rows are drawn."""
    return [F.col("score").desc(), F.col("doc_id").asc_nulls_first()]


def find_cut(scores: DataFrame, percent: int, width: float = 0.01) -> Cut | None:
    """Where the highest ``percent`` of the scores (doc_id, score) end; None if that is no row.

    ``width`` is the part of all rows by which the first bracket reaches to
    both sides; a bracket that doesn't hold the place is widened.
    """
    n = scores.count()
    drawn = n * percent // 100
    if not drawn:
        return None
    score = F.col("score")
    place = 1 - drawn / n
    while True:
        shares = [max(place - width, 0.0), min(place + width, 1.0)]
        ends = F.percentile_approx(score, shares, 10_000) if width < 1 else F.array(F.min(score), F.max(score))
        low, high = scores.agg(ends).first()[0]
        above, within = scores.agg(F.count_if(score > high), F.count_if(score.between(low, high))).first()
        if above < drawn <= above + within:
            break
        width *= 4
    bracket = sequence_numbers(scores.where(score.between(low, high)).select("doc_id", "score"), falling(), "place")
    last = bracket.where(F.col("place") == drawn - above).first()
    return Cut(last["score"], last["doc_id"], drawn)


def _scored(documents: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """Stored table of (doc_id, n_words, n_features, weight, score), one row per document."""
    spark = documents.sparkSession
    found = documents.select("doc_id", text_weight(spark, F.col("text"), gains).alias("found")).select("doc_id", "found.*")
    folder = f"{fresh_dir(spark, 'sampling')}/scores"
    found.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)).write.parquet(folder)
    return spark.read.parquet(folder)


def rank_like_target(
    documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = LEAST_WORDS, seed: int = SEED
) -> DataFrame:
    """Weight, score and place in the draw of every document, one row per input row.

    Returns (doc_id, n_features, weight, score, rank). ``percent`` of the
    documents with at least ``least_words`` words are drawn; others have no
    rank. Null texts have no words. Repeated rows are drawn one by one.
    """
    scores = _scored(documents, bucket_gains(documents, target), seed)
    enough = F.col("n_words") >= least_words
    cut = find_cut(scores.where(enough), percent)
    columns = ["doc_id", "n_features", "weight", "score"]
    if cut is None:
        return scores.select(*columns, F.lit(None).cast("long").alias("rank"))
    taken = enough & cut.takes(F.col("score"), F.col("doc_id"))
    ranked = sequence_numbers(scores.where(taken).select(*columns), falling(), "rank")
    # Copies of the last row have the same score and id; only as many as wanted are drawn.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= cut.drawn, F.col("rank")))
    return ranked.unionByName(scores.where(~taken).select(*columns, F.lit(None).cast("long").alias("rank")))


def draw_like_target(
    documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = LEAST_WORDS, seed: int = SEED
) -> DataFrame:
    """The drawn documents with all their columns. Texts aren't shuffled: each is scored again and compared with the cut.

    Copies of the last row drawn all stay.
    """
    gains = bucket_gains(documents, target)
    cut = find_cut(_scored(documents, gains, seed).where(F.col("n_words") >= least_words), percent)
    if cut is None:
        return documents.limit(0)
    found = text_weight(documents.sparkSession, F.col("text"), gains)
    score = found["weight"] + noise(F.col("doc_id"), seed)
    return documents.where((found["n_words"] >= least_words) & cut.takes(score, F.col("doc_id")))


def rank_like_benchmark_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts."""
    return rank_like_target(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
