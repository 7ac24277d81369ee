from __future__ import annotations

import zlib

from pyspark.sql import functions as F

from cartwheel.llm.quality_classifier import fit_quality_model, held_out, quality_score, score_quality_job


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = score_quality_job(spark, folder).where("held_out").join(labels, "doc_id").cache()
    rows = scored.select("quality", "predicted", "score").collect()
    for quality, least in ((0, 0.95), (1, 0.98)):
        own = [r.predicted == quality for r in rows if r.quality == quality]
        assert sum(own) / len(own) >= least
    assert all(0 <= r.score <= 1 for r in rows)


def test_held_out_rows_follow_the_checksum_of_the_id(spark):
    ids = [*range(-5, 200), None]
    rows = spark.createDataFrame([(i,) for i in ids], "doc_id long").select("doc_id", held_out(F.col("doc_id"))).collect()
    assert all(r[1] == (r[0] is not None and zlib.crc32(str(r[0]).encode()) % 3 == 1) for r in rows)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, None), (2, ""), (3, "good text"), (3, "good text")], "doc_id long, text string")
    labels = spark.createDataFrame([(3, 1), (2, None), (None, 0)], "doc_id long, quality int")
    for model, expected in ((fit_quality_model(docs, labels), 0.99), (fit_quality_model(docs, labels.limit(0)), 0.5)):
        scores = [r[0] for r in docs.select(quality_score(spark, F.col("text"), model)).collect()]
        assert len(scores) == 5 and all(abs(s - expected) < 0.01 for s in scores)
    assert docs.limit(0).select(quality_score(spark, F.col("text"), model)).count() == 0
