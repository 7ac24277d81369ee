from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cartwheel.llm.toxicity import fit_severity_model, grade_toxicity, severity_from_marks, train


def test_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    kept = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_severity_model(docs, labels.where(~kept))
    rows = grade_toxicity(docs, model).withColumnRenamed("toxic", "found").join(labels.where(kept), "doc_id").collect()
    assert sum(r.found for r in rows if r.toxic) >= 0.9 * sum(r.toxic for r in rows)
    assert sum(r.found for r in rows if not r.toxic) <= 0.005 * len(rows)


def test_severity_rises_with_marked_words():
    # Made-up insults and neutral words.
    rng = np.random.default_rng(1)
    insults, neutral = [b"foo%d" % i for i in range(6)], [b"word%d" % i for i in range(50)]
    texts, marks = [], []
    for i in range(600):
        n = int(rng.integers(0, 6)) if i % 2 else 0
        texts.append(set(rng.choice(neutral, 12).tolist()) | set(rng.permutation(insults)[:n].tolist()))
        marks.append(n)
    grades = severity_from_marks([int(n > 0) for n in marks], marks)
    assert [grades[marks.index(n)] for n in range(6)] == [0, 1, 2, 2, 3, 3]
    model = train(texts, grades)
    assert list(model.thresholds) == sorted(model.thresholds)
    expected = [model.passed(" ".join(w.decode() for w in insults[:n])).sum() for n in range(6)]
    assert expected == sorted(expected) and expected[0] < 0.3 and expected[5] > 2.5
    assert not set(neutral) & {w for w, x in model.weights.items() if abs(x) > 1}


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a"), (1, None), (2, ""), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, toxic int")
    rows = grade_toxicity(docs, fit_severity_model(docs, labels)).collect()
    assert len(rows) == 4 and not any(r.toxic for r in rows)
    assert grade_toxicity(docs.limit(0), fit_severity_model(docs.limit(0), labels)).count() == 0
