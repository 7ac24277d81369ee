from __future__ import annotations

from corpus_pipeline import STAGES, encode, keep_one_of_each_group, run


def test_stages_keep_the_columns_and_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").collect()}
    sizes = [docs.count()]
    for name, stage in STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder).cache()
        assert docs.dtypes == before.dtypes, name
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.7 * sizes[0]
    left = {r.doc_id for r in docs.select("doc_id").collect()}
    assert len(good & left) > 0.85 * len(good)


def test_run_gives_ids_of_all_remaining_documents(spark, data_root):
    rows = run(spark, f"{data_root}/sf0.001")
    assert rows.columns == ["doc_id", "ids"] and rows.where("ids is null").count() == 0 < rows.count()


def test_copies_with_a_changed_passage_are_dropped(spark):
    words = [f"w{i}" for i in range(100)]
    # 86 of 106 shingles of five words are in both; of three words, 90 of 106 are.
    changed = words[:50] + [f"x{i}" for i in range(6)] + words[56:]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert [r.doc_id for r in keep_one_of_each_group(spark, docs, "").collect()] == [1]


def test_texts_are_handed_over_in_small_batches(spark, set_conf):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    for before, after in (("10000", "1000"), ("0", "1000"), ("200", "200")):
        set_conf(name, before)
        encode(spark, docs, "")
        assert spark.conf.get(name) == after
