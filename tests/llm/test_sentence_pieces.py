from __future__ import annotations

import random
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from cartwheel.llm.sentence_pieces import (
    KnownWords,
    Pieces,
    WordIds,
    decode_documents,
    encode_and_decode,
    encode_documents,
    encode_words,
    model_path,
)


@pytest.fixture(scope="module")
def pieces():
    return Pieces.read(model_path())


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=model_path())


def sample_texts():
    rng = random.Random(9)
    texts = [None, "", " ", "a ", "  a", "a\n\nb \n", "\t\r\n", "é😀漢字 ñandú", "a" * 3000, " " * 50 + "x", "Hello world, hello  World!"]
    letters = "aeinrst  \n.,EéßЖ漢😀1"
    return texts + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 200))) for _ in range(150)]


@pytest.mark.parametrize("most_words", [0, 40, 100_000])
def test_ids_match_the_library_and_decode_to_the_text(spark, pieces, model, most_words):
    texts = sample_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = encode_documents(docs, pieces, most_words).cache()
    rows = {r.doc_id: r.ids for r in encoded.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i] == (None if text is None else model.encode(text)), text
    assert {r.doc_id: r.text for r in decode_documents(encoded, pieces).collect()} == dict(enumerate(texts))


def test_table_and_single_words_agree(spark, pieces, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    words = docs.selectExpr("explode(split(text, '[ \\n]+')) as word").where("word != ''").distinct()
    for row in encode_words(words, pieces).collect():
        assert tuple(row.ids) == pieces.encode_word(row.word), row.word


def test_texts_come_back_whole(spark, pieces):
    texts = [None, "", "a  b\n", "mark \u2581 here", "é😀", "é😀"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    assert [r.whole for r in encode_and_decode(docs, pieces).orderBy("doc_id").collect()] == [None, *[True] * 5]


def test_empty_table(spark, pieces):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_documents(docs, pieces).count() == 0


def test_known_words_are_found_without_a_copy_of_them_all(pieces):
    words = sorted([f" é{i}" for i in range(100_000)], key=str.encode)
    table = pa.table({"word": words, "ids": pa.array([[i, 7] for i in range(100_000)], pa.list_(pa.int32()))})
    known = KnownWords.of(pieces, table)
    tracemalloc.start()
    met = WordIds(known)
    for i in (0, 1, 50_000, 99_999):
        assert np.frombuffer(met[words[i]], np.int32).tolist() == [i, 7]
    assert np.frombuffer(met[" é"], np.int32).tolist() == list(pieces.encode_word(" é"))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 100_000


def test_many_rare_words_are_encoded_together(pieces, model):
    rng = random.Random(4)
    # Made-up words, among them characters that no piece has.
    words = [" " + "".join(rng.choice("aeinrstlouéß漢😀Ж-.\0") for _ in range(rng.randint(1, 14))) for _ in range(20_000)]
    words += [" " * n + "x" for n in range(1, 120)] + ["\n", "=" * 59, "=" * 200]
    begin = time.process_time()
    together = pieces.encode_words(words)
    middle = time.process_time()
    apart = [pieces.encode_word(word) for word in words]
    assert middle - begin < (time.process_time() - middle) / 2
    assert [tuple(np.frombuffer(ids, np.int32).tolist()) for ids in together] == apart
    assert all(list(ids) == model.encode(word[1:]) for word, ids in zip(words, apart) if word[0] == " ")
    assert pieces.encode_words([]) == []
