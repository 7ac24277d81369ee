from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartwheel.llm.byte_pairs import BytePairs, TextEncoder, round_trip_digests, token_ids, token_text, vocabulary_path


@pytest.fixture(scope="module")
def vocabulary():
    return BytePairs.read(vocabulary_path())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path())


def sample_texts():
    rng = random.Random(4)
    texts = ["", " ", "  a", "a ", "\n\n b\r\n\tc ", "it's 'll 'S ''s '\n's I'd've", "a" * 3000, " " * 400 + "x", "=" * 700]
    texts += ["<|endoftext|>", "a<|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext|", "é😀漢字 ñandú x\xa0\x85", "x\x1cy\x00"]
    letters = "aeinrst  \n.,'EéßЖ漢😀12-_"
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 200))) for _ in range(300)]
    return texts + [bytes(rng.choices(range(32, 127), k=400)).decode() for _ in range(50)]


def test_ids_match_the_library_and_decode_to_the_text(spark, vocabulary, library):
    texts = [None, *sample_texts()]
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[3])], "doc_id long, text string")
    found = docs.select("doc_id", "text", token_ids(spark, docs.text, vocabulary).alias("ids"))
    rows = found.withColumn("decoded", token_text(spark, found.ids, vocabulary)).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        if row.text is None:
            assert row.ids is None and row.decoded is None
        else:
            assert row.ids == library.encode(row.text, add_special_tokens=False).ids, row.text
            assert row.decoded == library.decode(row.ids, skip_special_tokens=False) == row.text


def test_every_character_is_split_as_by_the_library(vocabulary, library):
    encoder = TextEncoder(vocabulary)
    characters = [chr(c) for c in range(0x34000) if not 0xD800 <= c < 0xE000]
    # Letters, numbers, spaces and other signs join their neighbours in different ways.
    texts = ["".join(f"x{c}1!{c}!" for c in characters[i : i + 2000]) for i in range(0, len(characters), 2000)]
    for ids, expected in zip(encoder.encode(texts), library.encode_batch(texts, add_special_tokens=False)):
        assert numbers(ids) == expected.ids


def numbers(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def test_guesses_hold_exactly_when_merging_agrees(vocabulary, data_root, spark):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    words = [r.w.encode() for r in docs.selectExpr("explode(split(text, ' ')) w").distinct().collect()]
    wrong = 0
    for word, ids in zip(words, map(numbers, vocabulary.encode_words(words))):
        assert ids == vocabulary.merge(word)
        guess, _ = vocabulary.longest_matches([word])
        assert b"".join(vocabulary.texts[i] for i in guess) == word
        holds = bool(vocabulary.stay_apart(guess[:-1], guess[1:]).all())
        assert holds == (guess.tolist() == ids)
        wrong += not holds
    assert 0 < wrong < len(words)


def test_tokens_that_their_bytes_never_merge_to_are_not_proposed():
    # "abc" is made of "ab" and "c", but "bc" merges first.
    tokens = {i: bytes([i]) for i in range(256)} | {256: b"bc", 257: b"ab", 258: b"abc"}
    small = BytePairs(tokens, [(98, 99), (97, 98), (257, 99)], {})
    found = small.encode_words([b"abc", b"ab", b"abab", b"bcb", b""])
    assert list(map(numbers, found)) == [[97, 256], [257], [257, 257], [256, 98], []]


def test_long_texts_are_cut_between_words(vocabulary, library):
    rng = random.Random(5)
    text = " ".join(rng.choice(["tree", "x9", "'s", "\n", "", "über"]) for _ in range(700_000)) + "z" * 1_200_000
    assert numbers(TextEncoder(vocabulary).encode([text])[0]) == library.encode(text, add_special_tokens=False).ids


def test_digests(spark, vocabulary, library):
    texts = [None, "", "Hello  world", "Hello  world"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = {r.doc_id: r for r in round_trip_digests(docs, vocabulary).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert round_trip_digests(docs.limit(0), vocabulary).count() == 0
