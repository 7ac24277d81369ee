"""Encode texts to the tokens of a byte-level BPE vocabulary, and decode them.

Exact merging looks at every pair of neighbours of a word again and again. Here
each new word is first cut greedily into the longest tokens. That guess is right
if no two neighbouring tokens would have merged across their border, which numpy
tests for all new words at once. Only words that fail are merged exactly.

Vocabularies in the JSON form of the tokenizers library are supported, if they
split texts by the usual byte-level pattern and change them in no other way.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.word_arrays import blocks

VOCABULARY_FILE = "byte_bpe_50k.json"
# The usual words: contractions, then runs of letters, of numbers and of other characters, each
# with one space before it, then white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A place where no word reaches over.
BETWEEN_WORDS = re.compile(r"(?<=\S)(?=\s)")
NEVER = int(np.iinfo(np.int64).max)
PIECE_CHARS = 200_000


def later_characters() -> str:
    """Ranges of the letters and numbers that the regex module knows, but not Python's own Unicode version.

    The library that belongs to the vocabulary takes them as other signs.
    """
    unknown = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Cn"]
    ranges: list[list[str]] = []
    for char in regex.findall(r"[\p{L}\p{N}]", "".join(unknown)):
        if ranges and ord(ranges[-1][1]) == ord(char) - 1:
            ranges[-1][1] = char
        else:
            ranges.append([char, char])
    return "".join(f"{first}-{last}" for first, last in ranges)


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: itself if it can be printed, else one from 256 on."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A vocabulary: the bytes of each token, and the merges in order of rank."""

    def __init__(self, tokens: dict[int, bytes], merges: list[tuple[int, int]], special: dict[str, int]) -> None:
        self.texts = [tokens.get(i, b"") for i in range(max([*tokens, *special.values()]) + 1)]
        for text, i in special.items():
            self.texts[i] = text.encode()
        self.special = special
        ids = {text: i for i, text in tokens.items()}
        self.byte_ids = [ids[bytes([b])] for b in range(256)]
        unions = [ids[tokens[a] + tokens[b]] for a, b in merges]
        if len(set(unions)) < len(unions) or set(unions) & set(self.byte_ids):
            raise ValueError("some token can be merged in two ways")
        self.merges = {pair: rank for rank, pair in enumerate(merges)}
        self.unions = unions

        n = len(self.texts)
        # Rank at which a token is made, and what it is made of; single bytes are there from the start.
        self.rank = np.full(n, -1)
        self.rank[unions] = np.arange(len(unions))
        self.left, self.right = np.arange(n), np.arange(n)
        if merges:
            self.left[unions], self.right[unions] = np.array(merges).T
        keys = np.array([a * n + b for a, b in merges] or [-1])
        self.pair_rank = np.argsort(keys)
        self.pair_keys = keys[self.pair_rank]

        made = np.array(unions, dtype=np.int64)
        whole = np.ones(n, dtype=bool)
        whole[made] = self.stay_apart(self.left[made], self.right[made], self.rank[made])
        while not np.array_equal(whole, kept := whole & whole[self.left] & whole[self.right]):
            whole = kept
        # Tokens that their own bytes merge to; others are never proposed.
        self.ids = {text: i for text, i in ids.items() if whole[i]}
        self.later = later_characters()

    @staticmethod
    def read(path: str) -> BytePairs:
        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        model, split = found["model"], found["pre_tokenizer"]
        plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        options = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
        added = found["added_tokens"]
        if (
            model["type"] != "BPE"
            or any(model.get(o) for o in options)
            or found["normalizer"]
            or any(split.get(k) != v for k, v in plain.items())
            or any(token[o] for token in added for o in ("single_word", "lstrip", "rstrip"))
        ):
            raise ValueError(f"{path} isn't a plain byte-level BPE vocabulary")
        codes = byte_characters()
        special = {token["content"]: token["id"] for token in added}
        tokens = {i: bytes(map(codes.__getitem__, t)) for t, i in model["vocab"].items() if t not in special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        return BytePairs(tokens, [(model["vocab"][a], model["vocab"][b]) for a, b in merges], special)

    def stay_apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """For each pair of neighbouring tokens, whether nothing merges across their border before rank ``until``.

        Both tokens are taken apart again, the one made last first. At each
        step their inner ends would have merged, had that pair a lower rank
        than the merges that in fact took those ends. Of equal ranks the left one merges first.
        """
        n = len(self.texts)
        apart = np.ones(len(a), dtype=bool)
        at = np.arange(len(a))
        a_taken = np.broadcast_to(until, len(a)).astype(np.int64)
        b_taken = a_taken.copy()
        while len(at):
            keys = a * n + b
            place = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            rank = np.where(self.pair_keys[place] == keys, self.pair_rank[place], NEVER)
            merges = (rank < a_taken) & (rank <= b_taken) & (rank < NEVER)
            apart[at[merges]] = False
            # The right one of two equal tokens is made last.
            undo_a = self.rank[a] > self.rank[b]
            go_on = ~merges & ((self.rank[a] >= 0) | (self.rank[b] >= 0))
            a_taken, b_taken = np.where(undo_a, self.rank[a], a_taken), np.where(undo_a, b_taken, self.rank[b])
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            at, a, b, a_taken, b_taken = (x[go_on] for x in (at, a, b, a_taken, b_taken))
        return apart

    @cached_property
    def matcher(self) -> ahocorasick.Automaton:
        """Finds the longest tokens from left to right, with one character for each byte."""
        matcher = ahocorasick.Automaton()
        for text, i in self.ids.items():
            matcher.add_word(text.decode("latin-1"), i)
        matcher.make_automaton()
        return matcher

    def longest_matches(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the longest tokens from left to right in each word, and the number of the word that each id is in."""
        # No token has the character between the words, which stands for no byte.
        joined = "\u0100".join(word.decode("latin-1") for word in words)
        found = np.fromiter(chain.from_iterable(self.matcher.iter_long(joined)), np.int64).reshape(-1, 2)
        ends = np.cumsum([len(word) + 1 for word in words])
        return found[:, 1], np.searchsorted(ends, found[:, 0], side="right")

    def merge(self, word: bytes) -> list[int]:
        """Ids of a word by exact merging: always the pair of the lowest rank, the leftmost of equals."""
        parts = [self.byte_ids[b] for b in word]
        # Looking through all neighbours for each merge is quickest for few, but grows with their square.
        return self._merge_few(parts) if len(parts) <= 100 else self._merge_many(parts)

    def _merge_few(self, parts: list[int]) -> list[int]:
        rank = self.merges.get
        ranks = [rank(pair, NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < NEVER:
            left = ranks.index(best)
            parts[left : left + 2] = [self.unions[best]]
            del ranks[left]
            if left < len(ranks):
                ranks[left] = rank((parts[left], parts[left + 1]), NEVER)
            if left:
                ranks[left - 1] = rank((parts[left - 1], parts[left]), NEVER)
        return parts

    def _merge_many(self, parts: list[int]) -> list[int]:
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting: list[tuple[int, int, int, int]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(parts):
                pair = parts[left], parts[after[left]]
                if pair in self.merges:
                    heapq.heappush(waiting, (self.merges[pair], left, *pair))

        for left in range(len(parts)):
            offer(left)
        while waiting:
            rank, left, a, b = heapq.heappop(waiting)
            right = after[left]
            # Parts may have merged with others meanwhile.
            if parts[left] != a or right >= len(parts) or parts[right] != b:
                continue
            parts[left], parts[right] = self.unions[rank], -1
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [part for part in parts if part >= 0]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit numbers: longest matches where they hold, exact merging elsewhere."""
        tokens, word = self.longest_matches(words)
        inner = np.flatnonzero(word[1:] == word[:-1])
        wrong = inner[~self.stay_apart(tokens[inner], tokens[inner + 1])]
        data = tokens.astype("<u4").tobytes()
        borders = (4 * np.searchsorted(word, np.arange(len(words) + 1))).tolist()
        found = [data[start:end] for start, end in zip(borders, borders[1:])]
        for i in np.unique(word[wrong]).tolist():
            found[i] = np.array(self.merge(words[i]), "<u4").tobytes()
        return found

    @cached_property
    def encoder(self) -> TextEncoder:
        """One encoder for all tasks of a process, so that each finds the words known that others have met."""
        return TextEncoder(self)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a list of ids; bytes that are no UTF-8 give replacement characters."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")


class TextEncoder:
    """Encodes texts and remembers the words met, up to ``most_known``."""

    def __init__(self, vocabulary: BytePairs, most_known: int = 400_000) -> None:
        self.vocabulary, self.most_known = vocabulary, most_known
        self.words = regex.compile(WORDS)
        later = vocabulary.later
        self.later = re.compile(f"[{later}]") if later else re.compile("(?!)")
        letter, number = (rf"[\p{{{kind}}}--[{later}]]" for kind in "LN")
        exact = WORDS.replace(r"[^\s\p{L}\p{N}]", rf"[[^\s\p{{L}}\p{{N}}]{later}]")
        self.exact_words = regex.compile("(?V1)" + exact.replace(r"?\p{L}", f"?{letter}").replace(r"?\p{N}", f"?{number}"))
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(map(re.escape, special))})") if special else None
        self.known: dict[str, bytes] = {}
        self._forget()

    def _forget(self) -> None:
        self.known = {text: np.array(i, "<u4").tobytes() for text, i in self.vocabulary.special.items()}

    def _pieces(self, texts: list[str]) -> Iterator[list[tuple[int, str]]]:
        """Pieces of all texts, with the text's number, in groups of moderate length.

        Texts are cut at special tokens, and long ones between words too.
        """
        group, size = [], 0
        for i, text in enumerate(texts):
            for part in self.special.split(text) if self.special else [text]:
                start = 0
                while start < len(part):
                    cut = BETWEEN_WORDS.search(part, start + PIECE_CHARS)
                    end = cut.start() if cut else len(part)
                    group.append((i, part[start:end]))
                    size += end - start
                    start = end
                    if size >= PIECE_CHARS:
                        yield group
                        group, size = [], 0
        yield group

    def _split(self, group: list[tuple[int, str]], pattern: regex.Pattern) -> tuple[list[list[str]], list[str]]:
        """The words of each piece, and those not known yet."""
        found = [[part] if part in self.vocabulary.special else pattern.findall(part) for _, part in group]
        return found, list(set(chain.from_iterable(found)).difference(self.known))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers. Special tokens in a text keep their own ids."""
        ids: list[list[bytes]] = [[] for _ in texts]
        for group in self._pieces(texts):
            found, new = self._split(group, self.words)
            if later := self.later.search("".join(new)) is not None:
                found, new = self._split(group, self.exact_words)
            if len(self.known) + len(new) > self.most_known:
                self._forget()
                _, new = self._split(group, self.exact_words if later else self.words)
            self.known.update(zip(new, self.vocabulary.encode_words([word.encode() for word in new])))
            for (i, _), words in zip(group, found):
                ids[i].append(b"".join(map(self.known.__getitem__, words)))
            if later:
                # These words would hide the next text with such characters.
                self._forget()
        return list(map(b"".join, ids))


def token_ids(spark: SparkSession, text: Column, vocabulary: BytePairs) -> Column:
    """Ids of each text; null gives null, an empty text no ids."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = shared.value.encoder
        for texts in batches:
            done = 0
            for part in blocks(texts):
                ids = encoder.encode(part.to_pylist())
                offsets = np.cumsum([0, *map(len, ids)]) // 4
                values = np.frombuffer(b"".join(ids), np.int32)
                missing = texts.slice(done, len(part)).is_null()
                yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values), mask=missing)
                done += len(part)

    return encoded(text)


def token_text(spark: SparkSession, ids: Column, vocabulary: BytePairs) -> Column:
    """The text of each list of ids; null gives null."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decoded(rows: pa.Array) -> pa.Array:
        return pa.array([shared.value.decode(r.values.tolist()) if r.is_valid else None for r in rows], pa.string())

    return decoded(ids)


def _digests(spark: SparkSession, ids: Column, vocabulary: BytePairs) -> Column:
    """Struct of the number of ids, their SHA-256 and that of the text that they decode to."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(rows: pa.Array) -> pa.Array:
        found = []
        for row in rows:
            numbers = row.values.to_numpy()
            text = shared.value.decode(numbers.tolist()).encode()
            ids_digest = hashlib.sha256(numbers.astype("<u4").tobytes()).hexdigest()
            found.append((len(numbers), ids_digest, hashlib.sha256(text).hexdigest()))
        kinds = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
        columns = zip(*found) if found else [[]] * 3
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))

    return digests(ids)


def round_trip_digests(documents: DataFrame, vocabulary: BytePairs) -> DataFrame:
    """Encode every text and decode it again: (doc_id, n_tokens, ids_sha256, decoded_sha256), one row per input row.

    The first digest is of the ids as little-endian 32-bit numbers, the second
    of the decoded text. Null counts as an empty text.
    """
    spark = documents.sparkSession
    ids = token_ids(spark, F.coalesce("text", F.lit("")), vocabulary)
    return documents.select("doc_id", _digests(spark, ids, vocabulary).alias("found")).select("doc_id", "found.*")


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the vocabulary in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def round_trip_digests_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of the tokens of every document and of the text that they decode to."""
    return round_trip_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), BytePairs.read(vocabulary_path()))
