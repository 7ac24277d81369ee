"""Encode texts to the pieces of a SentencePiece model, and decode them.

The frequent words of the corpus are encoded once, as a table: each word is cut
into all substrings up to the longest piece, these are joined to the piece
table, and the edges found for a word are folded into its best path. The
dictionary made this way has a fixed size and goes to every task, which looks
up most words in it and merges the pieces of rare words itself.

Models of the kind "BPE" with byte fallback and no text normalisation are
supported. Their best path isn't the one with the highest sum of scores: the
two neighbours whose union has the best score merge first, until none can.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cartwheel.llm.word_arrays import blocks, text_bytes
from cartwheel.session import fresh_dir

# No piece has a space after another character, or a line break, so words are encoded apart.
WORD = r" *[^ \n]+| +|\n"
SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Characters up to which words are merged together; each takes as many steps as the longest.
MOST_CHARS_TOGETHER = 30


class Merges:
    """All pairs of parts whose union is a piece, as arrays, to merge the parts of many words at once.

    A part is a piece or a single character, and has a number. The last number
    stands for every character that is in no piece, and for no part at all.
    """

    def __init__(self, ids: dict[str, tuple[int, float]]) -> None:
        parts = [*ids, *sorted({char for piece in ids for char in piece} - ids.keys())]
        number = {part: i for i, part in enumerate(parts)}
        self.none = len(parts)
        self.ids = np.full(self.none + 1, -1, np.int32)
        self.ids[: len(ids)] = [i for i, _ in ids.values()]
        # The best score has rank 0; what isn't a piece comes after all.
        self.ranks = np.full(self.none + 1, self.none, np.int64)
        self.ranks[: len(ids)] = np.unique([-score for _, score in ids.values()], return_inverse=True)[1]
        chars = {ord(part): i for part, i in number.items() if len(part) == 1}
        self.of_char = np.full(max(chars, default=0) + 2, self.none, np.int64)
        self.of_char[list(chars)] = list(chars.values())
        pairs = sorted(
            (self._pair(number[piece[:cut]], number[piece[cut:]]), number[piece])
            for piece in ids
            for cut in range(1, len(piece))
            if piece[:cut] in number and piece[cut:] in number
        )
        # The last pair is no real one, so that each search ends at some pair.
        self.pairs = np.array([*(pair for pair, _ in pairs), np.iinfo(np.int64).max])
        self.unions = np.array([*(union for _, union in pairs), self.none])

    def _pair(self, left: int | np.ndarray, right: int | np.ndarray) -> int | np.ndarray:
        return left * (self.none + 1) + right

    def _union(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = self._pair(left, right)
        found = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[found] == wanted, self.unions[found], self.none)

    def merge(self, codes: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Number of the part that begins at each character, -1 inside of parts; ``word`` is each character's word."""
        parts = self.of_char[np.minimum(codes, len(self.of_char) - 1)]
        # Where the parts of unfinished words begin, and what each makes with the next part of its word.
        at, union = np.arange(len(parts)), np.full(len(parts), self.none)
        inner = np.flatnonzero(word[1:] == word[:-1])
        union[inner] = self._union(parts[inner], parts[inner + 1])
        while len(at):
            n, owner = len(at), word[at]
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            # Each word's union with the best score, the first of equals.
            rank, left = np.divmod(np.minimum.reduceat(self.ranks[union] * n + np.arange(n), first), n)
            merges = rank < self.none
            left = left[merges]
            parts[at[left]], parts[at[left + 1]] = union[left], -1
            stays = np.repeat(merges, np.diff(first, append=n))
            stays[left + 1] = False
            left = np.cumsum(stays)[left] - 1
            at, union, owner = at[stays], union[stays], owner[stays]
            # The new part makes other unions with its neighbours.
            union[left] = self.none
            changed = np.concatenate([left, left[left > 0] - 1])
            changed = changed[changed < len(at) - 1]
            changed = changed[owner[changed] == owner[changed + 1]]
            union[changed] = self._union(parts[at[changed]], parts[at[changed + 1]])
        return parts


@dataclass
class Pieces:
    """Piece table of a model: id and score by text, text by id, and the id of byte 0."""

    ids: dict[str, tuple[int, float]]
    texts: list[bytes]
    first_byte: int

    def __post_init__(self) -> None:
        self.merges = Merges(self.ids)

    @staticmethod
    def read(model_file: str) -> Pieces:
        model = SentencePieceProcessor(model_file=model_file)
        ids: dict[str, tuple[int, float]] = {}
        texts = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i).replace(SPACE, " ")
            if model.is_byte(i):
                texts.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                texts.append(b"")
            else:
                texts.append(piece.encode())
                ids[piece] = (i, model.get_score(i))
        if any(re.search(r"[^ ] |\n", piece) for piece in ids):
            raise ValueError(f"{model_file} has pieces that reach over words")
        return Pieces(ids, texts, model.piece_to_id("<0x00>"))

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as the bytes of 32-bit numbers."""
        short = [word for word in words if len(word) <= MOST_CHARS_TOGETHER]
        together = iter(self._encode_short(short) if short else ())
        return [
            next(together) if len(word) <= MOST_CHARS_TOGETHER else np.array(self.encode_word(word), np.int32).tobytes()
            for word in words
        ]

    def _encode_short(self, words: list[str]) -> list[bytes]:
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        parts = self.merges.merge(codes, word)
        begins = np.flatnonzero(parts >= 0)
        ids = self.merges.ids[parts[begins]]
        # Characters that are no piece become their bytes.
        others = codes[begins[ids < 0]]
        sizes = np.ones(len(ids), np.int64)
        sizes[ids < 0] += (others > 0x7F).astype(int) + (others > 0x7FF) + (others > 0xFFFF)
        ids = np.repeat(ids, sizes)
        ids[ids < 0] = self.first_byte + np.frombuffer(others.tobytes().decode("utf-32-le").encode(), np.uint8).astype(np.int32)
        ends = 4 * np.cumsum(np.bincount(word[begins], weights=sizes, minlength=len(words)).astype(np.int64))
        data = ids.tobytes()
        return [data[start:end] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of one word of any length, in time that hardly grows faster than it."""
        return tuple(chain.from_iterable(map(self._part_ids, self._merge(word))))

    def _merge(self, word: str) -> list[str]:
        parts = list(word)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(parts):
                union = parts[left] + parts[after[left]]
                if union in self.ids:
                    heapq.heappush(waiting, (-self.ids[union][1], left, union))

        for left in range(len(parts)):
            offer(left)
        while waiting:
            _, left, union = heapq.heappop(waiting)
            right = after[left]
            # Parts may have merged with others meanwhile.
            if not parts[left] or right >= len(parts) or parts[left] + parts[right] != union:
                continue
            parts[left], parts[right] = union, ""
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [part for part in parts if part]

    def _part_ids(self, part: str) -> list[int]:
        if part in self.ids:
            return [self.ids[part][0]]
        return [self.first_byte + b for b in part.encode("utf-8", "replace")]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a list of ids; broken byte runs give replacement characters."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")[1:]


def frequent_words(documents: DataFrame, most_words: int, most_chars: int) -> DataFrame:
    """The words found most often in all texts, up to ``most_words``.

    Words are taken by steps of frequency, eight to a doubling, as long as a
    whole step fits. So no task has to sort or hold them all.
    """
    spark = documents.sparkSession
    text = F.concat(F.lit(" "), F.replace("text", F.lit(SPACE), F.lit(" ")))
    words = documents.select(F.explode(F.regexp_extract_all(text, F.lit(WORD), 0)).alias("word"))
    counts = words.where(F.length("word") <= most_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    # Stored, as it is read twice and takes a pass over all texts.
    folder = f"{fresh_dir(spark, 'pieces')}/steps"
    counts.select("word", F.floor(8 * F.log2("n")).alias("step")).write.parquet(folder)
    stepped = spark.read.parquet(folder)
    least, total = None, 0
    # There are at most a few hundred steps.
    for row in stepped.groupBy("step").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("step")).collect():
        total += row["words"]
        if total > most_words:
            break
        least = row["step"]
    return stepped.where(F.lit(False) if least is None else F.col("step") >= least).select("word")


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """Table (word, ids) for different words of moderate length, by their lattice of pieces."""
    spark = words.sparkSession
    longest = max(map(len, pieces.ids))
    table = spark.createDataFrame([(p, i, s) for p, (i, s) in pieces.ids.items()], "piece string, id int, score double")
    # Every substring that is a piece is an edge from its first position to the one after its last.
    starts = words.select("word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("start"))
    room = F.least(F.lit(longest), F.length("word") - F.col("start") + 1)
    cuts = starts.select("word", "start", F.explode(F.sequence(F.lit(1), room)).alias("size"))
    edges = cuts.withColumn("piece", F.substring("word", F.col("start"), F.col("size"))).join(
        # The vocabulary has a fixed size, some ten thousand short strings.
        F.broadcast(table),
        "piece",
    )
    key = lambda start, end: start * 1000 + end
    edge = F.struct(key(F.col("start"), F.col("start") + F.col("size")), F.struct("score", "id"))
    lattice = edges.groupBy("word").agg(F.map_from_entries(F.collect_list(edge)).alias("edges"))

    def merge(cuts: Column, _: Column) -> Column:
        """Take out the cut between the two neighbours that merge best, the first of equals."""
        inner = F.sequence(F.lit(1), F.size(cuts) - 2)
        unions = F.transform(
            inner,
            lambda i: F.struct(
                F.element_at("edges", key(F.get(cuts, i - 1), F.get(cuts, i + 1)))["score"].alias("score"),
                (-F.get(cuts, i)).alias("cut"),
            ),
        )
        best = F.array_max(F.filter(unions, lambda u: u["score"].isNotNull()))
        return F.when(F.size(cuts) > 2, F.coalesce(F.array_remove(cuts, -best["cut"]), cuts)).otherwise(cuts)

    positions = F.sequence(F.lit(1), F.length("word") + 1)
    path = F.aggregate(positions, positions, merge)

    def piece_ids(start: Column, i: Column) -> Column:
        end = F.get("path", i + 1)
        found = F.element_at("edges", key(start, end))["id"]
        code = F.hex(F.encode(F.substring("word", start, end - start), "UTF-8"))
        as_bytes = F.transform(
            F.sequence(F.lit(1), F.length(code), F.lit(2)),
            lambda at: F.conv(F.substring(code, at, F.lit(2)), 16, 10).cast("int") + pieces.first_byte,
        )
        return F.when(found.isNotNull(), F.array(found)).otherwise(as_bytes)

    whole = words.join(lattice, "word", "left").withColumn(
        "edges", F.coalesce("edges", F.create_map().cast("map<int,struct<score:double,id:int>>"))
    )
    ids = F.flatten(F.transform(F.slice("path", 1, F.size("path") - 1), piece_ids))
    return whole.withColumn("path", path).select("word", ids.alias("ids"))


class WordIds(dict[str, bytes]):
    """Ids of the words met so far, each as the bytes of 32-bit numbers; new words are looked up or encoded."""

    def __init__(self, known: KnownWords) -> None:
        super().__init__()
        self.pieces, self.known = known.pieces, known

    def __missing__(self, word: str) -> bytes:
        self.add([word])
        return self[word]

    def add(self, words: list[str]) -> None:
        """Look up new words, and encode together those that aren't known."""
        self.update((word, ids) for word, ids in zip(words, self.known.find(words)) if ids is not None)
        rare = [word for word in words if word not in self]
        self.update(zip(rare, self.pieces.encode_words(rare)))

    def encode(self, texts: pa.Array, missing: pa.Array) -> pa.Array:
        """Struct of a list of ids for each text and whether they decode to it; nulls for missing texts."""
        plain = [text.replace(SPACE, " ") for text in texts.to_pylist()]
        words = [re.findall(WORD, " " + text) if text else () for text in plain]
        # In order, since neighbours in the table are found faster one after the other.
        self.add(sorted(word for word in set().union(*words) if word not in self))
        ids = [b"".join(map(self.__getitem__, found)) for found in words]
        offsets = np.cumsum([0, *map(len, ids)]) // 4
        values = np.frombuffer(b"".join(ids), np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values), mask=missing)
        whole = np.array([self.pieces.decode(memoryview(i).cast("i")) == t for t, i in zip(plain, ids)], dtype=bool)
        whole = pa.array(whole, mask=missing.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([lists, whole], ["ids", "whole"])


@dataclass
class KnownWords:
    """The words and ids made by ``encode_words``, each end to end in one buffer with its borders.

    Words are in the order of their bytes and found by halving, as a dictionary
    of them would take many times the memory in every process. Their first
    bytes as numbers leave few to look through.
    """

    pieces: Pieces
    words: bytes
    word_ends: array[int]
    ids: bytes
    id_ends: array[int]

    def __post_init__(self) -> None:
        self.beginnings = self._beginnings(map(self._word, range(len(self.word_ends) - 1)))

    @staticmethod
    def _beginnings(words: Iterable[bytes]) -> np.ndarray:
        """The first eight bytes of each word as a number, in the same order as the words."""
        return np.array([word[:8] for word in words], "S8").view(">u8").astype(np.uint64)

    @staticmethod
    def of(pieces: Pieces, table: pa.Table) -> KnownWords:
        """From a table (word, ids) that is sorted by word."""
        if not len(table):
            return KnownWords(pieces, b"", array("q", [0]), b"", array("q", [0]))
        words, word_ends = text_bytes(pa.concat_arrays(table["word"].chunks).cast(pa.large_string()))
        lists = pa.concat_arrays(table["ids"].chunks)
        id_ends = 4 * lists.offsets.to_numpy().astype(np.int64)
        ids = lists.values.to_numpy().astype(np.int32).tobytes()
        return KnownWords(pieces, words.tobytes(), array("q", word_ends.tobytes()), ids, array("q", id_ends.tobytes()))

    def _word(self, i: int) -> bytes:
        return self.words[self.word_ends[i] : self.word_ends[i + 1]]

    def find(self, words: list[str]) -> Iterator[bytes | None]:
        """Ids of each word as the bytes of 32-bit numbers; None if it isn't here."""
        wanted = [word.encode() for word in words]
        alike = self._beginnings(wanted)
        first, end = (np.searchsorted(self.beginnings, alike, side).tolist() for side in ("left", "right"))
        for word, low, high in zip(wanted, first, end):
            i = low if high - low < 2 else bisect_left(range(high), word, low, high, key=self._word)
            yield self.ids[self.id_ends[i] : self.id_ends[i + 1]] if i < high and self._word(i) == word else None


def encode_and_decode(documents: DataFrame, pieces: Pieces, most_words: int = 300_000, most_chars: int = 40) -> DataFrame:
    """Piece ids of every text and whether they decode to it: (doc_id, ids, whole), one row per input row.

    Null gives nulls, an empty text no ids. Each mark U+2581 in a text counts as a space.
    """
    spark = documents.sparkSession
    folder = f"{fresh_dir(spark, 'pieces')}/words"
    encode_words(frequent_words(documents, most_words, most_chars), pieces).write.parquet(folder)
    # At most ``most_words`` short words.
    shared = spark.sparkContext.broadcast(KnownWords.of(pieces, spark.read.parquet(folder).orderBy("word").toArrow()))

    @F.arrow_udf("ids array<int>, whole boolean")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        met = WordIds(shared.value)
        for texts in batches:
            done = 0
            for part in blocks(texts, most_bytes=500_000):
                yield met.encode(part, texts.slice(done, len(part)).is_null())
                done += len(part)
                if len(met) > 250_000:
                    met.clear()

    return documents.select("doc_id", encoded(F.col("text")).alias("found")).select("doc_id", "found.*")


def encode_documents(documents: DataFrame, pieces: Pieces, most_words: int = 300_000, most_chars: int = 40) -> DataFrame:
    """Piece ids (doc_id, ids) of every text, one row per input row; null gives null, an empty text no ids."""
    return encode_and_decode(documents, pieces, most_words, most_chars).select("doc_id", "ids")


def decode_documents(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """Texts (doc_id, text) of encoded documents. Each mark U+2581 has become a space."""
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    @F.arrow_udf("string")
    def decoded(rows: pa.Array) -> pa.Array:
        return pa.array([None if not r.is_valid else shared.value.decode(r.as_py()) for r in rows], pa.string())

    return encoded.select("doc_id", decoded(F.col("ids")).alias("text"))


def model_path(folder: str | None = None) -> str:
    """Path of the model in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document, decoded again to see whether its text comes back whole."""
    return encode_and_decode(spark.read.parquet(f"{sf_dir}/documents.parquet"), Pieces.read(model_path()))
