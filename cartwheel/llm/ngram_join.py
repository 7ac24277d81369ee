"""N-gram Jaccard join: groups of documents whose word shingles nearly agree.

All shingles have one global order, from rare to frequent. Two sets that agree
to the wanted percentage must share one of their first shingles in it, which
picks the candidate pairs. The order is then cut into fragments: each fragment of two candidates is
compared by itself, and the partial overlaps are summed per pair.

Three things keep the work small without losing a link. Documents with equal
sets are handled as one. A set with too many shingles that no other set holds
can't have a partner and is left out early. And candidates already joined
through a common partner aren't compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.word_arrays import LOWER_ASCII, RunHashes, Words, blocks, byte_codes, text_bytes
from cartwheel.operators.graph import components_of_edges
from cartwheel.session import fresh_dir

# Words of a shingle, and the least percentage of intersection in union with which two sets link.
SHINGLE_WORDS = 3
LEAST_PERCENT = 90
FRAGMENTS = 4


def _sampled_below(percent: int) -> np.uint64:
    """Hash below which shingles are in the sample on which rarity is first counted.

    The sample holds twice the share of shingles that a partner may lack, so
    that a set is known to have none when half of its sample is its own alone.
    """
    return np.uint64(min(2 * (100 - percent), 99) * (1 << 64) // 100)


def _sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Different hashes of the shingles of ``size`` words of each text of a slice, in rising order, and where each text's begin."""
    data, offsets = text_bytes(texts)
    data = LOWER_ASCII[data]
    words = Words(data, offsets)
    runs = RunHashes(RunHashes(byte_codes(data)).of(words.starts, words.ends))
    text = words.text_of()
    last = words.first[1:][text]
    at = np.arange(len(text))
    # A text of fewer words is one shingle as a whole.
    starts = (at + size <= last) | ((words.counts[text] < size) & (at == words.first[text]))
    at, text = at[starts], text[starts]
    hashes = runs.of(at, np.minimum(at + size, last[starts]))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64), pa.int64()))


def _fingerprint(text: Column, size: int, percent: int) -> Column:
    """Struct of a text's set as one hash, its size, and the shingles on which rarity is counted."""
    below = _sampled_below(percent)

    @F.arrow_udf("set_id long, n_shingles long, sampled array<long>")
    def fingerprint(texts: pa.Array) -> pa.Array:
        kind = pa.struct({"set_id": pa.int64(), "n_shingles": pa.int64(), "sampled": pa.list_(pa.int64())})
        parts = []
        for part in blocks(texts):
            hashes, first = _sets(part, size)
            low = hashes < below
            before = np.concatenate([[0], np.cumsum(low)])
            columns = [
                pa.array(RunHashes(hashes).of(first[:-1], first[1:]).view(np.int64), pa.int64()),
                pa.array(np.diff(first), pa.int64()),
                _lists(hashes[low], before[first]),
            ]
            parts.append(pa.StructArray.from_arrays(columns, fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return fingerprint(text)


def _slot(doc_id: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(slots))


def _marked_slots(ids: DataFrame, slots: int) -> np.ndarray:
    """A bit for each slot that some id falls into; its size doesn't depend on the number of ids."""
    slot = _slot(F.col("doc_id"), slots)
    words = ids.groupBy((slot / 32).cast("int").alias("word")).agg(
        F.bit_or(F.expr("1L") * F.pow(F.lit(2), slot % 32).cast("long")).alias("bits")
    )
    found = words.toArrow()
    marked = np.zeros(slots // 32, dtype=np.uint32)
    marked[found["word"].to_numpy()] = found["bits"].to_numpy().astype(np.uint32)
    return marked


def _marked_sets(documents: DataFrame, ids: DataFrame, slots: int, size: int) -> Column:
    """Struct of a text's set as one hash and its size, where ``doc_id`` may be among the ids; null elsewhere.

    Few others are taken for one of them, more as the ids approach the slots.
    """
    marked = documents.sparkSession.sparkContext.broadcast(_marked_slots(ids, slots))

    @F.arrow_udf("set_id long, n_shingles long")
    def sets(texts: pa.Array, slot: pa.Array) -> pa.Array:
        use = _is_marked(marked.value, slot)
        set_ids, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for part in blocks(pc.if_else(pa.array(use), texts, None)):
            hashes, first = _sets(part, size)
            set_ids.append(RunHashes(hashes).of(first[:-1], first[1:]).view(np.int64))
            sizes.append(np.diff(first))
        columns = [pa.array(np.concatenate(set_ids)), pa.array(np.concatenate(sizes))]
        return pa.StructArray.from_arrays(columns, ["set_id", "n_shingles"], mask=pa.array(~use))

    # Else Spark would run the function a second time, in a process of its own, for filters on its result.
    return sets.asNondeterministic()(F.col("text"), _slot(F.col("doc_id"), slots))


def _is_marked(marked: np.ndarray, slot: pa.Array) -> np.ndarray:
    at = slot.to_numpy(zero_copy_only=False)
    return (marked[at // 32] >> (at % 32).astype(np.uint32)) & 1 == 1


def _whole_sets(documents: DataFrame, wanted: DataFrame, slots: int, size: int) -> DataFrame:
    """The shingles (set_id, n_shingles, part, shingles) of wanted (doc_id, set_id) rows, cut into fragments.

    A bit map of the wanted ids goes to the tasks, so that other texts are
    neither cut into shingles nor shuffled.
    """
    marked = documents.sparkSession.sparkContext.broadcast(_marked_slots(wanted, slots))

    @F.arrow_udf("array<array<long>>")
    def fragments(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, slot in batches:
            use = _is_marked(marked.value, slot)
            done = 0
            # Each slice is passed on by itself: together the shingles take more memory than the texts.
            for part in blocks(pc.if_else(pa.array(use), texts, None)):
                hashes, first = _sets(part, size)
                piece = (hashes >> np.uint64(32)) * np.uint64(FRAGMENTS) >> np.uint64(32)
                place = np.repeat(np.arange(len(part)) * FRAGMENTS, np.diff(first)) + piece.astype(np.int64)
                cuts = np.searchsorted(place, np.arange(len(part) * FRAGMENTS + 1))
                whole = pa.array(np.arange(len(part) + 1) * FRAGMENTS, pa.int32())
                unused = pa.array(~use[done : done + len(part)])
                yield pa.ListArray.from_arrays(whole, _lists(hashes, cuts), mask=unused)
                done += len(part)

    # Else Spark would run the function a second time, in a process of its own, for the filter on its result.
    parts = fragments.asNondeterministic()(F.col("text"), _slot(F.col("doc_id"), slots))
    rows = documents.select("doc_id", parts.alias("parts"))
    n = F.aggregate("parts", F.lit(0), lambda total, part: total + F.size(part)).cast("long")
    return (
        rows.where("parts is not null")
        .join(wanted, "doc_id")
        # An id may occur with other texts too.
        .where(n == F.col("n_shingles"))
        .select("set_id", "n_shingles", F.posexplode("parts").alias("part", "shingles"))
        .dropDuplicates(["set_id", "part"])
    )


def _least_overlap(one: Column, other: Column, percent: int) -> Column:
    """Smallest intersection with which sets of these sizes link.

    100 * intersection >= percent * union, where the union is the sum of sizes less the intersection.
    """
    return F.ceil(percent * (one + other) / (100 + percent))


def _most_missing(n: Column, percent: int) -> Column:
    """Number of a set's shingles that a partner may lack."""
    return n - F.ceil(percent * n / 100)


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets that share a shingle at these places in their order have enough left to link."""
    least = _least_overlap(F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles"), percent)
    return (F.col(f"{a}.n_shingles") - F.col(f"{a}.place") >= least) & (
        F.col(f"{b}.n_shingles") - F.col(f"{b}.place") >= least
    )


def _links(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (one, other) that link, by the sum of the fragments' overlaps."""
    a = fragments.select(F.col("set_id").alias("one"), "part", F.col("shingles").alias("a"), F.col("n_shingles").alias("na"))
    b = fragments.select(F.col("set_id").alias("other"), "part", F.col("shingles").alias("b"), F.col("n_shingles").alias("nb"))
    return (
        pairs.join(a, "one")
        .join(b, ["other", "part"])
        .groupBy("one", "other", "na", "nb")
        .agg(F.sum(F.size(F.array_intersect("a", "b"))).alias("overlap"))
        .where(F.col("overlap") >= _least_overlap(F.col("na"), F.col("nb"), percent))
        .select("one", "other")
    )


def _first_shingles(fragments: DataFrame, percent: int) -> DataFrame:
    """The first shingles of each set in the global order (shingle, set_id, n_shingles, place).

    The order is by number of sets, then by hash. Shingles of one set alone come
    first; they find no partner and only take up places.
    """
    rows = fragments.select("set_id", "n_shingles", F.explode("shingles").alias("shingle"))
    shared = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    ordered = (
        rows.join(shared, "shingle")
        .groupBy("set_id", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("shared"))
    )
    alone = F.col("n_shingles") - F.size("shared")
    places = _most_missing(F.col("n_shingles"), percent) + 1
    return (
        ordered.where(places > alone)
        .withColumn("alone", alone)
        .select("set_id", "n_shingles", "alone", F.posexplode(F.slice("shared", 1, (places - alone).cast("int"))))
        .select("set_id", "n_shingles", F.col("col.shingle").alias("shingle"), (F.col("alone") + F.col("pos")).alias("place"))
    )


def _joined_sets(documents: DataFrame, slots: int, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Each document's set (doc_id, set_id, n_shingles), and each set's component.

    The second table (set_id, n_shingles, component_id, chosen_set) holds the
    smallest id of a component and a set that goes with it.
    """
    spark = documents.sparkSession
    folder = fresh_dir(spark, "ngram-join")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    found = documents.select("doc_id", _fingerprint(F.col("text"), size, percent).alias("f")).select("doc_id", "f.*")
    sets = stored(found, "sets")
    classes = sets.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    alone = (
        sets.select("set_id", F.explode("sampled").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
        .where("set_id = last")
        .groupBy("set_id")
        .agg(F.count(F.lit(1)).alias("alone"))
    )
    may = F.coalesce("alone", F.lit(0)) <= _most_missing(F.col("n_shingles"), percent)
    wanted = stored(classes.join(alone, "set_id", "left").where(may).drop("alone"), "wanted")
    fragments = stored(_whole_sets(documents, wanted, slots, size), "fragments")
    members = stored(_first_shingles(fragments, percent), "members")

    # First each set is compared with one set for each of its shingles, then with those it isn't joined to yet.
    centre = members.groupBy("shingle").agg(F.min(F.struct("place", "set_id", "n_shingles")).alias("b"))
    pairs = (
        members.alias("a")
        .join(centre.select("shingle", "b.*").alias("b"), "shingle")
        .where((F.col("a.set_id") != F.col("b.set_id")) & _may_link("a", "b", percent))
        .select(F.col("b.set_id").alias("one"), F.col("a.set_id").alias("other"))
        .distinct()
    )
    links = stored(_links(pairs, fragments, percent), "links")
    joined = components_of_edges(links, "one", "other").withColumnRenamed("node", "set_id")
    grouped = stored(
        members.join(joined, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")), "grouped"
    )
    rest = (
        grouped.alias("a")
        .join(grouped.alias("b"), "shingle")
        .where((F.col("a.set_id") < F.col("b.set_id")) & (F.col("a.component") != F.col("b.component")) & _may_link("a", "b", percent))
        .select(F.col("a.set_id").alias("one"), F.col("b.set_id").alias("other"))
        .distinct()
    )
    more = stored(_links(rest, fragments, percent), "more_links")
    joined = components_of_edges(links.unionByName(more), "one", "other").withColumnRenamed("node", "set_id")

    labelled = classes.join(joined, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = labelled.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id").alias("unknown"), "doc_id", "set_id")).alias("first"))
    labels = labelled.join(smallest, "component").select(
        "set_id", "n_shingles", F.col("first.doc_id").alias("component_id"), F.col("first.set_id").alias("chosen_set")
    )
    return sets.drop("sampled"), stored(labels, "labels")


def near_duplicate_groups(
    documents: DataFrame, slots: int = 1 << 25, size: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT
) -> DataFrame:
    """Number of different shingles and component of every document, one row per input row.

    Documents link when their sets of shingles of ``size`` words agree to
    ``percent``. ``component_id`` is the smallest id that a document reaches by links, its
    own included. Texts without words link with nothing. Rows without an id
    are joined to documents with the same shingles only; a group of them alone has no component.
    """
    sets, labels = _joined_sets(documents, slots, size, percent)
    return sets.join(labels, ["set_id", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, slots: int = 1 << 25, size: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT
) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Of repeated rows one stays. Documents without words all stay. All columns
    are kept. Texts that are alone in their group are passed on where they are; only others are shuffled.
    """
    sets, labels = _joined_sets(documents, slots, size, percent)
    members = sets.join(labels, ["set_id", "n_shingles"]).select("doc_id", "chosen_set")
    large = members.groupBy("chosen_set").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    grouped = members.join(large, "chosen_set", "left_semi")

    own = "set_of_" + "_".join(documents.columns)
    known = labels.select(*(F.col(c).alias(f"{own}_{c}") for c in ("set_id", "component_id")), "chosen_set")
    known = known.where(F.col("chosen_set") == F.col(f"{own}_set_id")).drop("chosen_set")
    rows = documents.withColumn(own, _marked_sets(documents, grouped, slots, size))
    n = F.col(f"`{own}`.n_shingles")
    worded = rows.where(n > 0).withColumn(own, F.col(f"`{own}`.set_id"))
    chosen = worded.join(known, F.col(f"`{own}`") == F.col(f"`{own}_set_id`")).where(
        F.col("doc_id").eqNullSafe(F.col(f"`{own}_component_id`"))
    )
    columns = [F.col(f"`{c}`") for c in documents.columns]
    alone = rows.where(n.isNull() | (n == 0))
    return alone.select(*columns).unionByName(chosen.dropDuplicates([own]).select(*columns))


def near_duplicate_groups_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
