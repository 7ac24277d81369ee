"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for each.

Rows are leaves in the order of their ids, one tree for each source, and the
trees' roots are the leaves of a last tree. Up to 16 neighbours form a run,
whose digest is that of the digests in it.

A row's place in its source is written as hexadecimal digits. Grouping by all
but the last digit, then by all but the last two, and so on nests the nodes of
a block of 4096 rows in one struct. Blocks are the leaves of the next level. On the
way down the structs are unfolded again, each child with what lies to its left
and right, so that proofs need no joins and no task holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.session import fresh_dir, shared_dir

# Children of a node, and levels of a block.
RUN = 16
LEVELS = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# What a digest is combined with at one level; it goes on unchanged where it is the only node.
STEPS = "array<struct<left:string,right:string,hashed:boolean>>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(fields: Sequence[Column]) -> Column:
    """Digest of a row: each value with its length in bytes before it, a null as a dash."""
    texts = [field.cast("string") for field in fields]
    sized = [F.concat(F.octet_length(text).cast("string"), F.lit(":"), text) for text in texts]
    return digest(*(F.coalesce(part, F.lit("-")) for part in sized))


def _nest(nodes: DataFrame) -> DataFrame:
    """Blocks of nodes (tree, place, digest, item): (tree, block, digest, nodes), where nodes nest ``LEVELS`` deep."""
    digit = lambda level: F.expr(f"place div {RUN**level} % {RUN}").cast("int")
    rows = nodes.select(
        "tree",
        F.expr(f"place div {RUN**LEVELS}").alias("block"),
        *(digit(level).alias(f"digit{level}") for level in reversed(range(LEVELS))),
        F.struct("digest", "item").alias("node"),
    )
    # The groupings below all keep tree and block together, so the rows are dealt out only once.
    rows = rows.repartition("tree", "block")
    for level in range(LEVELS):
        above = ["tree", "block", *(f"digit{i}" for i in reversed(range(level + 1, LEVELS)))]
        run = F.array_sort(F.collect_list(F.struct(f"digit{level}", "node")))
        rows = rows.groupBy(*above).agg(F.transform(run, lambda child: child["node"]).alias("nodes"))
        # A first run of one node is the whole tree.
        first = F.lit(True)
        for key in above[1:]:
            first &= F.col(key) == 0
        only = first & (F.size("nodes") == 1)
        combined = F.when(only, F.col("nodes")[0]["digest"]).otherwise(digest(F.array_join("nodes.digest", "")))
        rows = rows.select(*above, F.struct(combined.alias("digest"), "nodes", (~only).alias("hashed")).alias("node"))
    return rows.select("tree", "block", "node.*")


def _unfold(blocks: DataFrame) -> DataFrame:
    """The items of blocks with a column ``steps``, each with its own steps up to the root."""
    rows = blocks.select("steps", "hashed", "nodes")
    for level in range(LEVELS):
        size = F.size("nodes")

        def child(node: Column, i: Column) -> Column:
            joined = F.array_join("nodes.digest", "")
            step = F.struct(
                F.substring(joined, F.lit(1), 64 * i).alias("left"),
                F.substring(joined, 64 * i + 65, 64 * size).alias("right"),
                F.col("hashed").alias("hashed"),
            )
            return F.struct(node.alias("node"), step.alias("step"))

        rows = rows.select("steps", F.inline(F.transform("nodes", child)))
        below = ["node.hashed", "node.nodes"] if level < LEVELS - 1 else ["node.digest", "node.item"]
        rows = rows.select(F.concat(F.array("step"), "steps").alias("steps"), *below)
    return rows


def _with_steps(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Blocks with the steps of (tree, block, steps) rows. The two meet in a grouping of one row each."""
    both = blocks.withColumn("steps", F.lit(None).cast(STEPS)).unionByName(above, allowMissingColumns=True)
    columns = [c for c in both.columns if c not in ("tree", "block")]
    return both.groupBy("tree", "block").agg(*(F.first(c, ignorenulls=True).alias(c) for c in columns))


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows with their place in their tree, from 0, in the given order.

    A tree may reach over many partitions. The first tree of each partition
    goes on from the place where the partitions before it end.
    """
    shared_dir(rows.sparkSession)
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).checkpoint()
    sizes = ranged.groupBy(F.spark_partition_id().alias("part"), "tree").agg(F.count(F.lit(1)).alias("n"))
    ends = sizes.groupBy("part").agg(F.min("tree").alias("first"), F.max(F.struct("tree", "n")).alias("last"))
    starts, tree, done = {}, None, 0
    # One row per partition.
    for part in ends.orderBy("part").collect():
        starts[part["part"]] = done if part["first"] == tree else 0
        done = part["last"]["n"] + (starts[part["part"]] if part["first"] == part["last"]["tree"] else 0)
        tree = part["last"]["tree"]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, before = starts.get(TaskContext.get().partitionId(), 0), None
        for batch in batches:
            if not batch.num_rows:
                continue
            trees = batch.column("tree")
            new = np.ones(len(trees), dtype=bool)
            new[1:] = pc.not_equal(trees[1:], trees[:-1]).to_numpy(zero_copy_only=False)
            new[0] = before is not None and trees[0].as_py() != before
            at = np.arange(len(trees))
            # The place of the last beginning of a tree so far; rows before any go on from the batch before.
            begun = np.maximum.accumulate(np.where(new, at, -1))
            places = np.where(begun >= 0, at - begun, at + place)
            place, before = int(places[-1]) + 1, trees[-1].as_py()
            yield batch.append_column("place", pa.array(places))

    return ranged.mapInArrow(number, T.StructType([*ranged.schema.fields, T.StructField("place", T.LongType())]))


def fold(steps: Column, start: Column) -> Column:
    """The digest at which one arrives from ``start`` by all steps."""
    up = lambda now, step: F.when(step["hashed"], digest(step["left"], now, step["right"])).otherwise(now)
    return F.aggregate(steps, start, up)


def proofs(documents: DataFrame, carried: dict[str, Column] | None = None) -> DataFrame:
    """A proof for every row: (doc_id, leaf, subroot, root, steps), and the ``carried`` columns.

    ``subroot`` is the root of the source's tree and ``root`` that of all
    sources, in the order of their UTF-8 bytes, null first. Folding ``leaf`` with ``steps`` gives
    ``root``. Rows without an id come first in their source; repeated rows are leaves of their own.
    """
    spark = documents.sparkSession
    folder = fresh_dir(spark, "manifest")
    # A null source sorts before an empty one.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    item = F.struct("doc_id", *(column.alias(name) for name, column in (carried or {}).items()))
    leaves = documents.select(tree.alias("tree"), leaf_digest([F.col(f) for f in FIELDS]).alias("digest"), item.alias("item"))
    nodes = _placed(leaves, ["item.doc_id", "digest"])
    levels: list[DataFrame] = []
    tree_steps = 0
    while True:
        path = f"{folder}/level{len(levels)}"
        _nest(nodes).write.parquet(path)
        levels.append(spark.read.parquet(path))
        nodes = levels[-1].select("tree", F.col("block").alias("place"), "digest", F.struct("tree", "block").alias("item"))
        if levels[-1].where("block > 0").isEmpty():
            if tree_steps:
                break
            # Each source has one node left; they are the leaves of the last tree.
            tree_steps = LEVELS * len(levels)
            nodes = _placed(nodes.withColumn("tree", F.lit("")).drop("place"), ["item.tree"])
    top = levels[-1].first()
    rows = _unfold(levels.pop().withColumn("steps", F.array().cast(STEPS)))
    while levels:
        rows = _unfold(_with_steps(levels.pop(), rows.select("item.tree", "item.block", "steps")))
    return rows.select(
        "item.doc_id",
        F.col("digest").alias("leaf"),
        fold(F.slice("steps", 1, tree_steps), F.col("digest")).alias("subroot"),
        F.lit(top and top["digest"]).cast("string").alias("root"),
        "steps",
        *(f"item.{name}" for name in carried or {}),
    )


def detect_changes(documents: DataFrame, changed_text: Column) -> DataFrame:
    """Check every row, its text replaced by ``changed_text``, against the manifest of the rows as they are.

    Returns (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified),
    one row per input row. ``proof_sha256`` is the digest of all sibling
    digests on the way up, and ``folded_root`` the root that the row at hand leads to.
    """
    claimed = leaf_digest([changed_text if f == "text" else F.col(f) for f in FIELDS])
    found = proofs(documents, {"claimed": claimed})
    siblings = F.array_join(F.transform("steps", lambda step: F.concat(step["left"], step["right"])), "")
    checked = found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        digest(siblings).alias("proof_sha256"),
        fold(F.col("steps"), F.col("claimed")).alias("folded_root"),
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def detect_lowered_texts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check all documents after a fifth of them, picked by id, have lost their capital letters A-Z."""
    touched = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    changed = F.when(touched, lowered).otherwise(F.col("text"))
    return detect_changes(spark.read.parquet(f"{sf_dir}/documents.parquet"), changed)
