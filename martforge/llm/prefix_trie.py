"""A trie of the turns that conversations begin with, and what sharing them would save.

Every distinct sequence of first turns is a node.  The tree is measured by the Euler-tour
technique: a walk around it enters and leaves every node once, so each node has an enter
and an exit arc, and each arc knows the next one.  List ranking by pointer jumping finds
the place of every arc in the walk; a running sum over the places then gives the sum over
any subtree as the difference between a node's two arcs.

Nothing follows the depth of the tree or the size of a node: turns are numbered and hashed
by sums over ranges of rows, and lists of conversation ids are joined in pieces.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.common import discard, materialise, stored
from martforge.operators.ranking import global_row_number

#: Rows summed up in one task, and conversation ids joined into one piece of text.
BLOCK = 1 << 17
IDS = 1000
#: Sums of 64-bit hashes, exact at any number of rows.
_SUM = "decimal(38,0)"


def running_sums(rows: DataFrame, place: str, values: list[str]) -> DataFrame:
    """``rows`` with each of ``values`` replaced by its sum over all rows up to this one.

    ``place`` numbers the rows without gaps, so blocks of places are equal in size; only
    one row per block is summed over all blocks.
    """
    blocks = rows.withColumn("block", F.floor(F.col(place) / BLOCK))
    ahead = (blocks.groupBy("block").agg(*[F.sum(v).alias(f"{v}_ahead") for v in values])
             .select("block", *[(F.sum(f"{v}_ahead").over(Window.orderBy("block")) - F.col(f"{v}_ahead"))
                                .alias(f"{v}_ahead") for v in values]))
    own = Window.partitionBy("block").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    return (blocks.select(*[F.sum(c).over(own).alias(c) if c in values else c for c in blocks.columns])
            .join(F.broadcast(ahead), "block")
            .select(*[(F.col(c) + F.col(f"{c}_ahead")).alias(c) if c in values else c for c in rows.columns]))


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn's depth in its conversation, and hashes of all turns up to it and before it."""
    text = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).where(F.col("conv_id").isNotNull())
    rows = global_row_number(text, ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"], "place")
    firsts = rows.groupBy("conv_id").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    depth = (F.col("place") - F.col("first") + 1).alias("depth")
    # A turn's hash depends on its depth, so equal sums mean equal turns in equal order.
    hashed = rows.join(firsts, "conv_id").select(
        "conv_id", "place", "first", "last", depth, F.octet_length("text").cast("long").alias("bytes"),
        F.xxhash64("role", "text", depth).cast(_SUM).alias("own_a"),
        F.xxhash64(depth, F.lit(7), "text", "role").cast(_SUM).alias("own_b"))
    summed = materialise(running_sums(hashed.withColumns({"a": F.col("own_a"), "b": F.col("own_b")}),
                                      "place", ["a", "b"]))
    before = summed.where("place = first").select("conv_id", (F.col("a") - F.col("own_a")).alias("base_a"),
                                                  (F.col("b") - F.col("own_b")).alias("base_b"))
    return summed.join(before, "conv_id").select(
        "conv_id", "depth", "bytes", (F.col("place") == F.col("last")).alias("ends"),
        (F.col("a") - F.col("base_a")).alias("a"), (F.col("b") - F.col("base_b")).alias("b"),
        (F.col("a") - F.col("base_a") - F.col("own_a")).alias("up_a"),
        (F.col("b") - F.col("base_b") - F.col("own_b")).alias("up_b"))


def _ranked(arcs: DataFrame) -> DataFrame:
    """``arc`` and its ``place`` in the list that ``next`` makes of all ``arcs``, from 0.

    Pointer jumping: every arc knows an arc further on and how far that is, and takes over
    what that one knows, so distances double until all arcs know the end.
    """
    spark = arcs.sparkSession
    current, path = stored(arcs.select("arc", "next", F.when(F.col("next").isNull(), 0).otherwise(1)
                                       .cast("long").alias("steps")), "tour")
    while not current.where("next IS NOT NULL").isEmpty():
        further = current.select(F.col("arc").alias("next"), F.col("next").alias("after"),
                                 F.col("steps").alias("more"))
        jumped = (current.where("next IS NOT NULL").join(further, "next")
                  .select("arc", F.col("after").alias("next"), (F.col("steps") + F.col("more")).alias("steps")))
        current, new_path = stored(current.where("next IS NULL").unionAll(jumped), "tour")
        discard(spark, path)
        path = new_path
    return current.select("arc", (current.agg(F.max("steps")).first()[0] - F.col("steps")).alias("place"))


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of the conversations that end at a node, joined by commas."""
    def digest(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        for node, pieces in itertools.groupby(rows, key=lambda row: row[0]):
            state, comma = hashlib.sha256(), b""
            for _, _, ids in pieces:
                state.update(comma + ids.encode())
                comma = b","
            yield pd.DataFrame({"node": [node], "ends_sha256": [state.hexdigest()]})

    pieces = ends.groupBy("node", F.floor(F.col("conv_id") / IDS).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return (pieces.repartition("node").sortWithinPartitions("node", "piece")
            .mapInPandas(digest, "node long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are taken by ``turn``
    (NULL first), then role and text, and NULL roles and texts are empty.  Rows without a
    ``conv_id`` are left out, rows that repeat are turns of their own, other columns are
    ignored.  ``conversations`` may name further ``conv_id`` that have no turns: they end at
    the root.  Without any conversation there is no row.

    Columns: ``conv_id``, the smallest conversation that begins so; ``depth``, the number of
    turns; ``parent_conv_id``; ``n_convs`` that begin so; ``n_children``; ``n_leaves`` of the
    subtree; ``saved_tokens``, the bytes of repeated last turns summed over the subtree; and
    ``ends_sha256``, a digest of the conversations that end here.
    """
    prefixes = materialise(_prefixes(turns))
    ids = prefixes.select("conv_id")
    if conversations is not None:
        ids = ids.unionAll(conversations.select("conv_id").where(F.col("conv_id").isNotNull()))
    ids = materialise(ids.distinct())
    zero = F.lit(0).cast(_SUM)
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), zero.alias("a"), zero.alias("b"), F.lit(None).cast(_SUM).alias("up_a"),
        F.lit(None).cast(_SUM).alias("up_b"), "conv_id", "n_convs", F.lit(0).cast("long").alias("saved"))
    below = prefixes.groupBy("depth", "a", "b").agg(
        F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"), F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"), ((F.count(F.lit(1)) - 1) * F.max("bytes")).alias("saved"))
    # Siblings get consecutive numbers, so the next sibling is the next number.
    nodes = global_row_number(root.unionByName(below), ["depth", "up_a", "up_b", "a", "b"], "node")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                         F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = materialise(nodes.join(above, ["depth", "up_a", "up_b"], "left"))

    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.min("node").alias("first_child"), F.count(F.lit(1)).alias("n_children"))
    sibling = nodes.select((F.col("node") - 1).alias("node"), F.col("parent").alias("sibling_parent"))
    nodes = materialise(nodes.join(children, "node", "left").join(sibling, "node", "left"))

    def enter(node: Column) -> Column:
        return node * 2

    def leave(node: Column) -> Column:
        return node * 2 + 1

    node, parent = F.col("node"), F.col("parent")
    leaf = F.col("first_child").isNull()
    arcs = nodes.select(F.inline(F.array(
        F.struct(enter(node).alias("arc"), F.coalesce(enter(F.col("first_child")), leave(node)).alias("next"),
                 F.when(leaf, 1).otherwise(0).cast("long").alias("leaves"), F.col("saved")),
        F.struct(leave(node).alias("arc"),
                 F.when(F.col("sibling_parent") == parent, enter(node + 1)).otherwise(leave(parent)).alias("next"),
                 F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved")))))
    placed = running_sums(arcs.drop("next").join(_ranked(arcs), "arc"), "place", ["leaves", "saved"])
    # All that a subtree holds lies between its node's arcs; the node itself counts too.
    sides = placed.groupBy(F.floor(F.col("arc") / 2).alias("node")).agg(*[
        F.sum(F.when(F.col("arc") % 2 == 1, F.col(c)).otherwise(-F.col(c))).alias(f"{c}_below")
        for c in ("leaves", "saved")])

    at = prefixes.where("ends").join(nodes.select("node", "depth", "a", "b"), ["depth", "a", "b"]).select("node", "conv_id")
    turnless = ids.join(prefixes.select("conv_id"), "conv_id", "left_anti").select(F.lit(1).cast("long").alias("node"), "conv_id")
    return (nodes.join(sides, "node").join(_end_digests(at.unionAll(turnless)), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        (F.col("leaves_below") + F.when(leaf, 1).otherwise(0)).cast("long").alias("n_leaves"),
        (F.col("saved_below") + F.col("saved")).cast("long").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
