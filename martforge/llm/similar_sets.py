"""Similarity join of documents by the Jaccard similarity of their word shingles.

Chosen-path join: in each of ``RUNS`` independent runs a set is split on a few of its
own tokens, chosen by a hash with probability 1 / (threshold * size), and each part is
split again on a second token.  Sets that chose the same path share a bucket, which
sets of the wanted similarity do in about half of the runs.  Whole token sets decide
whether two members of a bucket are linked.

First every set is compared with the smallest member that most of its buckets have.
That connects most of a group of near copies, however large, with one comparison per
member.  Buckets whose members are still apart are split on further shared tokens until
they are small, which parts documents that only share a passage.  Then all members of a
bucket that are not connected yet are compared with each other, and at last all members of
a class, to count the links of every text.  Both compare a block of members with a block at
a time, so a group that no splitting makes small is many small steps.
"""

from __future__ import annotations

import functools
import itertools
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.common import ambiguous_ids, materialise, read_documents, stored_by, texts_of
from martforge.llm.components import components
from martforge.llm.text_arrays import mixed, portions, shingles

THRESHOLD = 0.8
#: A pair at the threshold misses all buckets with probability 0.54 ** RUNS, about 1 in 20,000,
#: and 0.66 ** RUNS, about 1 in 800, if all of them are split SPLITS times more.
RUNS = 16
SPLITS = 3
#: A bucket that is split again takes one of so many choices of tokens.
CHOICES = 8
#: Members of a bucket or class that meet another such block of it in one step.
BLOCK = 256
#: Members of a large bucket that meet all its blocks, so that near copies in different blocks get connected.
GUIDES = 16
_SEEDS = mixed(np.arange(1, RUNS + 1, dtype=np.uint64))


def chosen_paths(tokens: np.ndarray, threshold: float = THRESHOLD) -> np.ndarray:
    """Bucket keys of a set: hashes of the token pairs it is split on in every run."""
    if not len(tokens):
        return np.zeros(0, np.int64)
    limit = np.uint64(min(2 ** 64 - 1, int(2 ** 64 / (threshold * len(tokens)))))
    run, first = np.nonzero(mixed(tokens[None, :] ^ _SEEDS[:, None]) <= limit)
    paths = mixed(_SEEDS[run] * np.uint64(3) + tokens[first])
    keys = [np.zeros(0, np.uint64)]
    for at in range(0, len(paths), 16):
        some = paths[at:at + 16]
        path, second = np.nonzero(mixed(tokens[None, :] ^ some[:, None]) <= limit)
        keys.append(mixed(some[path] + tokens[second]))
    return np.unique(np.concatenate(keys)).astype(np.int64)


def spare_tokens(tokens: np.ndarray, threshold: float = THRESHOLD) -> np.ndarray:
    """What a set is split on in buckets that stay large: 32-bit hashes, the low bits tell the choice."""
    if not len(tokens):
        return np.zeros(0, np.int32)
    limit = np.uint64(min(2 ** 64 - 1, int(2 ** 64 / (threshold * len(tokens)))))
    seeds = mixed(np.arange(1, CHOICES + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))
    choice, token = np.nonzero(mixed(tokens[None, :] ^ seeds[:, None]) <= limit)
    return ((tokens[token] >> np.uint64(32)) // np.uint64(CHOICES) * np.uint64(CHOICES)
            + choice.astype(np.uint64)).astype(np.uint32).view(np.int32)


def _shingled(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Ids and shingle sets of some documents at a time, so that few sets are in memory."""
    for batch in batches:
        ids, start = batch["doc_id"].to_numpy(), 0
        for some in portions(batch["text"].tolist()):
            yield ids[start:start + len(some)], shingles(some)
            start += len(some)


def packed(ordered: np.ndarray) -> bytes:
    """Ascending 32-bit numbers as compressed steps; all high bytes come first, as most are 0."""
    steps = np.diff(ordered, prepend=np.zeros(1, "<u4")).astype(">u4")
    return zlib.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that ``packed`` stored."""
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(">u4").ravel(), dtype=np.uint32)


def _sum(hashes: np.ndarray) -> int:
    """Sum of 64-bit hashes as a signed number."""
    return int(hashes.sum(dtype=np.uint64).astype(np.int64))


def _bucketed(texts: DataFrame) -> DataFrame:
    """Every document's token set, two sums that tell sets apart, and its bucket keys."""
    def split(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, sets in _shingled(batches):
            yield pd.DataFrame({
                "doc_id": ids,
                "same": [_sum(s) for s in sets],
                "same_too": [_sum(mixed(s * np.uint64(0x9E3779B97F4A7C15))) for s in sets],
                "keys": [chosen_paths(s) for s in sets],
                "spare": [spare_tokens(s) for s in sets],
                "tokens": [packed(np.unique((s >> np.uint64(32)).astype("<u4"))) for s in sets]})

    return texts.mapInPandas(split, "doc_id long, same long, same_too long, keys array<long>, spare array<int>, tokens binary")


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose whole token sets are at least ``threshold`` alike."""
    @F.pandas_udf("double")
    def jaccard(one: pd.Series, other: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(one, other):
            a, b = unpacked(a), unpacked(b)
            common = len(np.intersect1d(a, b, assume_unique=True))
            out.append(common / max(1, len(a) + len(b) - common))
        return pd.Series(out, dtype=float)

    one = sets.select(F.col("doc_id").alias("a"), F.col("tokens").alias("tokens_a"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("tokens").alias("tokens_b"))
    return (pairs.join(one, "a").join(other, "b")
            .where(jaccard("tokens_a", "tokens_b") >= threshold).select("a", "b"))


def common_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """How many tokens each two of ``sets`` share."""
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = times > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(sets), len(sets)))
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[row[a:b], column[a:b] - start] = 1
        out += holds @ holds.T
    return out


def _in_own_block(groups: DataFrame) -> DataFrame:
    """Each member of ``groups`` in one block of its group, and about ``GUIDES`` of a group in all its blocks."""
    blocks = groups.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    guide = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("blocks") * max(1, BLOCK // GUIDES)) == 0
    own = F.array(F.pmod(F.xxhash64("doc_id"), "blocks"))
    return (groups.join(blocks, "group")
            .withColumn("block", F.explode(F.when(guide, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
                                           .otherwise(own)))
            .withColumn("other", F.col("block")))


def _in_every_block(groups: DataFrame) -> DataFrame:
    """Members of ``groups`` dealt so that each two blocks of a group meet once, but no two of ``settled`` members."""
    blocks = groups.groupBy("group").agg(F.ceil(F.count_if(~F.col("settled")) / BLOCK).alias("open"),
                                         F.ceil(F.count_if("settled") / BLOCK).alias("closed"))
    place, nothing = F.xxhash64("doc_id"), F.lit(0).cast("long")
    return (groups.join(blocks, "group")
            .withColumn("block", F.when(F.col("settled"), F.col("open") + F.pmod(place, F.greatest("closed", F.lit(1))))
                        .otherwise(F.pmod(place, F.greatest("open", F.lit(1)))))
            .withColumn("other", F.explode(F.sequence(
                nothing, F.col("open") + F.when(F.col("settled"), nothing).otherwise(F.col("closed")) - 1))))


def _meetings(dealt: DataFrame, sets: DataFrame) -> DataFrame:
    """Members (``group``, ``doc_id``, ``value``) of ``block`` with their token sets, next to those of the ``other``."""
    meeting = ["group", "low", "high"]
    return (dealt.join(sets, "doc_id")
            .select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "block", "doc_id", "value", "tokens")
            .repartition(*meeting).sortWithinPartitions(*meeting))


def _compared(batches: Iterable[pd.DataFrame],
              threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids and values of the members of every meeting, and which two of them are linked."""
    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    for (_, low, high), members in itertools.groupby(rows, key=lambda row: row[:3]):
        block, ids, values, tokens = zip(*(row[3:] for row in members))
        sets, block = [unpacked(t) for t in tokens], np.array(block)
        sizes = np.array([len(s) for s in sets])
        common = common_tokens(sets)
        linked = common / (sizes[:, None] + sizes - common) >= threshold
        np.fill_diagonal(linked, False)
        if low < high:
            linked &= block[:, None] != block
        yield np.array(ids), np.array(values), linked


def _apart(members: DataFrame) -> DataFrame:
    """``members`` of buckets (``group``) with at least two components (``value``), and whether one is ``large``."""
    apart = (members.groupBy("group").agg(F.min("value").alias("low"), F.max("value").alias("high"),
                                          (F.count(F.lit(1)) > BLOCK).alias("large"))
             .where("low < high").select("group", "large"))
    return materialise(members.join(apart, "group"))


def _placed(keyed: DataFrame, known: DataFrame) -> DataFrame:
    """Members of buckets with at least two ``known`` components, and whether the bucket is ``large``."""
    return _apart(keyed.join(known.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                  .select(F.col("key").alias("group"), "doc_id", F.coalesce("component", "doc_id").alias("value")))


def _split_again(members: DataFrame, spare: DataFrame) -> DataFrame:
    """``members`` of large buckets in new ones, split on up to ``SPLITS`` more shared tokens until they are small.

    Every document is joined with its stored tokens once, however many buckets and splits it is in.
    """
    chosen = F.filter("spare", lambda token: F.pmod(token, F.lit(CHOICES)) == F.pmod("group", F.lit(CHOICES)))
    large = materialise(members.groupBy("doc_id").agg(F.collect_set(F.struct("group", "value")).alias("buckets"))
                        .join(spare, "doc_id")).select("doc_id", "spare", F.inline("buckets"))
    parts = []
    for _ in range(SPLITS):
        placed = _apart(large.select("doc_id", "value", "spare", "group", F.explode(chosen).alias("token"))
                        .select(F.xxhash64("group", "token").alias("group"), "doc_id", "value", "spare"))
        parts.append(placed.where("NOT large"))
        large = placed.where("large").drop("large")
        if large.isEmpty():
            break
    parts.append(placed.where("large"))
    return functools.reduce(DataFrame.unionAll, parts).select("group", "doc_id", "value", "large").distinct()


def _without_repeats(buckets: DataFrame) -> DataFrame:
    """``buckets`` (``group``, ``doc_id``) with one of those that have the same members."""
    one = (buckets.groupBy("group").agg(F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("members"),
                                        F.count(F.lit(1)).alias("size"))
           .groupBy("members", "size").agg(F.min("group").alias("group")))
    return buckets.join(one.select("group"), "group")


def _joined(keyed: DataFrame, known: DataFrame, sets: DataFrame, threshold: float,
            spare: DataFrame | None = None) -> DataFrame:
    """Links (a, b) inside buckets between ``known`` components: one for each two of them that meet.

    With ``spare`` tokens (``doc_id`` and an array ``spare``) large buckets are split first.
    In buckets that stay large, each member first meets one block and a few guides, which
    connects most near copies.  Then only members outside the largest component meet all others.
    """
    def join(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, component, linked in _compared(batches, threshold):
            a, b = np.nonzero(linked & (component[:, None] > component))
            if len(a):
                _, one = np.unique(np.column_stack([component[a], component[b]]), axis=0, return_index=True)
                yield pd.DataFrame({"a": ids[a[one]], "b": ids[b[one]]})

    buckets = _placed(keyed, known)
    if spare is not None and not buckets.where("large").isEmpty():
        buckets = buckets.where("NOT large").unionByName(_split_again(buckets.where("large"), spare))
    buckets = materialise(_without_repeats(buckets))
    links = materialise(_meetings(_in_own_block(buckets), sets).mapInPandas(join, "a long, b long").distinct())
    large = buckets.where("large").select("doc_id", F.col("group").alias("key"))
    if large.isEmpty():
        return links
    left = _placed(large, components(links.unionAll(known.select("node", "component"))))
    most = left.groupBy("group").agg(F.mode("value").alias("most"))
    left = left.join(most, "group").withColumn("settled", F.col("value") == F.col("most"))
    return links.unionAll(_meetings(_in_every_block(left), sets).mapInPandas(join, "a long, b long"))


def _counted(classes: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``first`` and ``links``: the documents with other texts of its class that each text is like.

    ``classes`` has ``first``, ``component`` and ``copies`` of every text.
    """
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, copies, linked in _compared(batches, threshold):
            yield pd.DataFrame({"first": ids, "links": linked @ copies})

    groups = classes.select(F.col("component").alias("group"), F.col("first").alias("doc_id"),
                            F.col("copies").alias("value"), F.lit(False).alias("settled"))
    return (_meetings(_in_every_block(groups), sets).mapInPandas(count, "first long, links long")
            .groupBy("first").agg(F.sum("links").alias("links")))


def _classes(split: DataFrame, threshold: float) -> DataFrame:
    """The result of :func:`similar_documents` from stored token sets, which it does not refer to."""
    same = ["same", "same_too"]
    firsts = split.groupBy(*same).agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    members = materialise(split.select("doc_id", *same).join(firsts, same).drop(*same))
    heads = members.where("doc_id = first").select("doc_id").distinct()
    # Dealt by key once, for the ends of every bucket and for the join with them.
    keyed = (split.join(heads, "doc_id", "left_semi").select("doc_id", F.explode("keys").alias("key"))
             .repartition("key"))
    ends = (keyed.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
            .where("low < high"))
    keyed = materialise(keyed.join(ends, "key").select("doc_id", "key", "low"))
    nearest = keyed.where("doc_id > low").groupBy(F.col("doc_id").alias("a")).agg(
        F.mode("low", True).alias("b"))

    # Of different texts under one doc_id, always the same one is compared.
    sets = split.groupBy("doc_id").agg(F.max_by("tokens", "same").alias("tokens"))
    links = materialise(_verified(nearest, sets, threshold))
    joined = _joined(keyed.select("doc_id", "key"), components(links), sets, threshold,
                     split.select("doc_id", "spare"))
    links = materialise(links.unionAll(joined).distinct())
    classes = materialise(components(links).select(F.col("node").alias("first"), "component"))
    copies = members.where("doc_id = first").groupBy("first").agg(F.max("copies").alias("copies"))
    degrees = materialise(_counted(classes.join(copies, "first"), sets, threshold))
    placed = (members.join(classes, "first", "left").join(degrees, "first", "left")
              .select("doc_id", F.coalesce("component", "first").alias("class_id"),
                      (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    sizes = placed.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    return placed.join(sizes, "class_id").select("doc_id", "class_id", "class_size", "n_links")


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The class of similar documents that each document belongs to.

    Columns: ``doc_id``, ``class_id`` (smallest ``doc_id`` of the class),
    ``class_size`` and ``n_links``: the number of other documents that it is linked
    to.  Documents are linked if the Jaccard similarity of their sets of five-word shingles is at least ``threshold``;
    classes join what links connect.  Texts without words (empty or NULL) form one
    class.  Rows without a ``doc_id`` are left out.
    """
    texts = texts_of(docs).where(F.col("doc_id").isNotNull())
    # Token sets are by far the largest columns: they move to their doc_id once, for all joins that follow.
    with stored_by(_bucketed(texts), "doc_id", "token_sets") as split:
        return _classes(split, threshold)


def keep_one_of_each_class(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with only the first document of every class of similar documents.

    Rows without a ``doc_id`` stay, and so do different texts under one ``doc_id``.
    """
    dropped = similar_documents(docs, threshold).where("doc_id <> class_id").select("doc_id").join(
        ambiguous_ids(docs), "doc_id", "left_anti")
    return docs.join(dropped, "doc_id", "left_anti")


def run_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of similar documents over all documents."""
    return similar_documents(read_documents(spark, folder))
