"""The cheapest repair of conversations with missing, repeated, empty or misattributed turns.

A sound conversation has an optional system turn, then users and assistants in turn, an
assistant last; or nothing at all.  Its turns can be kept, given another speaker, deleted
or inserted.  Which edits to make is a shortest path through (turn, last speaker).  The
length of a path is one whole number: its high digits are the cost, its low digits spell
the edits, one digit of fixed width per edit with zeros after the last.  So the smallest
number is the cheapest repair, and among equally cheap ones the first in the alphabet.

Turns are read from last to first, since an edit in front of a path shifts the edits behind
it by one digit without changing their order.  Turns stream through the tasks, without their
texts while the edits are chosen; a task holds one path per speaker, so the time for a
conversation grows with the square of its number of turns.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.common import materialise
from martforge.operators.ranking import global_row_number

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
#: Digits of the edits in alphabetic order; 0 pads the end.
DIGITS = {edit: digit for digit, edit in enumerate(sorted(COSTS), 1)}
_BITS = 3
#: What may follow nothing, a system turn, a user turn and an assistant turn; sound ends.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
SOUND_ENDS = ("", "a")
SPEAKERS = {"u": "user", "a": "assistant"}
#: Neighbours that a sound conversation can have.
SOUND_PAIRS = ("su", "ua", "au")
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

EDITS = "conv_id long, illegal long, cost long, audit string"


class _Paths:
    """The best repair of the turns read so far for each speaker before them."""

    def __init__(self, turns: int):
        # Every turn can need one inserted turn before it, and two can follow the last.
        self.low = _BITS * (2 * turns + 3)
        self.mask = (1 << self.low) - 1
        self.best: dict[str, int] = dict.fromkeys(SOUND_ENDS, 0)
        self._insert()

    def _before(self, path: int, edit: str, extra: int = 0) -> int:
        cost = (path >> self.low) + COSTS[edit] + extra
        return cost << self.low | DIGITS[edit] << self.low - _BITS | (path & self.mask) >> _BITS

    def _insert(self) -> None:
        """Let each path begin with up to two inserted turns; more never help."""
        for _ in range(2):
            for last, nexts in FOLLOWERS.items():
                options = [self._before(self.best[n], INSERT) for n in nexts if n in SPEAKERS and n in self.best]
                if last in self.best:
                    options.append(self.best[last])
                if options:
                    self.best[last] = min(options)

    def add(self, initial: str, fault: str | None) -> None:
        """Put a turn in front of all paths."""
        extra, found = TRUNCATED_COST * (fault == TRUNCATED), {}
        for last, nexts in FOLLOWERS.items():
            options = [self._before(self.best[last], DELETE)]
            if fault not in (BLANK, DUPLICATE):
                options += [self._before(self.best[n], KEEP, extra) for n in nexts if n == initial]
                options += [self._before(self.best[n], REROLE, extra) for n in nexts if n in SPEAKERS]
            found[last] = min(options)
        self.best = found
        self._insert()

    def result(self) -> tuple[int, str]:
        """Cost and edits of the best repair."""
        path, edits = self.best[""], {digit: edit for edit, digit in DIGITS.items()}
        letters = format(path & self.mask, f"0{self.low}b")
        digits = (int(letters[at:at + _BITS], 2) for at in range(0, self.low, _BITS))
        return path >> self.low, "".join(edits[d] for d in itertools.takewhile(bool, digits))


def cheapest_edits(turns: Iterable[tuple[str, str | None]], number: int) -> tuple[int, int, str]:
    """Unsound neighbours, cost and edits for (initial of the role, fault) of ``number`` turns, last first."""
    paths, after, illegal = _Paths(number), None, 0
    for initial, fault in turns:
        illegal += after is not None and initial + after not in SOUND_PAIRS
        after = initial
        paths.add(initial, fault)
    return illegal, *paths.result()


def repaired_turns(turns: Iterable[tuple[str, str]], edits: str) -> Iterator[tuple[str, str]]:
    """The (role, text) that ``edits`` make of ``turns``."""
    turns, last = iter(turns), ""
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = SPEAKERS["a" if last == "u" else "u"]
        last = role[:1]
        yield role, text


def _faults(turns: DataFrame) -> DataFrame:
    """Turns in order with their first fault, if any."""
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                          F.coalesce("text", F.lit("")).alias("text")).where(F.col("conv_id").isNotNull())
    rows = global_row_number(filled, ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"], "place")
    said = ["conv_id", "role", "digest"]
    rows = rows.withColumn("digest", F.md5("text"))
    first = rows.groupBy(*said).agg(F.min("place").alias("first"))
    closing = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return rows.join(first, said).select(
        "conv_id", "turn", "role", "text", "place",
        F.when(closing == "", BLANK).when(F.col("place") > F.col("first"), DUPLICATE)
         .when(~closing.isin(".", "!", "?"), TRUNCATED).alias("fault"))


def _chosen(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Cost and edits of every conversation."""
    def choose(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stream = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        for (conv_id, number), turns in itertools.groupby(stream, key=lambda row: row[:2]):
            yield pd.DataFrame([(conv_id, *cheapest_edits((row[3:] for row in turns), number))],
                               columns=["conv_id", "illegal", "cost", "audit"])

    return (rows.join(totals.select("conv_id", "turns"), "conv_id")
            .select("conv_id", "turns", "place", F.substring("role", 1, 1).alias("initial"), "fault")
            .repartition("conv_id").sortWithinPartitions("conv_id", F.col("place").desc())
            .mapInPandas(choose, EDITS))


def _digests(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """SHA-256 of every repaired conversation; a conversation's edits come before its turns."""
    def digest(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stream = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        for conv_id, turns in itertools.groupby(stream, key=lambda row: row[0]):
            state, ahead = hashlib.sha256(), b""
            for role, text in repaired_turns((row[2:] for row in turns), next(turns)[3]):
                state.update(ahead + f"{role}:{text}".encode())
                ahead = b"\n"
            yield pd.DataFrame({"conv_id": [conv_id], "repaired_sha256": [state.hexdigest()]})

    first = edits.select("conv_id", F.lit(0).cast("long").alias("place"), F.lit("").alias("role"),
                         F.col("audit").alias("text"))
    return (rows.select("conv_id", "place", "role", "text").unionAll(first)
            .repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInPandas(digest, "conv_id long, repaired_sha256 string"))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of every conversation and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are taken by ``turn``
    (NULL first), then role and text, and NULL roles and texts are empty.  Rows without a
    ``conv_id`` are left out and other columns ignored.  ``conversations`` may name further
    ``conv_id`` that have no turns; they need no repair.

    Each turn has at most one fault: ``blank``, ``duplicate`` (role and text came before) or
    ``truncated`` (no closing ``.``, ``!`` or ``?``).  ``gaps`` counts missing turn numbers and
    ``illegal`` neighbours that no sound conversation has.  ``audit`` has a letter for each
    edit (keep, rerole, delete, insert), ``repaired_sha256`` is the digest of the repaired
    turns as ``role:text`` lines.
    """
    rows = materialise(_faults(turns))
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    totals = rows.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("turns"), F.coalesce(span, F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)])
    edits = materialise(_chosen(rows, totals))
    found = totals.join(edits, "conv_id").join(_digests(rows, edits), "conv_id")
    if conversations is not None:
        ids = conversations.select("conv_id").where(F.col("conv_id").isNotNull()).distinct()
        found = ids.join(found, "conv_id", "left")
    counts = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]
    return found.select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
