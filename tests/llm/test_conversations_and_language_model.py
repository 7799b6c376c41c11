"""Tries, repairs and language-model scores against plain Python, on made-up rows with odd ones."""

from __future__ import annotations

import hashlib
import itertools
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from martforge.llm import conversation_repair, language_model, prefix_trie
from tests.llm.conftest import odd_texts, words

TURNS = "conv_id long, turn long, role string, text string, node string, place string"
# Made-up chat turns: shared beginnings, a repeated row, NULLs, a number twice, an odd speaker.
TALKS = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
         (2, 0, "system", "Be kind."), (2, 1, "user", "Hi."), (2, 3, "assistant", "Hello"),
         (3, 0, "system", "Be kind."), (4, 5, "user", "Hi."), (4, 5, "user", "Hi."), (4, None, None, None),
         (5, 1, "assistant", "So?"), (5, 1, "user", "\n"), (6, 2, "tool", "é".encode().decode()), (6, 9, "user", "x."),
         (None, 1, "user", "lost."), *((7, k, "user" if k % 2 else "assistant", f"{k}.") for k in range(40))]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def talks(spark):
    return spark.createDataFrame([(*row, "clashing", "clashing") for row in TALKS], TURNS).repartition(3)


def grouped() -> dict[int, list[tuple]]:
    found = defaultdict(list)
    for conv_id, turn, role, text in TALKS:
        if conv_id is not None:
            found[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv_id: [row[2:] for row in sorted(rows)] for conv_id, rows in found.items()}


def test_trie_equals_a_tree_of_all_beginnings(spark, talks):
    built = grouped() | {9: []}
    members = defaultdict(list)
    for conv_id, turns in built.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    want = []
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(ids) if len(built[c]) == len(node))
        want.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children),
                     len(leaves), saved, sha(ends)))
    extra = spark.createDataFrame([(9,), (1,), (None,)], "conv_id long")
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in prefix_trie.prefix_trie(talks, extra).collect())
    assert prefix_trie.prefix_trie(talks.where("false")).count() == 0


def test_sums_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCK", 7)
    rows = spark.range(50).selectExpr("id + 1 AS place", "id AS v").repartition(4)
    assert [r.v for r in prefix_trie.running_sums(rows, "place", ["v"]).orderBy("place").collect()] == list(
        itertools.accumulate(range(50)))


def all_repairs(turns: list[tuple[str, str | None]], inserts: int):
    """(cost, edits) of every way to make the turns sound with at most ``inserts`` inserted ones."""
    def go(at: int, roles: str, edits: str, cost: int, left: int):
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            yield cost, edits
        if left:
            for role in "ua":
                yield from go(at, roles + role, edits + "I", cost + 2, left - 1)
        if at < len(turns):
            initial, fault = turns[at]
            yield from go(at + 1, roles, edits + "D", cost + 3, left)
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                yield from go(at + 1, roles + initial, edits + "K", cost + more, left)
                for role in "ua":
                    yield from go(at + 1, roles + role, edits + "R", cost + 2 + more, left)

    return go(0, "", "", 0, inserts)


@pytest.mark.parametrize("initials", ["".join(p) for n in range(4) for p in itertools.product("suat", repeat=n)])
def test_cheapest_edits_are_the_least_of_all(initials):
    for faults in itertools.product([None, "truncated", "duplicate"], repeat=len(initials)):
        turns = list(zip(initials, faults))
        _, cost, edits = conversation_repair.cheapest_edits(reversed(turns), len(turns))
        assert (cost, edits) == min(all_repairs(turns, 3))


def test_repairs_of_odd_conversations(spark, talks):
    extra = spark.createDataFrame([(c,) for c in (*range(1, 8), 9)], "conv_id long")
    found = {r.conv_id: r for r in conversation_repair.repair_conversations(talks, extra).collect()}
    assert set(found) == {*range(1, 8), 9}
    assert (found[1].cost, found[1].audit) == (0, "KKK")
    assert found[1].repaired_sha256 == sha("system:Be kind.\nuser:Hi.\nassistant:Hello!")
    assert (found[2].gaps, found[2].truncated, found[2].cost) == (1, 1, 1)
    assert (found[3].cost, found[3].audit, found[3].repaired_sha256) == (3, "D", sha(""))
    assert (found[4].blank, found[4].duplicate, found[4].gaps, found[4].audit) == (1, 1, 0, "DKDI")
    assert (found[7].cost, found[7].illegal, found[7].audit) == (4, 0, "I" + "K" * 40 + "I")
    assert tuple(found[9])[1:] == (0, 0, 0, 0, 0, 0, "", sha(""))
    assert conversation_repair.repair_conversations(talks.where("false")).count() == 0


def test_language_model_counts_and_scores(spark, monkeypatch):
    """Counts equal plain ones; held-out texts in the style of the others become likelier than single words make them."""
    monkeypatch.setattr(language_model, "PORTION_CHARS", 3000)
    phrases = [words(k, 4) for k in range(30)]
    texts = [*odd_texts(), *(" ".join(phrases[(k * j) % 30] for j in range(1, 40)) for k in range(60))]
    docs = spark.createDataFrame([(k, t, "clashing") for k, t in enumerate(texts)], "doc_id long, text string, trained string")
    found = {r.doc_id: r for r in language_model.score_documents(docs, F.col("doc_id") % 3 != 1).collect()}
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for t in texts]
    counts = Counter(w for k, some in enumerate(tokens) if k % 3 != 1 for w in some)
    total = sum(counts.values())
    for k, some in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in some)
        assert (found[k].n_tokens, found[k].n_known, found[k].train_tokens) == (
            len(some), sum(counts[w] > 0 for w in some), total)
        assert found[k].base_score == pytest.approx(base) and found[k].score <= 0
    styled = [found[k] for k in range(len(odd_texts()), len(texts)) if found[k].held_out]
    assert all(r.score > r.base_score / 2 for r in styled)
    assert language_model.score_documents(docs.where("false"), F.lit(True)).count() == 0
    assert {r.score for r in language_model.score_documents(docs, F.lit(False)).collect()} == {0.0}


def test_mixture_weights_add_up_and_follow_the_evidence():
    """Pairs that were seen again get weight where contexts are frequent; unseen contexts have no pairs."""
    cells = pd.DataFrame([(0, -1, 8, 50), (0, -1, -1, 5), (9, 4, 30, 90), (9, -1, 20, 10)],
                         columns=["context", "pair", "word", "times"])
    weights = language_model.mixture_weights(cells, 1000)
    assert np.allclose(weights.sum(axis=1), 1) and (weights[:, 2] > 0).all()
    assert weights[0, 0] == 0 and 0.8 < weights[9, 0] < 0.95
    assert language_model.mixture_weights(cells, 0)[9].tolist() == [0, 0, 1]
