"""Corpus operators against brute force, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import sys
from collections import Counter

import duckdb
import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from martforge.llm import (byte_bpe, exact_copies, fingerprints, packing, quality, repeated_bytes,
                           repeated_words, similar_sets, suffix_sorting, toxicity, web_archive)
from martforge.llm.components import components
from martforge.llm.text_arrays import shingles
from tests.llm.conftest import odd_texts, words

HERE = os.path.dirname(exact_copies.__file__)
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [t or "" for t in odd_texts()]


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rows_of_sql(folder: str, table: str, name: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    with open(os.path.join(HERE, name), encoding="utf-8") as sql:
        return sorted(con.sql(sql.read()).fetchall())


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_exact_copies_and_archives_match_their_sql(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    copies = exact_copies.run_exact_copies(spark, folder)
    assert sorted(map(tuple, copies.collect())) == rows_of_sql(folder, "documents", "exact_copies.sql")
    records = web_archive.run_archive_round_trip(spark, folder)
    assert records.where("not intact").count() == 0
    found = [tuple(r) for r in records.collect()]
    assert sorted(found) == rows_of_sql(folder, "pages", "web_archive.sql")


def test_exact_copies_of_odd_rows(odd_docs, unnamed_docs):
    found = by_id(exact_copies.exact_copies(odd_docs))
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t) for t in TEXTS]
    assert {i: r["keep_id"] for i, r in found.items()} == {i: normal.index(t) for i, t in enumerate(normal)}
    assert exact_copies.exact_copies(unnamed_docs).count() == 5
    kept = exact_copies.keep_first_copies(unnamed_docs)
    assert kept.columns == unnamed_docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {None, 5}


def test_archives_keep_payloads_that_look_like_records(spark, odd_docs):
    from pyspark.sql import functions as F

    pages = odd_docs.select(F.col("doc_id").alias("page_id"), F.lit("http://x/\r\ny").alias("url"),
                            F.col("text").alias("html"))
    from martforge.llm.common import shared_folder
    for compression in ("gzip", "none"):
        path = shared_folder(spark, "test-archives")
        web_archive.write_archives(pages, path, compression=compression)
        found = {r["page_id"]: r for r in web_archive.with_originals(
            web_archive.read_archives(spark, path)).collect()}
        assert {i: r["payload_digest"] for i, r in found.items()} == {
            i: sha(t.encode()) for i, t in enumerate(TEXTS)}
        assert [found[i]["payload_bytes"] for i in range(len(TEXTS))] == [len(t.encode()) for t in TEXTS]
        assert found[8]["refers_to"] == 7 and found[4]["record_type"] == "response"


def test_repeated_pages_give_one_record_each(spark):
    from martforge.llm.common import shared_folder

    body = "b" * 150
    rows = [(1, "http://a/", body), (1, "http://a/", body), (1, "http://a/", "c" * 150), (2, None, body),
            (3, "http://a/", "c" * 150), (4, "", None), (None, "http://b/", body), (5, "http://a/", "b" * 99),
            (6, "http://a/", "b" * 99)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for some, known in ((pages, [
            (None, 150, "response", None), (1, 150, "response", None), (1, 150, "response", None),
            (1, 150, "response", None), (2, 150, "revisit", 1), (3, 150, "revisit", 1), (4, 0, "response", None),
            (5, 99, "response", None), (6, 99, "response", None)]), (pages.limit(0), [])):
        path = shared_folder(spark, "test-archives")
        web_archive.write_archives(some, path)
        found = web_archive.with_originals(web_archive.read_archives(spark, path))
        assert found.where("not intact").count() == 0
        found = found.select("page_id", "payload_bytes", "record_type", "refers_to").collect()
        assert sorted(map(tuple, found), key=lambda r: r[0] or 0) == known


def test_byte_bpe_equals_tiktoken_and_decodes(odd_docs, no_docs):
    path = tokenizer_file(byte_bpe.RANK_FILE)
    known = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    found = by_id(byte_bpe.round_trip(odd_docs, path))
    ids = by_id(byte_bpe.encode_documents(odd_docs, path))
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(ids[i]["ids"], "<u4").tolist() == known.encode_ordinary(text)
        assert found[i]["decoded_sha256"] == sha(text.encode())
    assert byte_bpe.round_trip(no_docs, path).count() == 0


def test_packing_places_every_token_once(odd_docs, no_docs):
    path = tokenizer_file(packing.TOKENIZER_FILE)
    pieces = packing.pack_documents(odd_docs, path).toPandas()
    known = Tokenizer.from_file(path)
    lengths = [len(known.encode(t, add_special_tokens=False).ids) + 1 for t in TEXTS]
    assert pieces.groupby("doc_id")["length"].sum().tolist() == lengths
    pieces = pieces.sort_values(["sequence_id", "offset"])
    before = pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"]
    assert (before == pieces["offset"]).all()
    assert pieces.groupby("sequence_id")["length"].sum().max() <= packing.SEQUENCE_LENGTH
    assert packing.pack_documents(no_docs, path).count() == 0


def test_words_learned_apart_give_the_ids_of_whole_texts():
    path = tokenizer_file(packing.TOKENIZER_FILE)
    # Made up for the test: signs after letters, marks and signs, and the separating control character.
    texts = TEXTS + ["It's, x's. THE END!! a., b,. é, ΣΑΣ. İ, 12, ½, क़, x\t,y\r\n e.", " , . a",
                     "a\x01b \x01 \x01\x01, x\x01.", "one, two. Thé: é; it's! 5? , . x", "a., b", "a_, b", "e\u0301, İ. b",
                     ", a", "a,\u0301 b, \u0301c. d"]
    with open(path, encoding="utf-8") as source:
        found = list(packing._encode(texts, source.read()))
    known = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [e.ids for e in known]


def test_ids_stay_with_their_text_in_groups_of_texts():
    path = tokenizer_file(packing.TOKENIZER_FILE)
    # Made up for the test: more texts than are encoded together, many of them empty, equal or only spaces.
    texts = [" " * (i % 4) + " ".join(["Same", f"word{i % 7}", "", "x\x00y", "\U0001f600"][:i % 6]) for i in range(600)]
    with open(path, encoding="utf-8") as source:
        found = list(packing._encode(texts, source.read()))
    known = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [e.ids for e in known]


def test_a_word_is_encoded_once_for_all_signs_after_it(monkeypatch):
    encoded = []
    ids_of_words = packing._ids_of_words
    monkeypatch.setattr(packing, "_ids_of_words",
                        lambda words, tokenizer: encoded.extend(words) or ids_of_words(words, tokenizer))
    known = Tokenizer.from_file(tokenizer_file(packing.TOKENIZER_FILE))
    letters = [chr(c) for c in range(0x30, 0x250) if chr(c).isalnum()]
    # Made up for the test: every Latin letter and digit with several endings.
    words = {f"xy{letter}{signs}" for letter in letters for signs in ("", ".", "$$$", ",%%%", "?!")}
    found = {}
    packing._learn(words, known, found)
    assert all(np.frombuffer(found[w], "<u4").tolist() == known.encode(w, add_special_tokens=False).ids for w in words)
    assert len(encoded) < len(letters) + 20


def test_words_of_letters_are_encoded_without_patterns(monkeypatch):
    encoded = []
    ids_of_words = packing._ids_of_words
    monkeypatch.setattr(packing, "_ids_of_words", lambda words, tokenizer: encoded.append(
        (tokenizer.normalizer, sorted(words))) or ids_of_words(words, tokenizer))
    known = Tokenizer.from_file(tokenizer_file(packing.TOKENIZER_FILE))
    words = {"Thé", "plain", "\u0130x", "it's", "a1", "ΣΑΣ", "e\u0301"}
    found = {}
    packing._learn(words, known, found)
    assert [some for normal, some in encoded if normal is None] == [["plain", "thé"]]
    assert all(np.frombuffer(found[w], "<u4").tolist() == known.encode(w, add_special_tokens=False).ids for w in words)


@pytest.mark.parametrize("numbers", [[], [0], [7], [0, 1, 255, 256, 2 ** 31, 2 ** 32 - 1]])
def test_packed_token_sets_come_back_whole(numbers):
    stored = similar_sets.packed(np.array(numbers, "<u4"))
    assert similar_sets.unpacked(stored).tolist() == numbers


def test_words_are_encoded_once_for_all_their_cases(monkeypatch):
    encoded = []
    ids_of_words = packing._ids_of_words
    monkeypatch.setattr(packing, "_ids_of_words",
                        lambda words, tokenizer: encoded.extend(words) or ids_of_words(words, tokenizer))
    path = tokenizer_file(packing.TOKENIZER_FILE)
    # Made up for the test: words in several cases, and a special token that only counts in lower case.
    texts = ["Casewordé caseWORDÉ, CASEWORDÉ", "casewordé µß ÀÞÿ", "THE <|ENDOFTEXT|> x<|endoftext|>", "J\u030c I\u0307 É’S"]
    packing._tokenizer.cache_clear()
    with open(path, encoding="utf-8") as source:
        found = list(packing._encode(texts, source.read()))
    known = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [e.ids for e in known]
    assert encoded.count("casewordé") == 1


def test_token_sets_move_to_their_document_once(spark, odd_docs, monkeypatch):
    plans, verified = [], similar_sets._verified
    monkeypatch.setattr(similar_sets, "_verified", lambda pairs, sets, threshold: plans.append(
        sets._jdf.queryExecution().executedPlan().toString()) or verified(pairs, sets, threshold))
    before = {t.name for t in spark.catalog.listTables()}
    found = similar_sets.similar_documents(odd_docs)
    assert len(plans) == 1 and "max_by" in plans[0] and "Exchange" not in plans[0]
    assert {t.name for t in spark.catalog.listTables()} == before
    assert found.count() == odd_docs.where("doc_id IS NOT NULL").count()


def test_packing_plan_is_near_the_lower_bound():
    rng = np.random.default_rng(1)
    lengths = np.minimum(rng.lognormal(6.3, 0.9, 40_000).astype(int) + 1, 2048)
    plan = packing.packing_plan(Counter(lengths.tolist()))
    used: dict[int, int] = {}
    for length, _, slots, first, offset in plan:
        for k in range(first, first + slots):
            assert used.get(k, 0) == offset
            used[k] = offset + length
    assert sum(used.values()) == lengths.sum() and max(used.values()) <= 2048
    assert len(used) <= 1.01 * lengths.sum() / 2048 + 1


def test_non_negative_fit_matches_its_conditions():
    rng = np.random.default_rng(2)
    a, b = rng.random((20, 30)), rng.random(20) * 5
    x = packing.non_negative_fit(a, b)
    gain = a.T @ (b - a @ x)
    assert (x >= 0).all() and gain.max() < 1e-6 and np.abs(gain[x > 0]).max() < 1e-6


def test_suffixes_are_sorted():
    strings = [words(1, 30).encode()[k % 50:90 + k % 7] for k in range(300)] + [b"", b"a" * 70, b"a" * 71]
    order, shared = suffix_sorting.sort_strings(strings)
    ordered = [strings[k] for k in order]
    assert ordered == sorted(strings)
    for one, other, known in zip(ordered, ordered[1:], shared[1:]):
        common = len(os.path.commonprefix([one, other]))
        assert known == common if common >= suffix_sorting.SHALLOW else known <= common


def brute_force(sequences: list, window: int, keep_first: bool) -> list[list[bool]]:
    """Which symbols lie in a window that occurs elsewhere (or earlier, with ``keep_first``)."""
    counts = Counter(tuple(s[p:p + window]) for s in sequences for p in range(len(s) - window + 1))
    seen, marks = set(), []
    for s in sequences:
        own = [False] * len(s)
        for p in range(len(s) - window + 1):
            key = tuple(s[p:p + window])
            if key in seen if keep_first else counts[key] > 1:
                own[p:p + window] = [True] * window
            seen.add(key)
        marks.append(own)
    return marks


def test_repeated_bytes_equal_brute_force(odd_docs, no_docs, unnamed_docs):
    found = by_id(repeated_bytes.remove_repeated_bytes(odd_docs))
    raw = [t.encode() for t in TEXTS]
    for i, marks in enumerate(brute_force(raw, 100, True)):
        kept = bytes(b for b, gone in zip(raw[i], marks) if not gone)
        runs = sum(b and not a for a, b in zip([False, *marks], marks))
        assert tuple(found[i])[1:5] == (len(raw[i]), sum(marks), runs, sha(kept))
    assert repeated_bytes.remove_repeated_bytes(no_docs).count() == 0
    left = repeated_bytes.remove_repeated_bytes(unnamed_docs).select("doc_id", "n_removed").collect()
    assert sorted((r[0] or 0, r[1] > 0) for r in left) == [(0, False)] * 2 + [(5, False)] * 2 + [(9, True)]
    cut = repeated_bytes.cut_repeated_bytes(odd_docs)
    assert cut.columns == odd_docs.columns and by_id(cut)[8]["text"] == ""


def test_repeated_words_equal_brute_force(odd_docs, no_docs):
    found = by_id(repeated_words.remove_repeated_words(odd_docs))
    split = [re.findall(r"[^\x20\x09-\x0D]+", t) for t in TEXTS]
    for i, marks in enumerate(brute_force(split, 35, False)):
        kept = " ".join(w for w, gone in zip(split[i], marks) if not gone)
        assert tuple(found[i])[1:4] == (len(split[i]), sum(marks), sha(kept.encode()))
    assert repeated_words.remove_repeated_words(no_docs).count() == 0


def test_no_text_is_lost_when_an_id_repeats(spark):
    one, other = words(31, 90), words(32, 90)
    docs = spark.createDataFrame([(1, one), (2, one), (2, other), (3, other), (4, one)], "doc_id long, text string")
    cut = repeated_bytes.cut_repeated_bytes(docs)
    assert sorted(map(tuple, cut.collect())) == sorted([(1, one), (2, one), (2, other), (3, ""), (4, "")])
    left = repeated_words.remove_repeated_words(docs).select("doc_id", "kept")
    assert sorted(map(tuple, left.collect())) == sorted([(1, ""), (2, one), (2, other), (3, ""), (4, "")])
    for keep in (exact_copies.keep_first_copies, similar_sets.keep_one_of_each_class):
        kept = {tuple(r) for r in keep(docs).collect()}
        assert {(1, one), (2, other)} <= kept and (4, one) not in kept


def shingle_set(text: str) -> set:
    split = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(split[k:k + 5]) for k in range(max(1, len(split) - 4))} if split else set()


def alike(one: set, other: set) -> float:
    return len(one & other) / len(one | other) if one | other else 1.0


def test_similar_documents_equal_brute_force(spark, odd_docs, no_docs, unnamed_docs, monkeypatch):
    monkeypatch.setattr(similar_sets, "BLOCK", 16)
    base = words(9, 300).split(" ")
    edits = [(100 + k, " ".join("x" if j % 97 == k else w for j, w in enumerate(base))) for k in range(40)]
    docs = odd_docs.select("doc_id", "text").unionAll(spark.createDataFrame(edits, "doc_id long, text string"))
    sets = {i: shingle_set(t) for i, t in [*enumerate(TEXTS), *edits]}
    label = {i: i for i in sets}
    for _ in range(5):
        for i in sets:
            label[i] = min(label[j] for j in sets if alike(sets[i], sets[j]) >= 0.8)
    found = by_id(similar_sets.similar_documents(docs))
    assert {i: r["class_id"] for i, r in found.items()} == label
    assert found[3]["n_links"] == 1 and found[18]["n_links"] == 0
    assert {i: r["n_links"] for i, r in found.items()} == {
        i: sum(alike(sets[i], sets[j]) >= 0.8 for j in sets if j != i) for i in sets}
    assert similar_sets.similar_documents(no_docs).count() == 0
    assert {r["class_id"] for r in similar_sets.similar_documents(unnamed_docs).collect()} == {5}


def test_near_copies_are_found_in_a_large_bucket(spark):
    texts = [words(1000 + k // 2, 60) + (" end" if k % 2 else "") for k in range(600)]
    sets = spark.createDataFrame(
        [(k, similar_sets.packed(np.unique((s >> np.uint64(32)).astype("<u4"))))
         for k, s in enumerate(shingles(texts))], "doc_id long, tokens binary")
    bucket = spark.range(600).selectExpr("id AS doc_id", "7L AS key")
    nothing = spark.createDataFrame([], "node long, component long")
    found = similar_sets._joined(bucket, nothing, sets, 0.8).collect()
    assert {tuple(r) for r in found} == {(k + 1, k) for k in range(0, 600, 2)}


def test_comparisons_of_near_copies_grow_with_their_number(spark, monkeypatch):
    """Members of one large bucket that meet others: twice as many near copies need about twice as many."""
    monkeypatch.setattr(similar_sets, "BLOCK", 16)
    met = []
    meetings = similar_sets._meetings
    monkeypatch.setattr(similar_sets, "_meetings", lambda members, sets: met.append(
        meetings(members, sets).count()) or meetings(members, sets))
    base = words(9, 300).split(" ")
    nothing = spark.createDataFrame([], "node long, component long")
    for size in (150, 300):
        texts = [" ".join(base[:k] + ["x"] + base[k + 1:]) for k in range(size)]
        sets = spark.createDataFrame(
            [(k, similar_sets.packed(np.unique((s >> np.uint64(32)).astype("<u4"))))
             for k, s in enumerate(shingles(texts))], "doc_id long, tokens binary")
        met.append(0)
        links = similar_sets._joined(spark.range(size).selectExpr("id AS doc_id", "7L AS key"), nothing, sets, 0.8)
        assert {r["component"] for r in components(links).collect()} == {0}
    half = met.index(0, 1)
    assert sum(met[half:]) < 3 * sum(met[:half]) < 3 * 4 * 150


def test_connected_members_meet_only_those_that_are_not(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "BLOCK", 16)
    groups = spark.range(320).selectExpr("7L AS group", "id AS doc_id", "id AS value", "id >= 8 AS settled")
    dealt = [(r["doc_id"], r["block"], r["other"]) for r in similar_sets._in_every_block(groups).collect()]
    assert sorted(i for i, _, _ in dealt if i >= 8) == list(range(8, 320))
    block = {i: b for i, b, _ in dealt}
    assert all({other for i, _, other in dealt if i == k} == set(range(21)) for k in range(8))
    assert {block[k] for k in range(8)} == {0} and {other for i, _, other in dealt if i >= 8} == {0}


def test_copies_among_many_documents_with_one_passage(spark, monkeypatch):
    """400 documents share a third of their text; each has one near copy, which splitting must not lose."""
    monkeypatch.setattr(similar_sets, "BLOCK", 32)
    passage = words(5, 60)
    texts = [f"{words(2000 + k // 2, 120)} {passage}" + " end" * (k % 2) for k in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(similar_sets.similar_documents(docs))
    assert {i: r["class_id"] for i, r in found.items()} == {i: i - i % 2 for i in range(400)}
    assert {r["n_links"] for r in found.values()} == {1}


def test_buckets_with_the_same_members_are_compared_once(spark):
    members = {1: [5, 6], 2: [5, 6], 3: [5, 7], 4: [5, 6, 7], 5: [5, 5, 6], 6: [6, 5]}
    buckets = spark.createDataFrame([(g, d) for g, ids in members.items() for d in ids], "group long, doc_id long")
    left = similar_sets._without_repeats(buckets).collect()
    assert sorted(map(tuple, left)) == sorted((g, d) for g in (1, 3, 4, 5) for d in members[g])


def test_splitting_large_buckets_again_reads_the_documents_once(spark, monkeypatch):
    """Each round joins its members with their stored tokens; the table of first documents is not built again."""
    monkeypatch.setattr(similar_sets, "BLOCK", 8)
    given = []
    split_again = similar_sets._split_again
    monkeypatch.setattr(similar_sets, "_split_again",
                        lambda members, spare: given.append(spare) or split_again(members, spare))
    passage = words(5, 60)
    docs = spark.createDataFrame([(k, f"{words(3000 + k, 90)} {passage}") for k in range(120)],
                                 "doc_id long, text string")
    similar_sets.similar_documents(docs)
    assert given and all("Join" not in df._jdf.queryExecution().optimizedPlan().toString() for df in given)


def test_components_of_stars_need_no_steps(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(sys.modules[components.__module__], "materialise", lambda df: steps.append(df) or df)
    found = components(spark.createDataFrame([(k, k % 3) for k in range(3, 30)], "a long, b long")).collect()
    assert dict(map(tuple, found)) == {k: k % 3 for k in range(30)}
    assert len(steps) == 1


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, 200), (300, 200)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(map(tuple, found)) == {**dict.fromkeys(range(61), 0), 100: 100, 200: 100, 300: 100}


def test_fingerprints_of_edited_texts(odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_BYTES", 4096)
    found = by_id(fingerprints.compare_with_next(odd_docs))
    for i, text in enumerate(TEXTS):
        new = fingerprints.edited(text, TEXTS[i - 1])
        assert found[i]["n_chars"] == len(text) and found[i]["edited_sha256"] == sha(new.encode())
        assert abs(found[i]["near_edited"] - alike(shingle_set(text), shingle_set(new))) < 0.2
    assert found[7]["fingerprint"] == found[8]["fingerprint"] and found[8]["near_next"] == 1
    assert fingerprints.compare_with_next(no_docs).count() == 0
    near = {(r["doc_id"], r["near_id"]) for r in fingerprints.near_duplicates(odd_docs).collect()}
    assert {(4, 3), (8, 7), (11, 7)} <= near and (13, 12) not in near


def area_under_curve(scores, labels) -> float:
    ranks = scores.rank()
    good, bad = (labels == 1).sum(), (labels == 0).sum()
    return (ranks[labels == 1].sum() - good * (good + 1) / 2) / (good * bad)


def test_quality_of_held_out_documents(spark, odd_docs):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality.run_quality(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert area_under_curve(scored["score"], scored["quality"]) > 0.99
    model = quality.fit_quality(odd_docs, labels.limit(0))
    assert quality.score_quality(odd_docs, model).where("score between 0 and 1").count() == len(TEXTS)


def test_toxicity_tolerates_gaps(spark, odd_docs):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    machine = toxicity.fit_toxicity(docs, labels)
    made_up = ["you are an idiot", "you id-iot", "what an idioot", "such a lo_ser", "pat.hetic", "M O R O N"]
    assert (machine.score(made_up) >= 0.5).all()
    assert (machine.score(["", "a kind and patient reader", "the station is near"]) < 0.5).all()
    held_out = toxicity.score_toxicity(docs, machine).where("held_out").join(labels, "doc_id").toPandas()
    assert held_out[held_out["predicted"] == 1]["toxic"].mean() > 0.95
    toxic = held_out[held_out["toxic"] == 1].merge(docs.select("doc_id", "lang").toPandas(), on="doc_id")
    recall = toxic.groupby("lang")["predicted"].mean()
    assert set(recall.index) == {"de", "en", "es", "fr"} and (recall > 0.8).all()
    untrained = toxicity.fit_toxicity(odd_docs, labels.limit(0))
    assert toxicity.reject_toxic(odd_docs, untrained).count() == len(TEXTS)
