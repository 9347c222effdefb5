"""Exact, near and passage dedup against brute force on small corpora with odd rows."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from tripcast.llm import jaccard
from tripcast.llm.components import connected_components
from tripcast.llm.digest_index import DigestIndex, dedup_decisions, without_copies
from tripcast.llm.jaccard import link_sets, one_of_each_group, similar_groups
from tripcast.llm.substrings import with_distinct_passages, without_repeated_passages
from tripcast.workspace import temporary_folder


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def corpus(words):
    base, shared = words(1, 120), words(2, 20)
    near = [base[:k] + ["changed"] + base[k + 1:] for k in (5, 60, 110)]
    texts = [" ".join(base), " ".join(base), *(" ".join(w) for w in near), " ".join(base).upper(), None, "", "  \n ",
             "one two", "One  two", "one two three", " ".join(words(3, 40) + shared + words(4, 40)),
             "\t".join(words(5, 30) + shared), " ".join(["again"] * 60), " ".join(["again"] * 40),
             " ".join(words(6, 30_000)), "é ü — ¡x! " + " ".join(shared[:12])]
    return list(enumerate(texts))


def test_largest_id_of_equal_texts_stays_and_later_batches_give_way(spark, documents):
    folder = temporary_folder(spark, "index")
    index = DigestIndex(spark, folder, buckets=4)
    first = dedup_decisions(documents([(1, "a"), (5, "a"), (3, "b"), (4, None), (2, "")]), index).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in first} == {
        (1, 5, 2, False), (5, 5, 2, True), (3, 3, 1, True), (4, 4, 2, True), (2, 4, 2, False)}
    assert {r.text_sha256 for r in first if r.doc_id == 3} == {hashlib.sha256(b"b").hexdigest()}
    again = DigestIndex(spark, folder, buckets=4)  # as a later session would open it
    kept = without_copies(documents([(9, "a"), (8, "c"), (7, "c"), (7, "c")]), again)
    assert [r.doc_id for r in kept.collect()] == [8]
    assert again.rows().count() == 4


def test_repeated_rows_keep_one_and_all_columns(spark, documents):
    docs = documents([(7, "x"), (7, "x"), (None, "y"), (None, "y")])
    kept = without_copies(docs, DigestIndex(spark, temporary_folder(spark, "index")))
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [("x", 7), ("y", None)]


def test_passages_match_brute_force(spark, documents, corpus):
    first: dict = {}
    for doc_id, text in corpus:
        w = split(text)
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i:i + 13]), doc_id)
    want = {}
    for doc_id, text in corpus:
        w = split(text)
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < doc_id for j in range(i, i + 13)}
        want[doc_id] = len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in without_repeated_passages(documents(corpus)).collect()}
    assert got == want
    assert sum(n for _, n, _ in want.values()) > 300


def test_passage_stage_keeps_columns_and_empty_tables(documents, corpus):
    docs = documents(corpus)
    out = with_distinct_passages(docs)
    assert out.columns == docs.columns and {r.row for r in out.collect()} == {"r"}
    assert with_distinct_passages(documents([])).count() == 0


def similarity_groups(corpus):
    sets = {}
    for doc_id, text in corpus:
        w = split(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {k: k for k in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {(k, len(sets[k]), root[k]) for k in sets}


@pytest.mark.parametrize("task_shingles", [jaccard.TASK_SHINGLES, 300])
def test_similar_groups_match_brute_force(documents, corpus, monkeypatch, task_shingles):
    monkeypatch.setattr(jaccard, "TASK_SHINGLES", task_shingles)  # small: groups are cut into parts
    assert {tuple(r) for r in similar_groups(documents(corpus)).collect()} == similarity_groups(corpus)


def test_one_of_each_similar_group_stays(documents, corpus):
    docs = documents(corpus)
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {root for _, _, root in similarity_groups(corpus)}
    assert one_of_each_group(documents([])).count() == 0


def test_tree_finds_every_link():
    r = np.random.default_rng(3)
    base = [r.integers(0, 2**63, 200, dtype=np.uint64) for _ in range(40)]
    sets = [np.unique(np.concatenate([b[k:], r.integers(0, 2**63, k, dtype=np.uint64)])) for b in base for k in (0, 9, 30)]
    got = link_sets(sets)
    linked = [[jaccard.similar(a, b) for b in sets] for a in sets]
    assert all(got[i] == got[j] for i in range(len(sets)) for j in range(len(sets)) if linked[i][j])
    assert len(set(got)) >= 40


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(0, 90)] + [(200, k) for k in range(201, 260)] + [(5, 5)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**dict.fromkeys(range(91), 0), **dict.fromkeys(range(200, 260), 200)}
