"""Sharding, URL verdicts and top-k search on small tables."""

from __future__ import annotations

import time
from collections import Counter

import numpy as np

from tripcast.llm import rows, top_k
from tripcast.llm.sharding import assign_shards
from tripcast.llm.url_filter import judge_urls


def test_shards_are_even_and_slots_gapless(documents, monkeypatch):
    monkeypatch.setattr(rows, "RANK_ROWS", 40)  # ranks come from several slices of the hot null id
    pairs = [(k, "é" * (k % 7)) for k in range(203)] + [(None, None)] * 150 + [(5, "again")] * 2
    got = assign_shards(documents(pairs)).collect()
    sizes = Counter(r.shard for r in got)
    assert len(got) == len(pairs) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert {r["size"] for r in got if r.doc_id == 3} == {7}
    assert assign_shards(documents([])).count() == 0


def test_few_rows_move_when_a_shard_is_added(documents):
    docs = documents([(k, "x") for k in range(4000)])
    place = lambda n: {r.doc_id: r.shard for r in assign_shards(docs, n).collect()}
    before, after = place(8), place(9)
    assert sum(before[k] != after[k] for k in before) < 0.35 * len(before)


def test_url_rules_and_templates(spark):
    urls = ["http://a.b.NET/x", "https://Example.net/en/1?q", "http://x.example.com/de/1", "http://x.org/fr/2#a", "http://x.org",
            "no url", None, "http://notnet/x", "http://evil.com/ok", *[f"http://mix.com/spam/{k}" for k in range(20)]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"),
             *[("block", "mix.com", f"/spam/{k}") for k in range(2, 10)]]
    got = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert [(got[k].rule, got[k].verdict) for k in range(4)] == [
        ("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
    assert (got[1].host, got[1].path) == ("example.net", "/en/1") and (got[4].host, got[4].path) == ("x.org", "")
    assert all((got[k].host, got[k].path, got[k].verdict) == ("", "", "allow") for k in (5, 6))
    assert got[7].verdict == got[8].verdict == "allow"
    assert got[9].rule is None and got[9].verdict == "block"  # as the other pages of its template
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_url_templates_do_not_depend_on_host_size(spark):
    rules = [("block", "example.com", "/de/"), ("block", "blog.com", "/post/a")]
    word = lambda k: chr(97 + k // 26) + chr(97 + k % 26)
    sections = [f"http://{host}.example.com/{word(k)}/{page}" for host, n in (("small", 10), ("large", 80)) for k in range(n) for page in (1, 2)]
    single = [f"http://single.example.com/{word(k)}/1" for k in range(80)]
    blocked = [f"http://{host}.example.com/de/{k}" for host in ("small", "large", "single") for k in range(100, 130)]
    posts = [f"http://blog.com/post/{word(k)}" for k in range(40)]  # 26 start with a
    pages = spark.createDataFrame(list(enumerate([*sections, *single, *blocked, *posts, "http://blog.com/about"])), "page_id int, url string")
    got = [r.verdict for r in judge_urls(pages, rules).orderBy("page_id").collect()]
    start = len(sections) + len(single)
    named = {k for k, url in enumerate(sections + single) if "/de/" in url}
    assert {v for k, v in enumerate(got[:start]) if k not in named} == {"allow"}
    assert set(got[start:-1]) == {"block"} and got[-1] == "allow"


def test_url_templates_tell_deep_segments_apart(spark):
    urls = [f"http://deep.com/a/b/c/{kind}/{k}" for kind in ("spam", "news") for k in range(10, 30)]
    rules = [("block", "deep.com", f"/a/b/c/spam/{k}") for k in range(10, 26)]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).orderBy("page_id").collect()
    assert [r.verdict for r in got] == ["block"] * 20 + ["allow"] * 20


def test_labelled_pages_judge_their_template_and_long_urls_cost_nothing(spark):
    urls = [f"https://shop.example.org/{kind}/{k}" for kind in ("offers", "help") for k in range(100, 130)] + ["http://x.org/" + "a/" * 2000, None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    labels = spark.createDataFrame([(k, k >= 30) for k in range(0, 60, 3)] + [(0, True), (None, False), (7, None)], "page_id int, good boolean")
    started = time.monotonic()
    got = [r.verdict for r in judge_urls(pages, labels=labels).orderBy("page_id").collect()]
    assert got == ["block"] * 30 + ["allow"] * 32
    assert time.monotonic() - started < 60  # one round of jobs per segment would take many minutes


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CHUNK_ROWS", 100)
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 16)
    r = np.random.default_rng(1)
    data = r.normal(size=(400, 24)) * r.exponential(size=(400, 1))
    data[50:60] = data[50]  # ties
    odd = [(1000, None), (1001, [None] * 24), (1002, [float("nan")] * 24), (1003, [float("inf")] * 24), (None, [9.0] * 24)]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(data)] + odd, "vec_id bigint, embedding array<double>")
    vectors = rows.stored(top_k.integer_vectors(table), "vectors")
    got = {tuple(x) for x in top_k.top_k(vectors.filter("vec_id % 10 = 0"), vectors, 5).collect()}
    whole = np.floor(data * 256).astype(np.int64)
    want = set()
    for q in range(0, 400, 10):
        score = whole @ whole[q]
        best = [j for j in np.lexsort((np.arange(400), -score)) if j != q][:5]
        want |= {(q, k + 1, int(j), int(score[j])) for k, j in enumerate(best)}
    assert got == want
    assert top_k.top_k(vectors.limit(0), vectors.limit(0)).count() == 0
