"""The mix meets its targets, keeps to its limits and comes out the same on every run."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from tripcast.llm.mixing import mixed

SCHEMA = "doc_id bigint, text string, source string, size int, copies string, n int"


def plain_targets(sizes, weights=(1, 2, 3)):
    """Targets by handing out what exceeds a source's limit again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    fixed, total = {}, sum(sizes.values())
    while True:
        free = [s for s in order if s not in fixed]
        rest = total - sum(fixed.values())
        target = {s: rest * weight[s] / sum(weight[t] for t in free) for s in free}
        above = [s for s in free if target[s] > 3 * sizes[s]]
        if not above:
            return fixed | target
        fixed |= {s: 3 * sizes[s] for s in above}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of very different lengths in sources of very different sizes."""
    r = random.Random(3)
    count = {"big": 900, "a": 60, "é": 40, "z": 30, "tiny": 3, None: 25}
    texts = [(s, "w " * int(r.paretovariate(0.9) * 5 % 4000)) for s, n in count.items() for _ in range(n)]
    texts += [("a", None), ("none", ""), ("none", " \t"), (None, "one word two")]
    return [(k, t, s, 1, "x", 2) for k, (s, t) in enumerate(texts)]


def test_targets_are_met(spark, rows):
    got = {r.doc_id: r for r in mixed(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    own, size, taken = {}, defaultdict(int), defaultdict(int)
    for k, text, source, *_ in rows:
        own[k] = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        size[source] += own[k]
        taken[source] += got[k].taken
    targets = plain_targets(size)
    for k, _, source, *_ in rows:
        r = got[k]
        assert (r.size, r.source_size) == (own[k], size[source]) and r.taken == r.copies * r.size and 0 <= r.copies <= 3
        assert r.target == pytest.approx(targets[source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(2, 0.002 * target), source


def test_rates_follow_one_tilt(spark, rows):
    """Long documents of the source that shrinks are taken less often than short ones."""
    big = [r for r in mixed(spark.createDataFrame(rows, SCHEMA)).collect() if r.source_size > 10_000 and r.target < r.source_size]
    mean = lambda part: sum(r.copies for r in part) / len(part)
    assert big and mean([r for r in big if r.size > 500]) < mean([r for r in big if 0 < r.size < 50])


def test_reruns_agree_and_odd_tables_work(spark, rows):
    run = lambda n, data: sorted(map(tuple, mixed(spark.createDataFrame(data, SCHEMA).repartition(n)).collect()))
    twice = rows[:200] + rows[:200]
    assert run(1, twice) == run(7, twice)
    assert run(1, []) == []
    assert [r[-1] for r in run(1, [(1, None, None, 0, "", 0), (None, "", "a", 0, "", 0)][:1])] == [0]
