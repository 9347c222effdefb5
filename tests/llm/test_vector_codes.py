"""Vector codes equal those of a plain search through every entry."""

from __future__ import annotations

import math

import numpy as np

from tests.compare import rows_of
from tripcast.llm import vector_codes as V

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, v int"


def plain_codes(rows, parts, entries, rounds):
    """Codes by full distances in Python integers."""
    kept = {k: [math.floor(256 * c) for c in np.float32(x).astype(float)] for k, x in rows
            if x is not None and all(c is not None and math.isfinite(c) for c in x)}
    width = len(next(iter(kept.values()))) // parts
    cut = {k: [tuple(x[p * width:(p + 1) * width]) for p in range(parts)] for k, x in kept.items()}
    books = [[cut[k][p] for k in sorted(cut)[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (distance(part, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for x in cut.values():
                members.setdefault(nearest(x[p], book), []).append(x[p])
            for e, group in members.items():
                book[e] = tuple(sum(c) // len(group) for c in zip(*group))
    codes = {k: [nearest(x[p], books[p]) for p in range(parts)] for k, x in cut.items()}
    return {k: ("".join(f"{e:02x}" for e in code), sum(distance(cut[k][p], books[p][e]) for p, e in enumerate(code)))
            for k, code in codes.items()}, books


def test_codes_equal_a_full_search(spark):
    random = np.random.default_rng(5)
    rows = [(k, random.normal(0, 0.3, 12).tolist()) for k in range(300)]
    rows += [(400 + k, rows[k % 3][1]) for k in range(40)]  # repeated vectors
    rows += [(900, None), (901, [None] * 12), (902, [math.nan] * 12), (903, [math.inf] + [0.0] * 11)]
    df = spark.createDataFrame([(k, x, k % 3 or None, "x", 1) for k, x in rows], SCHEMA).repartition(5)
    vectors = V.integer_vectors(df).cache()
    codes, books = V.compressed(vectors, parts=4, entries=10, rounds=2)
    want, want_books = plain_codes(rows, 4, 10, 2)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == want
    assert books.tolist() == [[list(e) for e in book] for book in want_books]


def test_nearest_entry_ties_and_odd_widths():
    random = np.random.default_rng(6)
    for width in (1, 2, 3, 5, 8):
        parts, entries = random.integers(-3, 4, (200, width)), random.integers(-3, 4, (20, width))
        full = ((parts[:, None] - entries) ** 2).sum(2)
        number, distance = V.nearest_entries(parts, entries)
        assert (number == full.argmin(1)).all() and (distance == full.min(1)).all()


def test_registered_job(spark, tmp_path):
    folder = str(tmp_path)
    rows = [(k, [float(k % 7), 0.5] * 16, k % 2 or None, "x", 1) for k in range(70)] + [(None, [0.0] * 32, 1, "x", 1), (80, None, 1, "x", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    got = V.compressed_embeddings(spark, folder).collect()
    assert len(got) == 71 and all(len(r.code) == 32 and r.error == 0 == r.label_error for r in got)
    assert len({r.codebooks_sha256 for r in got}) == 1
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/none/embeddings.parquet")
    assert rows_of(V.compressed_embeddings(spark, f"{folder}/none").collect()) == []
