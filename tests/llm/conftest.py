from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, lang string, row string, digest string, n int"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a table of documents from (id, text) pairs, with extra columns whose names operators use too."""
    def make(pairs):
        return spark.createDataFrame([(k, text, "en", "r", "d", 7) for k, text in pairs], SCHEMA)
    return make


@pytest.fixture(scope="session")
def words():
    """Made-up prose: ``n`` words that depend on the seed."""
    import random

    def make(seed, n):
        r = random.Random(seed)
        return [f"{r.choice('bcdfglmnprst')}{r.choice('aeiou')}{r.randrange(5000)}" for _ in range(n)]
    return make
