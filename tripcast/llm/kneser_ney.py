"""Quality classifier: perplexity under an interpolated modified Kneser-Ney model.

The model predicts each byte of a text from the four before it. It is counted on all trusted
texts and grows with them, so it is never held in one place: blocks of documents look up the
n-grams they hold in shards of the model. A model knows the texts it was counted on too well to
judge them, so texts are split into halves by their checksum, and each half is scored by the
model of the other. A document is rejected when its perplexity, or the evidence of its words,
exceeds what nearly all trusted documents of its language keep to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm import wording
from tripcast.llm.blocks import Blocks, key_hashes
from tripcast.llm.rows import read_documents, stored
from tripcast.sources.tables import read_table

ORDER = 5               # bytes of the longest n-grams
KEPT_SHARE = 0.999      # quantile of trusted perplexity and evidence up to which documents are kept
MARGIN = 1.02           # by which the limit of perplexity is raised
BLOCK_BYTES = 2**25     # the more text a block holds, the more n-grams it has in common
TRUSTED, REJECTED, SAMPLED = 1, -1, -2  # verdicts of labels; a sampled text is rejected, and its words are looked at
CHUNK_BYTES = 2**22     # of text handled at once; below 2**24


def lower_bytes(grams, order: int):
    """The last ``order`` bytes of n-grams."""
    return grams & ((1 << 8 * order) - 1)


def model_key(grams, order: int, half):
    """One number for an n-gram of this order in the model of this half."""
    return grams + (order << 8 * ORDER) + half * (1 << 8 * ORDER + 3)


def ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The n-gram that ends at each byte, chunk by chunk, and the texts' bounds in each chunk.

    What stands before a text counts as zeros. A long text may reach over several chunks.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets or bytes(8), np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    for at in range(0, len(data), CHUNK_BYTES):
        before = min(at, ORDER - 1)
        part = np.concatenate([np.zeros(ORDER - 1 - before, np.int64), data[at - before:at + CHUNK_BYTES]])
        n = len(part) - ORDER + 1
        bounds = offsets - offsets[0] - at
        near = bounds[(bounds > -ORDER) & (bounds < n)]
        out = np.zeros(n, np.int64)
        for k in range(ORDER):
            symbols = part[ORDER - 1 - k:ORDER - 1 - k + n] << (8 * k)
            for j in range(k):
                place = near + j
                symbols[place[(place >= 0) & (place < n)]] = 0
            out |= symbols
        yield out, np.clip(bounds, 0, n)


def distinct(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams in ascending order, how often each occurs, and each place's number among them."""
    both = np.sort(grams.astype(np.uint64) << np.uint64(24) | np.arange(len(grams), dtype=np.uint64))
    ordered, place = (both >> np.uint64(24)).astype(np.int64), both & np.uint64(2**24 - 1)
    start = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    times = np.diff([*start, len(grams)])
    number = np.empty(len(grams), np.int32)
    number[place] = np.repeat(np.arange(len(start), dtype=np.int32), times)
    return ordered[start], times, number


def _texts(rows: pa.Table) -> pa.Array:
    return rows.column("text").cast(pa.large_string()).combine_chunks()


def _other_half(rows: pa.Table) -> int:
    return 1 - rows.column("block")[0].as_py() % 2


def _block_grams(rows: pa.Table) -> np.ndarray:
    return np.unique(np.concatenate([np.empty(0, np.int64), *(distinct(g)[0] for g, _ in ngrams(_texts(rows)))]))


def _model_hashes(grams: np.ndarray, half: int) -> np.ndarray:
    """What scoring ``grams`` takes: their own lower orders, and the contexts of all of these."""
    keys = [model_key(np.unique(lower_bytes(g, order)), order, half)
            for g, orders in ((grams, range(1, ORDER + 1)), (grams >> 8, range(ORDER))) for order in orders]
    return np.sort(key_hashes(np.unique(np.concatenate(keys))))


def _ask_model(rows: pa.Table) -> np.ndarray:
    return _model_hashes(_block_grams(rows), _other_half(rows))


def _ids(rows: pa.Table) -> np.ndarray:
    return rows.column("id").drop_null().to_numpy()


def _ask_labels(rows: pa.Table) -> np.ndarray:
    return np.sort(key_hashes(np.unique(_ids(rows))))


def _verdicts(rows: pa.Table, labels: np.ndarray) -> np.ndarray:
    """TRUSTED, REJECTED or SAMPLED for rows of a block that have a label, 0 for others and without an id."""
    out = np.zeros(rows.num_rows, np.float32)
    known = rows.column("id").is_valid().to_numpy()
    if known.any():
        out[known] = labels.view(np.float32)[np.searchsorted(_ask_labels(rows), key_hashes(_ids(rows)))]
    return out


def _trusted(rows: pa.Table, labels: np.ndarray) -> np.ndarray:
    return _verdicts(rows, labels) > 0


def _count(rows: pa.Table, labels: np.ndarray) -> pa.Table:
    """How often each n-gram occurs in a block's trusted texts."""
    found = [distinct(g)[:2] for g, _ in ngrams(_texts(rows).filter(pa.array(_trusted(rows, labels))))]
    grams, times = (np.concatenate([np.empty(0, np.int64), *x]) for x in (zip(*found) if found else ((), ())))
    return pa.table({"half": pa.array(np.full(len(grams), 1 - _other_half(rows), np.int32)), "gram": grams, "n": times})


def model(counts: DataFrame) -> DataFrame:
    """Interpolated modified Kneser-Ney model of n-gram ``counts`` (half, gram, n), one for each half.

    Returns key, share and taken: the discounted share of an n-gram in its context, and how much
    of its own followers' chances such shares take; the rest goes to the next lower order. Orders
    below the highest count in how many different contexts an n-gram occurs.
    """
    parts = []
    for order in range(ORDER, 0, -1):
        c = counts.agg(*[F.count_if(F.col("n") == k).alias(f"c{k}") for k in range(1, 5)]).first()
        y = c.c1 / (c.c1 + 2 * c.c2) if c.c1 else 0.0
        cut = [min(max(k - (k + 1) * y * c[k] / c[k - 1], 0.0), float(k)) if c[k - 1] else 0.5 for k in (1, 2, 3)]
        discounted = F.col("n") - F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
        grams = counts.select("half", "gram", F.shiftright("gram", 8).alias("context"), "n", discounted.alias("left"))
        contexts = grams.groupBy("half", "context").agg(F.sum("n").alias("total"), F.sum("left").alias("all_left"))
        parts += [grams.join(contexts, ["half", "context"]).select(
                      model_key(F.col("gram"), order, F.col("half")).alias("key"),
                      (F.col("left") / F.col("total")).alias("share"), F.lit(0.0).alias("taken")),
                  contexts.select(model_key(F.col("context"), order - 1, F.col("half")).alias("key"),
                                  F.lit(0.0).alias("share"), (F.col("all_left") / F.col("total")).alias("taken"))]
        lower = F.col("gram").bitwiseAND((1 << 8 * (order - 1)) - 1)
        if order > 1:
            counts = stored(counts.groupBy("half", lower.alias("gram")).agg(F.count(F.lit(1)).alias("n")), "ngrams")
    table = parts[0]
    for part in parts[1:]:
        table = table.unionAll(part)
    return table.groupBy("key").agg(*[F.sum(c).cast("float").alias(c) for c in ("share", "taken")])


def log_chances(grams: np.ndarray, half: int, found: np.ndarray) -> np.ndarray:
    """Log probability of each n-gram's last byte, from what the model has for ``_model_hashes``."""
    hashes, found = _model_hashes(grams, half), found.view(np.float32).reshape(-1, 2)
    value = lambda g, order: found[np.searchsorted(hashes, key_hashes(model_key(lower_bytes(g, order), order, half)))]
    chance = np.full(len(grams), 1 / 256)
    for order in range(1, ORDER + 1):
        chance = value(grams, order)[:, 0] + (1 - value(grams >> 8, order - 1)[:, 1]) * chance
    return np.log(np.maximum(chance, 1e-12))  # rounding may leave nothing of a tiny chance


def perplexities(rows: pa.Table, found: np.ndarray) -> pa.Array:
    """Perplexity of each text of a block; null for an empty one."""
    chunks = [(*distinct(chunk)[::2], bounds) for chunk, bounds in ngrams(_texts(rows))]
    grams = np.unique(np.concatenate([np.empty(0, np.int64), *(own for own, _, _ in chunks)]))
    chance = log_chances(grams, _other_half(rows), found)
    total, length = np.zeros(rows.num_rows), np.zeros(rows.num_rows)
    for own, number, bounds in chunks:
        sums = np.concatenate([[0.0], np.cumsum(chance[np.searchsorted(grams, own)][number])])
        total += np.diff(sums[bounds])
        length += np.diff(bounds)
    return pa.array(np.exp(-total / np.maximum(length, 1)), mask=length == 0)


def label_verdicts(labels: DataFrame) -> DataFrame:
    """key (a document id) and verdict of ``labels``: documents called good and not toxic are trusted,
    those called bad or toxic rejected. Of repeated ids, one trusted row is enough."""
    verdict = F.when(F.expr("quality = 1 AND toxic = 0"), TRUSTED).when(F.expr("quality = 0 OR toxic = 1"), REJECTED)
    verdicts = stored(labels.filter("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("bigint").alias("key"))
                      .agg(F.max(verdict).cast("float").alias("verdict")).filter("verdict IS NOT NULL"), "verdicts")
    draw = F.xxhash64("key")
    sampled = verdicts.filter(F.col("verdict") == REJECTED).select(draw.alias("draw")).orderBy("draw").limit(wording.FIT_TEXTS)
    last = sampled.agg(F.max("draw")).first()[0] or 0
    return verdicts.withColumn("verdict", F.when((F.col("verdict") == REJECTED) & (draw <= last), float(SAMPLED))
                               .otherwise(F.col("verdict")).cast("float"))


class Judged:
    """Documents scored by a model of those that ``labels`` trusts, and by the words of those that it rejects."""

    def __init__(self, docs: DataFrame, labels: DataFrame, keep_rows: bool = False):
        self.blocks = Blocks(docs.select("doc_id", "lang", "text") if not keep_rows else docs, keep_rows=True,
                             block_bytes=BLOCK_BYTES, halves=True)
        verdicts = self.blocks.look_up(_ask_labels, label_verdicts(labels))
        counts = self.blocks.work(_count, "half int, gram bigint, n bigint", verdicts)
        counts = stored(counts.groupBy("half", "gram").agg(F.sum("n").alias("n")), "ngrams")
        found = self.blocks.look_up(_ask_model, stored(model(counts), "model"))
        evidence = self._evidence(verdicts)

        def score(rows: pa.Table, labels: np.ndarray, found: np.ndarray) -> pa.Table:
            lang = pc.struct_field(rows.column("row").combine_chunks(), "lang").cast(pa.string()).fill_null("")
            return pa.table({"block": rows.column("block"), "place": np.arange(rows.num_rows, dtype=np.int32),
                             "doc_id": rows.column("id"), "lang": lang, "perplexity": perplexities(rows, found),
                             "evidence": evidence.against(_texts(rows), _other_half(rows)),
                             "trusted": pa.array(_trusted(rows, labels))})

        schema = "block bigint, place int, doc_id bigint, lang string, perplexity double, evidence double, trusted boolean"
        scores = stored(self.blocks.work(score, schema, verdicts, found), "perplexities")
        highest = lambda score: F.percentile_approx(score, KEPT_SHARE, 100_000)
        own = scores.filter("trusted").groupBy("lang").agg((highest("perplexity") * MARGIN).alias("limit"), highest("evidence").alias("own"))
        every = scores.filter("trusted").agg(highest("evidence").alias("every"))
        limits = stored(scores.select("lang").distinct().join(own, "lang", "left").crossJoin(every)
                        .select("lang", "limit", F.coalesce("own", "every").alias("evidence_limit")), "limits")
        self.scores = scores.join(limits, "lang", "left").withColumn("kept", within_limit())

    def _evidence(self, verdicts: DataFrame) -> wording.Evidence:
        def count(verdict: int, known: np.ndarray | None = None) -> DataFrame:
            def own(rows: pa.Table, labels: np.ndarray) -> pa.Table:
                return wording.count_texts(_texts(rows).filter(pa.array(_verdicts(rows, labels) == verdict)), 1 - _other_half(rows), known)
            return self.blocks.work(own, wording.COUNTS, verdicts)

        keys, bad, all_bad = wording.candidates(count(SAMPLED))
        return wording.evidence(keys, bad, all_bad, count(TRUSTED, keys))

    def kept_rows(self) -> DataFrame:
        """text and row (the other columns) of the documents that are not rejected."""
        flags = self.scores.select("block", F.col("place").alias("shard"), F.when(F.col("kept"), F.lit(b"\x01")).otherwise(F.lit(b"\x00")).alias("packed"))
        schema = self.blocks.rows().schema["row"].dataType.simpleString()

        def keep(rows: pa.Table, kept: np.ndarray) -> pa.Table:
            return rows.select(["text", "row"]).filter(pa.array(kept == 1))

        return self.blocks.work(keep, f"text string, row {schema}", flags)


def within_limit() -> Column:
    """Whether a text keeps to its limits; one without perplexity gives no reason to reject.

    A language without trusted text has the evidence limit of all languages together, but none of
    perplexity: clean text in a language that the model does not know reads as badly as junk.
    """
    return F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True)) \
        & F.coalesce(F.col("evidence") <= F.col("evidence_limit"), F.lit(True))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not rejected, with all their columns.

    Every row is judged by its own text, repeated or not. Null and empty texts stay.
    """
    kept = Judged(docs.filter("text IS NOT NULL"), labels, keep_rows=True).kept_rows()
    kept = kept.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
    return kept.unionAll(docs.filter("text IS NULL"))


def judged_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of all documents and evidence against them, their language's limits and whether they are kept."""
    judged = Judged(read_documents(spark, folder), read_table(spark, folder, "labels"))
    judged.blocks.remove()
    return judged.scores.select("doc_id", "lang", "perplexity", "limit", "evidence", "evidence_limit", "kept")
