"""Packing, byte-pair encoding, licenses and the classifier on small texts."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripcast.llm import kneser_ney as K
from tripcast.llm.bpe import WordBpe, encode_texts
from tripcast.llm.license_scan import Detection, Scanner, resolve, scan_licenses
from tripcast.llm.packing import ByteLevelEncoder, packed_documents, plan_sequences, vocabulary

TEXTS = ["", " ", "Hello  world", "a\n b \n c ", " lead", "tail ", "x\n\n\ny", "it's 12,345 ΑΣ Σ İstanbul ﬁ é é",
         "mixed<|endoftext|> text <|endoftext|>", "\x1c odd \x85 space here　", "漢字 かな 한국어 🙂🙂", "a" * 3000,
         "tab\there\r\nand there", "don't we'll THEY'RE"]


@pytest.fixture(scope="module")
def tokenizers():
    library = pytest.importorskip("tokenizers")
    return lambda name: library.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_byte_level_ids_equal_the_library(tokenizers):
    encoder, library = ByteLevelEncoder(vocabulary("byte_bpe_50k.tiktoken")), tokenizers("byte_bpe_50k.json")
    for text in TEXTS:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_word_bpe_equals_the_library_and_decodes(tokenizers, documents):
    library = tokenizers("word_bpe_49k.json")
    got = {r.doc_id: r for r in encode_texts(documents([*enumerate(TEXTS), (99, None)]), vocabulary("word_bpe_49k.json")).collect()}
    for k, text in enumerate(TEXTS):
        ids = library.encode(text, add_special_tokens=False).ids
        assert (got[k].n_tokens, got[k].ids) == (len(ids), " ".join(map(str, ids))), text
        assert got[k].decoded == library.decode(ids, skip_special_tokens=False), text
    assert (got[99].n_tokens, got[99].ids, got[99].decoded) == (0, "", "")


def test_merge_skips_stale_entries():
    bpe = WordBpe(vocabulary("word_bpe_49k.json"))
    assert "".join(bpe.merge("banana" * 50)) == "banana" * 50 + "</w>"


@pytest.mark.parametrize("capacity", [12, 100])
def test_plan_places_every_document_once_without_overlap(capacity):
    r = np.random.default_rng(capacity)
    counts = dict(Counter(r.integers(1, capacity + 1, 3000).tolist()))
    plan = plan_sequences(counts, capacity)
    places = defaultdict(list)
    for length, n in counts.items():
        own = plan[plan[:, 0] == length]
        for rank in range(n):
            _, first, sequence, each, offset = own[np.searchsorted(own[:, 1], rank, "right") - 1]
            places[sequence + (rank - first) // each].append((offset + (rank - first) % each * length, length))
    for placed in places.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= capacity
    least = max(sum(k * n for k, n in counts.items()) / capacity, sum(n for k, n in counts.items() if 2 * k > capacity))
    assert len(places) <= 1.05 * least + 1


def test_packed_ids_give_the_texts_back(documents, tokenizers, words):
    texts = [*TEXTS, " ".join(words(1, 300)), None, "same", "same"]
    rows = packed_documents(documents(enumerate(texts)), vocabulary("byte_bpe_50k.tiktoken"), 64, with_ids=True).collect()
    pieces = defaultdict(dict)
    for r in rows:
        assert r.offset + r.length <= 64
        pieces[r.doc_id][r.piece] = r.ids
    library = tokenizers("byte_bpe_50k.json")
    for k, text in enumerate(texts):
        ids = np.frombuffer(b"".join(pieces[k][p] for p in sorted(pieces[k])), "<u4").tolist()
        assert ids[-1] == 0 and ids[:-1] == library.encode(text or "", add_special_tokens=False).ids
    assert packed_documents(documents([]), vocabulary("byte_bpe_50k.tiktoken")).count() == 0


def test_licenses(documents):
    texts = {1: "Licensed under the Apache License, Version 2.0", 2: "the MIT-\nLicense; MIT license", 3: None, 4: "permit license",
             5: "SPDX-License-Identifier: BSD-3-Clause", 6: "Licensed under the GNU General Public License, version 3. MIT license",
             7: "released under CC BY-NC 4.0", 8: "distributed under the GPL v2", 9: "available under MPL 2.0",
             10: "provided under PSF 2", 11: "under a mit"}
    got = {r.doc_id: r for r in scan_licenses(documents(texts.items())).collect()}
    assert (got[1].base_labels, got[1].labels, got[1].n_words, got[1].first_word) == ("apache", "apache,apache-2.0", 8, 3)
    assert (got[2].n_base, got[2].first_word, got[2].last_word, got[2].labels) == (2, 1, 3, "mit")
    assert (got[3].n_words, got[3].labels, got[3].score, got[3].first_word) == (0, "", 0.0, None)
    assert got[4].labels == "" and got[5].labels == "bsd-3-clause" and got[5].score == 1.0
    assert got[6].labels == "gpl,gpl-3.0,mit" and got[6].base_labels == "gpl,mit"
    assert [got[k].labels for k in (7, 8, 9, 10, 11)] == ["cc-by-nc-4.0", "gpl-2.0", "mpl-2.0", "python-2.0", ""]
    assert (got[7].base_labels, got[7].n_base, got[7].score) == ("", 0, 0.95)


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so"""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice."""
GNU = """it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at
your option) any later version."""


@pytest.mark.parametrize("text, labels", [
    (MIT + ", subject to the following conditions:", "mit"),
    (MIT + ". THE SOFTWARE IS PROVIDED", "mit-0"),
    (BSD, "bsd-2-clause"),
    (BSD + " 3. Neither the name of the copyright holder", "bsd-3-clause"),
    (BSD + " 3. All advertising materials mentioning features 4. Neither the name of the owner", "bsd-4-clause"),
    (GNU.format("General Public License", 3), "gpl,gpl-3.0"),
    (GNU.format("Lesser General Public License", "2.1"), "gpl,lgpl-2.1"),
    ("Licensed under the BSD license", "bsd"),
    ("Licensed under MIT.", "mit"),
    ("SPDX-License-Identifier: (Apache-2.0 OR MIT)", "apache-2.0,mit"),
    ("SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0 AND BSD-3-Clause", "bsd-3-clause,gpl-2.0"),
    ("a Creative Commons work, licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa-4.0"),
    ("Available under Python 2.7", ""),
    ("provided under the MIT OpenCourseWare programme", ""),
    ("they permit a licence for the driver", ""),
])
def test_license_texts_notices_and_lookalikes(text, labels):
    assert Scanner().scan(text)[5] == labels


def test_keywords_never_hide_a_match():
    scanner = Scanner()
    texts = [MIT, BSD, "released under gnu gpl v3", "license cc0 1 0", "ms pl license", "freebsd license", "psf license 2"]
    for text in (" ".join(re.findall("[a-z0-9]+", t.lower())) for t in texts):
        assert resolve([Detection(*m.span(m.lastindex or 0), r) for r in scanner.rules for m in r.pattern.finditer(text)]) \
            == scanner.detect(text)
    assert min(len(k) for r in scanner.rules for k in r.keywords) >= 3


def test_ngrams_stay_in_their_text(monkeypatch):
    monkeypatch.setattr(K, "CHUNK_BYTES", 7)  # texts reach over several chunks
    texts = ["", "a longer text", "b", "", "é", "end of it", ""]
    got = np.concatenate([grams for grams, _ in K.ngrams(pa.array(texts))]).tolist()
    assert got == [int.from_bytes(t[max(i - K.ORDER + 1, 0):i + 1]) for t in map(str.encode, texts) for i in range(len(t))]


def test_chances_after_a_context_add_up_to_one(spark):
    texts = ["the cat sat on the mat", "the dog sat", "a cat and a dog"] * 3
    grams, times, _ = K.distinct(np.concatenate([g for g, _ in K.ngrams(pa.array(texts))]))
    counts = spark.createDataFrame([(0, g, n) for g, n in zip(grams.tolist(), times.tolist())], "half int, gram bigint, n bigint")
    known = {int(K.key_hashes(np.array([r.key]))[0]): (r.share, r.taken) for r in K.model(counts).collect()}
    chance = {}
    for context in (b"the ", b" cat", b"xthe", b"zzzz"):
        after = (int.from_bytes(context) << 8) + np.arange(256)
        found = np.array([known.get(h, (0, 0)) for h in K._model_hashes(after, 0).tolist()], np.float32)
        chance[context] = np.exp(K.log_chances(after, 0, found))
        assert abs(chance[context].sum() - 1) < 1e-4
    assert chance[b"the "][ord("c")] > 10 * chance[b"the "][ord("x")]


def test_junk_is_rejected_and_clean_text_stays(spark, documents, words):
    clean = [(k, " ".join(words(k, 80))) for k in range(60)]
    junk = [(k, " ".join(w + "###!!" for w in words(k, 80))) for k in range(100, 110)]  # deliberately corrupted text
    labels = spark.createDataFrame([(k, 1, 0) for k in range(40)] + [(100, 0, 0), (None, 1, None)], "doc_id bigint, quality int, toxic int")
    docs = documents([*clean, *junk, (200, None), (201, "")])
    kept = K.good_documents(docs, labels)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and not ids & set(range(100, 110)) and {200, 201} <= ids
    assert len(ids & set(range(60))) >= 57
    assert {r.text for r in kept.filter("doc_id >= 200").collect()} == {None, ""}
    assert K.good_documents(documents([]), labels).count() == 0


def test_a_few_toxic_words_reject_a_long_text(spark, documents, words):
    clean = [(k, " ".join(words(k, 300))) for k in range(60)]
    toxic = [(k, " ".join([*words(k, 150), "Zorgle", *words(-k, 150)])) for k in range(100, 130)]  # made-up insult
    labels = spark.createDataFrame([*[(k, 1, 0) for k in range(40)], *[(k, 1, 1) for k in range(100, 120)]],
                                   "doc_id bigint, quality int, toxic int")
    docs = documents([*clean, *toxic]).withColumn("lang", F.expr("CASE WHEN doc_id % 60 >= 55 OR doc_id >= 125 THEN 'xx' ELSE lang END"))
    ids = {r.doc_id for r in K.good_documents(docs, labels).collect()}  # no text in xx is trusted
    assert not ids & set(range(100, 130)) and len(ids) >= 57 and set(range(55, 60)) <= ids
