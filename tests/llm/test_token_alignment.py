"""Alignments equal those found by comparing every pair of tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from tripcast.llm.bpe import byte_alphabet
from tripcast.llm.packing import vocabulary
from tripcast.llm.token_alignment import aligned, pair_support

TEXTS = ["Hello world, tokenization differs", "Hello world", "", None, " lead", "tail ", "a  b\n c \n\n d", "<s> <|endoftext|> </s>",
         "漢字 かな 🙂🙂 naïve café", "literal ▁ mark", "x" * 3000, "tokenization " * 400, "\x00 odd\x1c", " ", "<0x41> Hello", "it's 12,345"]


@pytest.mark.parametrize("size", [1, 2, 5, 1000])
def test_pieces_give_all_overlaps_and_common_ends(size):
    r = np.random.default_rng(size)
    for _ in range(30):
        last = int(r.integers(1, 60))
        a, b = (np.append(np.flatnonzero(r.random(last - 1) < 0.5) + 1, last) for _ in range(2))
        links, groups = aligned(a, b, size)
        spans = lambda ends: list(zip([0, *ends], ends))
        want = [(i, j) for i, (s, e) in enumerate(spans(a)) for j, (t, f) in enumerate(spans(b)) if max(s, t) < min(e, f)]
        assert sorted(map(tuple, links.tolist())) == want
        assert groups.tolist() == [[np.searchsorted(a, e) + 1, np.searchsorted(b, e) + 1] for e in a if e in b]


@pytest.fixture(scope="module")
def plain():
    """Token ids and bytes of both tokenizers by their own libraries."""
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte = {c: b for b, c in enumerate(byte_alphabet())}

    def encode(text):
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelled_a = [bytes(byte[c] for c in first.id_to_token(i)) for i in a]
        spelled_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        same = b"".join(spelled_a) == b"".join(spelled_b) == b" " + (text or "").encode()
        return (list(zip(a, spelled_a)), list(zip(b, spelled_b))) if same else ([], [])
    return encode


def test_corpus_counts_match_brute_force(spark, documents, plain):
    rows = [*enumerate(TEXTS), (3, "Hello again"), (None, "Hello again")]
    ends = lambda tokens: np.cumsum([len(t) for _, t in tokens]).tolist()
    want, linked = [], []
    for doc_id, text in rows:
        a, b = plain(text)
        (ea, eb), groups = (ends(a), ends(b)), []
        for cut in (e for e in ea if e in eb):
            start = groups[-1][0] if groups else 0
            side = lambda tokens, at: ",".join(str(i) for (i, _), e in zip(tokens, at) if start < e <= cut)
            groups.append((cut, side(a, ea) + "|" + side(b, eb)))
        links = [(a[i][0], b[j][0]) for i in range(len(a)) for j in range(len(b))
                 if max(ea[i] - len(a[i][1]), eb[j] - len(b[j][1])) < min(ea[i], eb[j])] if len(a) < 1500 else None
        linked.append(links)
        digest = hashlib.sha256(";".join(g for _, g in groups).encode()).hexdigest() if a else ""
        want.append((doc_id, len(a), len(b), len(groups), len(links), digest))
    support = Counter(pair for links in linked for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in support.items():
        most[a] = max(most[a], n)
    want = [(*w, sum(support[p] == most[p[0]] for p in links), sum(support[p] for p in links)) for w, links in zip(want, linked)]
    got = pair_support(documents(rows), vocabulary("byte_bpe_50k.tiktoken"), vocabulary("piece_bpe_32k.model")).collect()
    key = lambda row: tuple(map(str, row))
    assert sorted([(r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in got], key=key) == sorted(want, key=key)
    assert pair_support(documents([]), vocabulary("byte_bpe_50k.tiktoken"), vocabulary("piece_bpe_32k.model")).count() == 0
