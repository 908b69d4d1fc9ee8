"""Alignment of two tokenizers against a walk along the bytes of each text."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from scoreflow.llm import token_alignment as T

ODD = [None, "", " ", "a  b", " a", "a ", "\n", "a\n b", "a \n  b c", "x <s> <|endoftext|> </s>", "　a  b", "ﬁ ½ é", "日本語 テスト", "\x00 a", "don't 's", "ab" * 3000, "a b"]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _spans(ids, pieces):
    at, found = 0, []
    for i in ids:
        found.append((at, at + len(pieces[i]), i))
        at += len(pieces[i])
    return found


def _walk(text, encode_a, encode_b, one, other):
    """(n_a, n_b, groups, links) of one text."""
    if not text:
        return 0, 0, "", Counter()
    a, b = _spans(encode_a(text), one.pieces), _spans(encode_b(text), other.pieces)
    if any(b"".join(e.pieces[i] for _, _, i in x) != f" {text}".encode() for e, x in ((one, a), (other, b))):
        return 0, 0, "", Counter()
    links = Counter((i, j) for s, e, i in a for t, u, j in b if s < u and t < e)
    groups, start = [], 0
    for end in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
        groups.append("|".join(",".join(str(i) for s, e, i in x if start < e <= end) for x in (a, b)))
        start = end
    return len(a), len(b), ";".join(groups), links


def test_alignment_equals_a_walk_along_the_bytes(spark, docs, texts, paths):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    tokenizer, model = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    tokenizer.encode_special_tokens = True
    one, other = T.byte_encoder(paths[0]), T.piece_encoder(paths[1])
    rows = [(i, t) for i, t in texts if len(t or "") < 10000] + [(2**60 + k, t) for k, t in enumerate(ODD)] + [(None, "a b")]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, groups string, `row` int")
    aligned = T.aligned_tokens(table, *paths).withColumn("row", F.monotonically_increasing_id()).cache()
    want = {i: _walk(t, lambda x: tokenizer.encode(f" {x}", add_special_tokens=False).ids, model.encode, one, other) for i, t in rows}
    got = {r.id: r for r in aligned.collect()}
    assert {i: (r.n_a, r.n_b, r.groups, r.n_links) for i, r in got.items()} == {i: (*w[:3], w[3].total()) for i, w in want.items()}

    every, best = sum((w[3] for w in want.values()), Counter()), defaultdict(int)
    for (_, b), n in every.items():
        best[b] = max(best[b], n)
    counts = T.pair_counts(aligned, len(other.pieces)).cache()
    for block in (1 << 20, 40):
        support = {r.row: (r.n_best, r.count_sum) for r in T.link_support(aligned, counts, block).collect()}
        for i, r in got.items():
            links = want[i][3]
            assert support[r.row] == (sum(n for p, n in links.items() if every[p] == best[p[1]]), sum(n * every[p] for p, n in links.items()))


def test_no_documents(no_docs, paths):
    aligned = T.aligned_tokens(no_docs, *paths).withColumn("row", F.lit(0).cast("bigint"))
    assert T.link_support(aligned, T.pair_counts(aligned, 32000)).count() == 0


def test_vocabularies_that_join_words_see_whole_texts(paths):
    assert T.byte_encoder(paths[0]).cuts and T.piece_encoder(paths[1]).cuts
    assert not T.Encoder([b"a", b"a b"], lambda texts: [[0] for _ in texts]).cuts
    with open(paths[0], encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    assert T.byte_encoder(paths[0]).pieces[vocabulary["Ġthe"]] == b" the"
