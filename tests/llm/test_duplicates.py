"""Operators on copies and shared passages, against brute force over small tables."""

from __future__ import annotations

import hashlib
import random
import re

import xxhash

from scoreflow.llm import decontamination, fingerprints, simhash_dedup
from scoreflow.llm.components import connected_components


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, 100 + k) for k in range(1, 30)] + [(7, 7), (500, 501), (501, 500)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "u bigint, v bigint")).collect()))
    assert got == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 130)} | {500: 500, 501: 500}


def test_posting_masks_leave_out_any_differing_bytes():
    pick = random.Random(1)
    for bits in range(7):
        masks = simhash_dedup.posting_masks(bits)
        for _ in range(300):
            differ = sum(1 << b for b in pick.sample(range(64), bits))
            assert any(differ & m % (1 << 64) == 0 for m in masks)


def _simhash(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs, no_docs, texts):
    prints = {i: _simhash(t) for i, t in texts}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash_dedup.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}
    assert simhash_dedup.near_duplicates(no_docs).count() == 0


def test_dense_postings_are_searched_in_blocks(spark):
    pick = random.Random(2)
    found = sorted({pick.getrandbits(12) << 20 for _ in range(300)})
    edges = simhash_dedup.fingerprint_links(spark.createDataFrame([(f,) for f in found], "fp bigint"), 1, block=16)
    got = {r.node: r.component for r in connected_components(edges).collect()}
    group = {f: f for f in found}
    for _ in range(12):
        for f in found:
            group[f] = min(group[g] for g in found if (f ^ g).bit_count() <= 1)
    assert {f: got.get(f, f) for f in found} == group


def test_passages_of_test_items_in_one_and_in_many_blocks(spark, docs, no_docs, texts):
    long = next(t for _, t in texts if t and len(t) > 20000).split()
    items = [("b", re.sub("[a-z]", lambda m: m[0].upper(), " ".join(long[50:70]))), ("a", "zwei... wörter!"), (None, "ONE"), ("c", None), ("d", "..."), ("b", "one")]
    tests = spark.createDataFrame(items, "item_id string, text string")
    for size in (8 << 20, 40):
        found = decontamination.find_test_passages(docs, tests, block_bytes=size)
        got = {r.id: r for r in found.collect()}
        assert got[next(i for i, t in texts if t == "Zwei Wörter")].item_ids == ["a"]
        one = got[next(i for i, t in texts if t == "one")]
        assert (one.n_words, one.item_ids, [tuple(r) for r in one.runs]) == (1, ["b"], [(0, 0, 0, 3)])
        whole = got[next(i for i, t in texts if t and len(t) > 20000)]
        assert whole.item_ids == ["b"] and [(r.first, r.last) for r in whole.runs] == [(50, 69)]
        assert dict(texts)[whole.id][whole.runs[0].start : whole.runs[0].end] == " ".join(long[50:70])
    assert decontamination.find_test_passages(no_docs, tests).count() == 0
    assert decontamination.contamination(decontamination.find_test_passages(docs, tests.where("false"))).where("contaminated").count() == 0


def test_edited_texts_take_the_beginning_of_the_next_document(docs, no_docs, texts):
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs, buckets=5).collect()}
    rows = sorted(texts)
    for (i, text), (_, behind) in zip(rows, rows[1:] + rows[:1]):
        text, behind = text or "", behind or ""
        moved = len(text) // 4
        edited = text[: len(text) - moved] + behind[:moved]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].fp % (1 << 64) == fingerprints.term_fingerprint(text)
        assert 0 <= got[i].near_next <= 1 and (text != edited or got[i].near_edited == 1)
    assert fingerprints.compare_with_edits(no_docs).count() == 0


def test_search_finds_all_fingerprints_within_the_radius(spark):
    pick = random.Random(4)
    base = [pick.getrandbits(62) for _ in range(40)]
    near = [b ^ sum(1 << k for k in pick.sample(range(62), pick.randrange(6))) for b in base for _ in range(6)]
    table = spark.createDataFrame([(f,) for f in sorted({*base, *near})], "fp bigint")
    got = {tuple(r) for r in fingerprints.within_radius(table, table.where("fp % 3 = 0")).collect()}
    every = {*base, *near}
    assert got == {(a, b) for a in every if a % 3 == 0 for b in every if (a ^ b).bit_count() <= 3}
