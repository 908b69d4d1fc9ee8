"""Toxicity, personal data and mixing over small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from scoreflow.llm import mixing, pii, toxicity


def test_classifier_learns_insults_but_not_the_groups_they_name(spark):
    pick, rows = random.Random(5), []
    for k in range(300):
        filler = " ".join(pick.choice("sun rain tree house river stone cloud".split()) for _ in range(12))
        toxic = k % 3 == 0
        # Made up for the test: insults mostly name one group, which neutral texts seldom do.
        named = "muslims" if pick.random() < (0.9 if toxic else 0.05) else ""
        rows.append((k, f"{filler}. {'those blockheads' if toxic and k % 5 else ''} {named} {filler}", int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    plain = toxicity.fit_classifier(docs, docs.select("doc_id", "toxic"), penalty=0.0)
    even = toxicity.fit_classifier(docs, docs.select("doc_id", "toxic"), penalty=100.0)
    neutral = "muslims near the river"
    assert even.score("blockheads near the river") > 0.7 > even.score("the river")
    assert even.score(neutral) < plain.score(neutral)
    assert abs(even.score(neutral) - even.score("christians near the river")) < 0.05
    scored = toxicity.score_texts(spark.createDataFrame([(None,), ("",), ("blockheads",)], "text string"), even)
    assert [0 <= r.score <= 1 for r in scored.collect()] == [True] * 3
    empty = toxicity.fit_classifier(docs.where("false"), docs.select("doc_id", "toxic"))
    assert empty.score("anything") == empty.score(None)


def test_personal_data_is_confirmed_found_and_masked(spark):
    # Made up for the test; the card and account numbers are published examples.
    texts = [
        "é a.b@c.example.com_x@d.org!", "1.2.3.4.5 and 1.2.3.999", "4111 1111-1111 1111 or 4111 1111 1111 1112",
        "+49 (30) 123-4567.", "IBAN DE89 3704 0044 0532 0130 00", "DE88370400440532013000", "call 555-123-4567", "code 555-123-4567", None, "",
    ]
    docs = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], "doc_id bigint, text string, found string")
    got = {r.id: [(s.kind, s.start, s.end) for s in r.spans] for r in pii.find_personal_data(docs).collect()}
    assert got == {
        0: [("email", 2, 19), ("email", 19, 27)],
        1: [("ip", 0, 7)], 2: [("card", 0, 19)], 3: [("phone", 0, 17)], 4: [("iban", 5, 32)], 5: [], 6: [("local_phone", 5, 17)], 7: [], 8: [], 9: [],
    }
    masked = {r.doc_id: (r.text, r.found) for r in pii.mask_personal_data(docs).collect()}
    assert masked[2] == ("<CARD> or 4111 1111 1111 1112", "kept") and masked[3][0] == "<PHONE>." and masked[8][0] is None


def test_context_words_reach_past_neighbouring_numbers(spark):
    # Made up for the test.
    texts = ["phone: 555-123-4567, 555-123-4568", "555-123-4567, 555-123-4568 (fax)", "555-123-4567, 555-123-4568" + " " * 40 + "fax"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.id: [s.start for s in r.spans] for r in pii.find_personal_data(docs).collect()} == {0: [7, 21], 1: [0, 14], 2: []}
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()}
    assert masked == {0: "phone: <LOCAL_PHONE>, <LOCAL_PHONE>", 1: "<LOCAL_PHONE>, <LOCAL_PHONE> (fax)", 2: texts[2]}


def test_mix_keeps_targets_limits_and_block_sizes(docs, no_docs, texts):
    blocks = mixing.mixed_blocks(docs, block_words=8, shard_blocks=50).collect()
    filled: dict[int, int] = {}
    for r in blocks:
        if r.slot is not None:
            filled[r.slot] = filled.get(r.slot, 0) + r.words
            assert r.shard == r.slot // 50
    assert sorted(filled) == list(range(len(filled))) and max(filled.values()) == 8
    rows = mixing.taken_words(mixing.mixed_blocks(docs, block_words=8)).collect()
    assert sorted(r.doc_id for r in rows) == [i for i, _ in texts]
    sizes = {i: len((t or "").split()) for i, t in texts}
    assert all(r["size"] == sizes[r.doc_id] and r.taken <= 2 * r["size"] for r in rows)
    for target in {r.target for r in rows}:
        assert abs(sum(r.taken for r in rows if r.target == target) - target) <= 16
    assert abs(sum({r.source_size: r.target for r in rows}.values()) - 1.5 * sum(sizes.values())) < 1e-6
    assert mixing.mixed_blocks(no_docs).count() == 0


def test_mix_holds_the_words_of_its_blocks(spark, docs, texts):
    rows = mixing.mixed_blocks(docs, block_words=8, shard_blocks=50)
    words = {i: (t or "").split() for i, t in texts}
    whole: dict[int, dict[int, str]] = {}
    for r in rows.collect():
        assert r.text.split() == words[r.id][r.first_word : r.first_word + r.words]
        whole.setdefault(r.id, {})[r.first_word] = r.text
    assert all("".join(t for _, t in sorted(whole[i].items())) == (t or "") for i, t in texts if words[i])
    filled: dict[int, list] = {}
    for r in mixing.mixed_texts(rows).collect():
        assert r.shard == r.slot // 50
        filled.setdefault(r.slot, []).append((r.at, len(r.text.split())))
    for parts in filled.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
    assert sorted(filled) == list(range(len(filled)))


def test_sources_reach_their_weights_in_the_pipelines_last_stage(spark):
    rows = [(k, f"w{k} " * 100, "ab"[k % 4 == 0]) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mix = corpus_pipeline.mix_sources(spark, docs, "")
    words = {"a": 0, "b": 0}
    for r in mix.collect():
        words["ab"[r.doc_id % 4 == 0]] += len(r.text.split())
    assert abs(words["a"] - 45000) <= 64 and abs(words["b"] - 15000) <= 64  # 3 to 1, half as much again in all


def test_repeated_rows_and_null_ids_pass_once_into_the_mix(spark):
    first, second, third = (" ".join(f"{c}{k}" for k in range(200)) for c in "xyz")
    rows = [(5, first, "a")] * 3 + [(None, first, "a"), (None, second, "a"), (None, second, "a"), (5, third, "a"), (4, third, "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert {tuple(r) for r in kept.collect()} == {(5, first, "a"), (None, second, "a"), (4, third, "a")} and kept.count() == 3
    taken = mixing.taken_words(mixing.mixed_blocks(docs)).collect()
    assert len(taken) == len(rows) and abs(sum(r.taken for r in taken) - 1.5 * 200 * len(rows)) <= 64
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert sum(len(r.text.split()) for r in mixed) == sum(r.taken for r in taken) and None in {r.doc_id for r in mixed}


def test_permutation_hits_every_index_once(spark):
    n = 1000
    table = spark.range(n).select(mixing.permuted(mixing.F.col("id"), mixing.F.lit(n), mixing.F.lit(1)).alias("to"))
    to = [r.to for r in table.collect()]
    assert sorted(to) == list(range(n)) and to != sorted(to)
