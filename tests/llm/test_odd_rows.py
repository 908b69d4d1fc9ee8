"""Ids that numbers in floating point can't hold, layouts that hide the content, and texts that a slow search would choke on."""

from __future__ import annotations

import hashlib
import re
import time

import pytest

from scoreflow.llm import decontamination, fingerprints, html_text, pii, simhash_dedup, warc

IDS = [None, 2**53 + 1, 2**53 + 1, 2**60 + 7, 5]
WORDS = "word " * 60


@pytest.fixture(scope="module")
def rows(spark):
    """One batch with a null id, ids above 2^53 and a repeated one."""
    return spark.createDataFrame([(i, f"text {k} of some words") for k, i in enumerate(IDS)], "doc_id bigint, text string").coalesce(1)


@pytest.mark.parametrize(
    "ids_of",
    [
        lambda spark, d: [r.doc_id for r in simhash_dedup.near_duplicates(d).collect()],
        lambda spark, d: [r.id for r in decontamination.find_test_passages(d, spark.createDataFrame([("a", "of some")], "item_id string, text string")).collect()],
        lambda spark, d: [r.doc_id for r in fingerprints.compare_with_edits(d, buckets=1).collect()],
        lambda spark, d: [r.page_id for r in html_text.main_text(d, "doc_id", "text", "text").collect()],
    ],
)
def test_ids_stay_exact_beside_a_null(spark, rows, ids_of):
    assert sorted(ids_of(spark, rows), key=str) == sorted(IDS, key=str)


def test_archives_keep_ids_beside_a_null(spark, rows, tmp_path):
    pages = rows.unionByName(spark.createDataFrame([(None, "text 3 of some words")], rows.schema)).coalesce(1)
    found = warc.read_archives(warc.write_archives(pages, f"file://{tmp_path}", "doc_id", "text", "text")).collect()
    assert sorted((r.id for r in found), key=str) == sorted([*IDS, None], key=str)
    assert [(r.id, r.refers_to) for r in found if r.record_type == "revisit"] == [(None, 2**60 + 7)]


@pytest.mark.parametrize("name", ["content with-sidebar", "no-sidebar", "elementor-widget-container", "widget"])
def test_wrappers_keep_their_article(name):
    page = f'<body><div class="{name}"><p>{WORDS}</p></div><div class="sidebar">links</div><div class="site-footer">end</div></body>'
    assert html_text.Page(page).text() == WORDS.strip()


def test_a_teaser_is_not_the_article_and_comments_never_are():
    assert html_text.Page(f"<main><p>{WORDS}</p><article>teaser</article></main>").text() == f"{WORDS.strip()}\nteaser"
    page = f'<main><article>{WORDS}<div class="comments">{WORDS * 5}</div></article><p>more</p></main>'
    assert html_text.Page(page).text() == WORDS.strip()


def test_deeply_nested_pages_take_no_time():
    began = time.monotonic()
    assert html_text.Page("<div>a" * 100_000).text({1}).count("a") == 100_000
    assert time.monotonic() - began < 20


def _digits(found: str) -> str:
    return re.sub(r"\D", "", found)


def _luhn(found: str) -> bool:
    digits = [int(c) for c in reversed(_digits(found))]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def test_base_spans_equal_plain_patterns(spark):
    """All addresses and numbers are made up for the test."""
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(_digits(m)) <= 19 and _luhn(m)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(_digits(m)) <= 15),
    }
    one = "é ann@example.org, 10.0.0.1, 999.1.1.1, 4111 1111 1111 1111, +49 (30) 1234567; "
    texts = [None, "", one, one * 700, ", ".join(map(str, range(10, 20000)))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in pii.personal_data_report(pii.find_personal_data(rows)).collect():
        spans = [(m.start(), k, m.end(), kind) for k, (kind, (p, good)) in enumerate(kinds.items()) for m in re.finditer(p, texts[r.doc_id] or "") if good(m[0])]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[3] == kind for s in spans) for kind in kinds]
