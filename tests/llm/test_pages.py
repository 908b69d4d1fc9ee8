"""Archives, url rules and main text over small made-up pages."""

from __future__ import annotations

import gzip
import io

from scoreflow.llm import html_text, url_rules, warc
from scoreflow.llm.tables import new_folder

PAGE = "<html><head><title>t</title></head><body><nav><p>menu</p></nav><article><h1>A &amp; {0}</h1><p><b>one<br>{0}<p>three {0}</p>"


def test_archives_round_trip_from_every_byte_range(spark):
    html = ["x" * 50, None, "", "x" * 50, "größer " * 3000, "x" * 50, "y"]
    pages = spark.createDataFrame([(k, f"http://a/ {k}" if k else None, h, "?") for k, h in enumerate(html)], "page_id bigint, url string, html string, digest string")
    files = warc.write_archives(pages, new_folder(spark, "warc"))
    for size in (100, 1 << 20):
        got = {r.id: r for r in warc.read_archives(files, range_bytes=size).collect()}
        assert {k: bytes(r.payload).decode() for k, r in got.items() if r.record_type == "response"} == {2: "", 4: html[4], 5: html[5], 6: "y"}
        assert {k: (r.refers_to, r.payload_bytes) for k, r in got.items() if r.record_type == "revisit"} == {0: (5, 50), 1: (2, 0), 3: (5, 50)}
        assert got[0].url is None and got[3].url == "http://a/%203" and got[0].payload_digest == got[5].payload_digest
    assert warc.write_archives(pages.where("false"), new_folder(spark, "warc")).count() == 0


def test_reader_passes_over_damage_and_false_magic():
    members = [warc.record(k, None, b"p" * k, None, "2020-01-01T00:00:00Z") for k in range(5)]
    members[2] = members[2][:60] + b"\x1f\x8b\x08" + members[2][63:]
    data = b"junk\x1f\x8b\x08" + b"".join(members) + gzip.compress(b"no record") + members[1][:-9]

    class File(io.BytesIO):
        def read_at(self, n, at):
            self.seek(at)
            return self.read(n)

    ids = [warc.parse_record(r)["id"] for s in range(0, len(data), 37) for r in warc.records_in(File(data), s, min(s + 37, len(data)), len(data))]
    assert ids == [0, 1, 3, 4]


def test_rules_aliases_and_precedence(spark):
    rules = spark.createDataFrame([("b.org", "/x", "block"), ("org", "/", "allow"), ("bad.net", "/", "block")], "rule_host string, rule_path string, told string")
    link = '<link rel="canonical" href="{}">'
    rows = [
        ("http://A.B.ORG/x1?q", None), ("http://ab.org/x", ""), ("http://bad.net/", ""), ("http://p.net/1", link.format("http://bad.net/")),
        ("http://q.net/2", '<meta http-equiv=refresh content="0; url=//p.net/1">'), ("http://r.net/", link.format("http://z.org/") + link),
        ("http://r.net/", ""), ("http://s.net", ""), (None, None), ("nothing", "x"),
    ]
    pages = spark.createDataFrame([(k, u, h, "c") for k, (u, h) in enumerate(rows)], "page_id bigint, url string, html string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.filter_urls(pages, rules, url_rules.alias_links(pages)).collect()}
    assert got == {
        0: ("a.b.org", "/x1", "b.org/x", "block"), 1: ("ab.org", "/x", "org/", "allow"), 2: ("bad.net", "/", "bad.net/", "block"),
        3: ("p.net", "/1", None, "block"), 4: ("q.net", "/2", None, "block"), 5: ("r.net", "/", None, "allow"), 6: ("r.net", "/", None, "allow"),
        7: ("s.net", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("", "", None, "allow"),
    }


def test_links_are_read_from_their_page(spark):
    links = {
        "page.html": "http://h.org/a/b/page.html", "../x": "http://h.org/a/x", "../../../x/.": "http://h.org/x/", "?id=1": "http://h.org/a/b/c?id=1",
        "./y?to=http://z.org/../": "http://h.org/a/b/y?to=http://z.org/../", "/r/../s": "http://h.org/s", "//i.org/t": "http://i.org/t", "https://i.org": "https://i.org",
        "#top": "http://h.org/a/b/c?q#top",
    }
    html = '<link rel="canonical" href="{}">'
    pages = spark.createDataFrame([("http://h.org/a/b/c?q#f", html.format(k)) for k in links] + [("http://k.org", html.format("z"))], "url string, html string")
    assert sorted(r.v for r in url_rules.alias_links(pages).collect()) == sorted([*links.values(), "http://k.org/z"])
    rules = spark.createDataFrame([("h.org", "/a/x", "block")], "rule_host string, rule_path string, told string")
    page = pages.where("html LIKE '%../x\"%'").selectExpr("1 AS page_id", "*")
    assert [r.verdict for r in url_rules.filter_urls(page, rules, url_rules.alias_links(page)).collect()] == ["block"]


def test_main_text_without_templates(spark):
    promo = "<div class=box><div>Read our magazine</div><div>today</div></div>"
    rows = [(k, "http://h.org/", PAGE.format(k) + promo + "</article><footer>f</footer>", 0) for k in range(12)]
    rows += [(20, "http://i.org/", PAGE.format("x") + promo, 0), (21, None, None, 0), (22, "u", "plain &lt;b&gt; text<script>no</script", 0), (23, "u", "<div class='comments'>c</div><p>a<!-- <p>", 0)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text int")
    got = {r.page_id: r.text for r in html_text.main_text(pages).collect()}
    assert all(got[k] == f"A & {k}\none {k}\nthree {k}" for k in range(12))
    assert got[20].endswith("Read our magazine\ntoday") and (got[21], got[22], got[23]) == ("", "plain <b> text", "a")
    assert html_text.main_text(pages.where("false")).count() == 0
