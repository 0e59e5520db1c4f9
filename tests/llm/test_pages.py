"""Archives, languages and address filters on small made-up pages."""

import base64
import hashlib

import pytest

from postwatch.llm import language, urls, warc

MAGIC = "WARC/1.1\r\n"


def test_archives_return_every_payload(spark, scratch):
    inner = MAGIC + "WARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(1, "u", "a"), (2, "u\r\nx", inner + MAGIC), (3, None, ""), (4, "v", None), (5, "v", "x" * 5000 + MAGIC + "é" * 300),
             (6, "w", "a"), (7, "w", "a"), (7, "w", "a"), (8, "é", "\r\n\r\n")] + [(i, "k", inner * (i % 5)) for i in range(10, 90)]
    df = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, header int")
    warc.write_archives(df, f"{scratch}/w", records_per_file=30)
    last = {}
    for i, _, html in pages:
        last[html or ""] = max(i, last.get(html or "", i))
    digest = lambda t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode()
    want = sorted((i, len((h or "").encode()), digest(h or ""), "response" if last[h or ""] == i else "revisit",
                   0 if last[h or ""] == i else last[h or ""]) for i, _, h in pages)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("2000", usual):  # many splits in a file, then one
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            records = warc.read_archives(spark, f"{scratch}/w")
            got = warc.record_summary(records).collect()
            assert sorted((*r[:4], r.refers_to or 0) for r in got) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    warc.write_archives(df.limit(0), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_languages_use_all_evidence(spark):
    texts = {"en": "the cat and the dog went to the house with them", "de": "der hund und die katze gehen nicht in das haus"}
    known = spark.createDataFrame([(i, texts[k] + f" {i}", k) for i, k in enumerate(["en", "de"] * 20)] + [(99, None, None)],
                                  "doc_id long, text string, lang string")
    model = language.learn_languages(known)
    page = lambda k, text: f"<html lang='{k}'><style>the and</style><p>{text}</p></html>"
    rows = [(i, f"http://a{i % 3}.example.{k}/", page(k, texts[k])) for i, k in enumerate(["en", "de"] * 15)]
    rows += [(50, "http://a1.example.de/x", None), (51, "http://new.example.de", "<html><p></p>"), (52, None, None), (52, None, None)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, lang string")
    got = {r.page_id: r for r in language.identify_languages(df, model).collect()}
    assert all(got[i].lang == k == got[i].text_lang for i, k in enumerate(["en", "de"] * 15))
    assert got[50].lang == got[51].lang == "de" and got[50].text_lang is None
    assert language.identify_languages(df, model).count() == len(rows)
    assert language.identify_languages(df.limit(0), model).count() == 0
    untaught = language.learn_languages(known.limit(0))
    assert {r.lang for r in language.identify_languages(df, untaught).collect()} == {None}


@pytest.mark.parametrize("blocks", [1, 1 << 17])
def test_listed_addresses_and_rules(spark, monkeypatch, blocks):
    monkeypatch.setattr(urls, "MAX_BLOCKS", blocks)  # with one block, nearly every address passes the filter
    rules = [urls.Rule("block", "com", "/x/"), urls.Rule("allow", "a.com", "/x/")]
    pages = ["http://A.com/x/1", "http://b.com/x/1", "http://nota.com/x/", "https://www.c.org/p/?utm_source=f#top", "http://c.org/p?b=2&a=1",
             "http://c.org/other", None, "no address", "http://c.org", "http://c.org/p"]
    df = spark.createDataFrame([(i, u, "k") for i, u in enumerate(pages)], "page_id long, url string, key string")
    listed = spark.createDataFrame([("http://c.org/p",), ("http://c.org/p",), ("https://c.org/p?a=1&b=2",), (None,)]
                                   + [(f"http://d.org/{i}",) for i in range(300)], "url string")
    got = {r.page_id: r for r in urls.judge_urls(df, rules, listed).collect()}
    assert {i for i, r in got.items() if r.verdict == "block"} == {1, 2, 3, 4, 9} and len(got) == len(pages)
    assert (got[0].rule, got[0].host, got[0].path, got[6].host) == ("a.com/x/", "a.com", "/x/1", "")
    assert urls.judge_urls(df.limit(0), rules, listed.limit(0)).count() == 0


@pytest.mark.parametrize("end", ["\u2028", "\u2029", "\x85", "\x0b", "\r\n", "\n\n", "\r\n\r\n"])
def test_addresses_can_not_break_archive_headers(spark, scratch, end):
    pages = [(1, f"http://a.org/{end}Content-Length: 3{end}", "a whole page"), (2, "http://b.org/", "the next page"), (3, end, "")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{scratch}/w")
    records = warc.read_archives(spark, f"{scratch}/w")
    assert sorted(bytes(r.payload).decode() for r in records.collect()) == ["", "a whole page", "the next page"]
    assert sorted((r.page_id, r.payload_bytes) for r in warc.record_summary(records).collect()) == [(1, 12), (2, 13), (3, 0)]


def test_markup_that_never_ends_takes_no_longer(spark):
    parts = ["<", "<!--", "<script ", "<html lang ", "<style>", "</script ", "lang = "]
    pages = [(i, part * 300_000) for i, part in enumerate(parts)] + [(10, "a<!-- b --> c<script>d</script >e<b>f</b>g < h"), (11, "a<script>b")]
    df = spark.createDataFrame(pages, "page_id int, html string").repartition(len(pages), "page_id")
    got = {r.page_id: r for r in df.select("page_id", language.visible_text(df.html).alias("text"), language.declared_language(df.html).alias("lang")).collect()}
    assert got[10].text.split() == ["a", "c", "e", "f", "g", "<", "h"] and got[11].text.split() == ["a"]
    assert {r.lang for r in got.values()} == {None}


def test_listed_addresses_need_no_scheme(spark):
    listed = spark.createDataFrame([("c.org/p",), ("//d.org/q/",), ("",), ("://",)], "url string")
    pages = ["http://c.org/p", "https://www.d.org/q", "http://c.org/other", "no address", "", None, "http://", "c.org/p"]
    df = spark.createDataFrame(list(enumerate(pages)), "page_id int, url string")
    assert {r.page_id for r in urls.judge_urls(df, [], listed).collect() if r.verdict == "block"} == {0, 1, 7}
