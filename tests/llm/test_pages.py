"""Page texts and web archives, on pages made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
from pathlib import Path

from roadpulse.llm import archives, extraction, queries


def page(text, after="", before=""):
    return (f"<!DOCTYPE html><html><head><title>t</title><script>var a='</p>';</script></head><body>{before}"
            f"<nav><ul><li><a href='/x'>Home</a></li></ul></nav><div class=\"cookie-notice\">We use cookies</div>"
            f"<div class=\"post-{len(text)} main\">{text}{after}</div><aside>Most read</aside><footer>&copy; us</footer></body></html>")


def text_of(html):
    return extraction.main_text(extraction.pieces(html), None)


def test_layout_classes_do_not_hide_the_text():
    for names in ('class="home no-sidebar"', 'class="single has-sidebar"', 'class="post comments-open"', 'id="related-work"',
                  'class="sidebar"'):
        assert text_of(f"<body {names}><article {names}><p>All of it.</article>") == "All of it."
    for names in ("no-sidebar", "comments-open", "related-work"):
        assert text_of(f'<body><div class="{names}"><p>All of it.</div>') == "All of it."
    for names in ("wide sidebar", "cookie-notice", "site-footer", "comments-area"):
        assert text_of(f'<body><p>All of it.</p><div class="{names}">Not this.</div>') == "All of it."


def test_noise_without_an_end_tag_ends_with_the_next_block():
    assert text_of("<article><p class=ad>Buy<p>One.<p>Two.</article>") == "One. Two."
    assert text_of("<article><p class=ad>Buy <span class=promo>now<h2>One.</h2>Two.</article>") == "One. Two."
    assert text_of("<article><ul><li class=share>Send<li>One.</ul><p>Two.</article>") == "One. Two."
    assert text_of("<article><ul><li>One.<li class=share>Send</ul><p>Two.</article>") == "One. Two."


def test_a_headline_in_the_header_of_an_article_is_kept():
    page = "<body><header>The site</header><article><header><h1>Head line</h1></header><p>Text.</article><footer>Us</footer>"
    assert text_of(page) == "Head line Text."


def test_extra_columns_with_clashing_names(spark, tmp_path):
    rows = [(1, "https://e.example.com/", "<p>One.", "a", "b", "c"), (None, None, None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, host string, text string, path string")
    assert sorted(r["text"] for r in extraction.extract(pages).collect()) == ["", "One."]
    archives.write(pages, str(tmp_path / "a"))
    assert archives.read(spark, str(tmp_path / "a")).count() == 2
    archives.write(pages.limit(0), str(tmp_path / "b"))
    assert archives.read(spark, str(tmp_path / "b")).count() == 0


def test_damaged_archives_are_salvaged(spark, tmp_path):
    # Deliberately damaged archives, made for this test.
    members = [archives.record(k, f"https://x.example.com/{k}", hashlib.sha256(b"p%d" % k * 50).hexdigest(), b"p%d" % k * 50, None)
               for k in range(6)]
    broken = bytearray(members[1])
    broken[40] ^= 0xFF
    Path(tmp_path / "a.warc.gz").write_bytes(b"".join([members[0], bytes(broken), members[2], members[3][:60], members[4], b"tail"]))
    plain = [gzip.decompress(m) for m in members]
    Path(tmp_path / "b.warc").write_bytes(plain[0] + plain[1].replace(b"p1p1", b"p1p2", 1) + b"noise" + plain[5])
    Path(tmp_path / "c.warc").write_bytes(b"")
    rows = archives.read(spark, str(tmp_path)).orderBy("file", "start").collect()
    seen = {name: [(r["record_type"], r["page_id"]) for r in rows if r["file"].endswith(name)] for name in ("a.warc.gz", "b.warc")}
    gap = ("quarantined", None)
    assert seen["a.warc.gz"] == [("response", 0), gap, ("response", 2), gap, ("response", 4), gap]
    assert seen["b.warc"] == [("response", 0), gap, ("response", 5)]
    lost = [r["stop"] - r["start"] for r in rows if r["record_type"] == "quarantined"]
    assert lost == [len(members[1]), 60, 4, len(plain[1]) + 5]
