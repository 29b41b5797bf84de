"""Operators on web pages, on pages made up for the tests."""

import pytest

from tickledger.llm import main_text, page_tree, url_rules, web_archives
from tickledger.llm.files import NewFile, StoredFile

SCHEMA = "page_id long, url string, html string, host string, text string"


def _record(n, repeats=None):
    return web_archives.page_record(n, f"http://example.org/{n}", f"<p>page {n}</p>".encode() * 50, repeats)


def _salvaged(folder, data):
    file = NewFile(f"file://{folder}", "archive")
    file.write(data)
    file.close()
    found = list(web_archives.salvage(StoredFile(file.url)))
    records = [web_archives._page(x.fields["warc-record-id"]) for x in found if isinstance(x, web_archives.Record)]
    return records, [(x.start, x.end) for x in found if isinstance(x, web_archives.Gap)]


@pytest.mark.parametrize("packed", [True, False])
def test_records_after_damage_are_recovered(tmp_path, packed):
    # The archives are damaged on purpose.
    parts = [web_archives._member(_record(n)) if packed else _record(n) for n in range(5)]
    at = [sum(map(len, parts[:i])) for i in range(6)]
    whole = b"".join(parts)
    assert _salvaged(tmp_path, whole) == ([0, 1, 2, 3, 4], [])
    flipped = bytearray(whole)
    flipped[at[2] - 40] ^= 255
    assert _salvaged(tmp_path, bytes(flipped)) == ([0, 2, 3, 4], [(at[1], at[2])])
    assert _salvaged(tmp_path, whole[: at[1] + 30] + whole[at[2] :]) == ([0, 2, 3, 4], [(at[1], at[1] + 30)])
    assert _salvaged(tmp_path, b"junk" + whole[:-9]) == ([0, 1, 2, 3], [(0, 4), (at[4] + 4, len(whole) - 5)])
    assert _salvaged(tmp_path, b"") == ([], [])


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "u", "same"), (2, "u", "same"), (3, None, None), (4, "u", ""), (5, "u\nv", "é" * 100_000), (5, "u", "é" * 100_000), (None, "u", "same"), (None, "u", "x")]
    pages = spark.createDataFrame([(*r, "h", "t") for r in rows], SCHEMA)
    read = web_archives.read_archives(web_archives.write_archives(pages, f"file://{tmp_path}/warc")).collect()
    found = sorted(((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in read), key=str)
    assert found == sorted([
        (1, 4, "revisit", 2), (2, 4, "response", None), (3, 0, "revisit", 4), (4, 0, "response", None), (5, 200_000, "response", None),
        (5, 200_000, "response", None), (0, 4, "revisit", 2), (0, 1, "response", None),
    ], key=str)
    assert {r.payload_digest for r in read if r.payload_bytes == 4} == {web_archives.digest(b"same")}
    assert web_archives.read_archives(web_archives.write_archives(pages.where("false"), f"file://{tmp_path}/none")).count() == 0


def test_url_rules(spark):
    expected = {
        "http://A.Example.com/en/x?q=/fr/": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "https://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.net/es/1#a": ("x.net", "/es/1", "net/es/", "block"),
        "http://x.net/es": ("x.net", "/es", None, "allow"),
        "http://best-casino.org/": ("best-casino.org", "/", None, "block"),
        "http://x.org": ("x.org", "", None, "allow"),
        "no scheme/casino": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, u, "h", "old", "t") for i, u in enumerate([*expected, None])]
    found = url_rules.judge_urls(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == expected and len(found) == len(expected)
    assert url_rules.judge_urls(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        url_rules.judge_urls(spark.createDataFrame(rows, SCHEMA), (url_rules.Rule("r", "block", ".*", ()),))


def test_main_text_of_pages_it_has_not_seen():
    model = main_text.train(main_text.labelled_trees(main_text.labelled_pages()))
    pages = main_text.labelled_pages(200, seed=63)
    assert sum(model.main_text(html) == text for html, text in pages) > 0.93 * len(pages)


def test_main_text_of_odd_pages(spark):
    page = (
        "<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><ul><li><a href='/a'>A</a><li><a href='/b'>B</a></ul></nav>"
        "<div class='cookie-notice'>We use cookies.</div><article><h1>Fish &amp; chips</h1><p><b>Bold\n  start.<br><p>Second &#233;.</p><!-- no --></article>"
        "<div class='comments'><p>First comment, nice text!</p></div><footer>&copy; us</footer>"
    )
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<<<>"), (None, "u", page[: page.index("Second") + 6])]
    found = {r.page_id: r for r in main_text.extract_main_text(spark.createDataFrame([(*r, "h", "t") for r in rows], SCHEMA)).collect()}
    assert found[1].text == "Fish & chips\nBold start.\nSecond é." and found[1].n_chars == len(found[1].text)
    assert found[None].text == "Fish & chips\nBold start.\nSecond" and found[2].text == found[3].text == ""
    assert main_text.extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("tag", ["svg", "object", "noscript", "template"])
def test_hidden_elements_without_an_end_tag_hide_nothing_else(tag):
    texts = lambda html: [n.text for n in page_tree.parse(html) if n.text]
    assert texts(f"<{tag} class='x'><p>One.</p><{tag}>no text</{tag}><p>Two.</p>") == ["One.", "Two."]
    assert texts(f"<p>One.</p><{tag}><{tag}>no</{tag}> text</{tag}><p>Two.</p>") == ["One.", "Two."]
    assert texts("<p>One.</p><script>var no = '<p>text</p>'") == ["One."]


def test_formulas_stay_in_their_sentence():
    formula = "<math><semantics><mrow><mi>a</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding='tex'>a=2</annotation></semantics></math>"
    assert [n.text for n in page_tree.parse(f"<p>Let {formula} here.</p>") if n.text] == ["Let a=2 here."]
