"""Pages that no browser's author had in mind: deep nesting, open tags and very long lists. All are made up."""

import time

import pytest

from entwine.llm import html_tree, main_text

PAGES = {
    "nested": ("<div>" * 5000 + "inner" + "</div>" * 5000 + "outer", ["inner", "outer"]),
    "never closed": ("<p>first<div>" + "<div>" * 50000 + "last", ["first", "last"]),
    "open tags": ("<p>text</p>" + "<a " * 300000, ["text", " ".join(["<a"] * 300000)]),
    "open comment": ("<p>text</p><!-- hidden > still hidden", ["text"]),
    "ends without start": ("<div>" * 20000 + "</b>" * 20000 + "text", ["text"]),
}


@pytest.mark.parametrize("name", PAGES)
def test_odd_pages_keep_their_text(name):
    page, texts = PAGES[name]
    start = time.monotonic()
    root, blocks = html_tree.parse(page)
    assert [b.text for b in blocks] == texts
    outline = main_text.read_outline(main_text.outline(root))
    assert sorted(main_text.align(root, outline)) == [(i, i) for i in range(len(texts))]
    assert time.monotonic() - start < 30


def test_long_unequal_lists_are_aligned():
    def page(every):
        items = (f"<p>{i}</p><ul><li>a</ul>" if i % every else f"<div>{i}</div>" for i in range(1000))
        return html_tree.parse("".join(items))[0]

    pairs = main_text.align(page(3), page(4))
    left, right = zip(*sorted(pairs))
    # Order is kept, no place is used twice, and most places find a partner.
    assert list(right) == sorted(set(right)) and len(set(left)) == len(left) > 1200


def test_a_deep_page_does_not_fail_its_table(spark):
    rows = [(1, "http://a.example/1", PAGES["nested"][0]), (2, "http://a.example/2", "<article><p>fine</p></article>")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.main_text for r in found.collect()} == {1: "inner outer", 2: "fine"}
