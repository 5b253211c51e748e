"""Pages whose elements tell nothing, and long pages with broken tags."""

from __future__ import annotations

import time

from harvestgrid.llm import html_text

LONG = "The fair drew more visitors this year than ever before, the mayor said on Sunday to a crowd of farmers."
SHORT = "It closed soon after nine."


def test_neighbours_decide_about_short_blocks(spark):
    link = "<div><a href=/x>Older stories from the fair</a></div>"
    pages = [(1, f"{link}<div>{SHORT}</div>{link}<div>{LONG}</div><div>{SHORT}</div><div>{LONG}</div>{link}"),
             (2, f"<p>{LONG}</p><p>{SHORT}</p><p>{LONG}</p>")]
    got = {r["page_id"]: r["text"] for r in html_text.main_text(spark.createDataFrame(pages, "page_id long, html string")).collect()}
    whole = f"{LONG}\n\n{SHORT}\n\n{LONG}"
    assert got == {1: whole, 2: whole}

    def features(tree) -> set[str]:
        return set() if isinstance(tree, bool) else {html_text.FEATURES[tree[0]]} | features(tree[2]) | features(tree[3])

    assert any(name.endswith(("before", "after")) for name in features(html_text.train_tree(spark)))


def test_broken_tags_take_linear_time():
    pages = {'<a title="x ' * 80_001: 1, "<p class='it\"s " * 60_000: 1, "<!" * 500_000: 1, "<a><div>" * 60_000 + "</a>" * 60_000: 0,
             "<div>" * 200_000 + "x" + "</div>" * 200_000: 1}
    start = time.monotonic()
    for page, blocks in pages.items():
        assert len(html_text.blocks_of(page)) == blocks
    assert time.monotonic() - start < 60  # it takes about 3 s; in quadratic time it would be hours


def test_tags_after_an_unclosed_quote_are_still_tags():
    blocks = html_text.blocks_of("""<p title="a > b">one</p><p title="c>two</p><p>three <b>four</b></p><p>5 < 6 <nothing""")
    assert [b.text for b in blocks] == ["one", "two", "three four", "5 < 6 <nothing"]
