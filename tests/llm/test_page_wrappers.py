"""An article is found whatever the elements around it are named after."""

from __future__ import annotations

from harvestgrid.llm import html_text

LONG = "The fair drew more visitors this year than ever before, the mayor said on Sunday to a crowd of farmers."
ARTICLE = f"<article><h1>The fair</h1><p>{LONG}</p></article>"
TEXT = f"The fair\n\n{LONG}"


def test_articles_in_named_wrappers(spark):
    pages = [
        (f"<body><div class='page has-sidebar'>{ARTICLE}<div class=sidebar><article><p>{LONG}</p></article></div></div></body>", TEXT),
        (f"<body><form id=form1><div>{ARTICLE}</div></form></body>", TEXT),
        (f"<div class='site sidebar-right'><p>{LONG}</p><p>{LONG}</p></div>", f"{LONG}\n\n{LONG}"),
        (f"<body><form><div><p>{LONG}</p><p>{LONG}</p></div></form></body>", f"{LONG}\n\n{LONG}"),
        (f"<div class='nav-open'><div class='entry-content'><p>{LONG}</p></div></div>", LONG),
        (f"{ARTICLE}<div class=comments><article><p>{LONG}</p></article></div><aside><article><p>{LONG}</p></article></aside>", TEXT),
        (f"{ARTICLE}<div class='cookie-notice'><div class=text><p>{LONG}</p></div></div>", TEXT)]
    df = spark.createDataFrame([(i, page) for i, (page, _) in enumerate(pages)], "page_id long, html string")
    assert {r["page_id"]: r["text"] for r in html_text.main_text(df).collect()} == {i: t for i, (_, t) in enumerate(pages)}
