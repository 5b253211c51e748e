"""Main text of web pages from flat text blocks.

A page is cut into blocks of text at its block-level tags. Each block is
described by its own words and links, by those of the blocks before and after
it, and by what the enclosing elements say of themselves. A decision tree,
trained on the labelled blocks of a few hand-made pages, tells the article's
blocks from the rest.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestgrid.llm.labelled_pages import PAGES
from harvestgrid.session import ship_package

def token_pattern(attributes: str) -> re.Pattern:
    """Comments and declarations, elements whose content isn't markup, tags, text."""
    return re.compile(
        r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|select|title)\b" + attributes
        + r">.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*+>|<(?P<close>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*+)(?P<rest>" + attributes
        + r")>|(?P<text>[^<]++|<)", re.S | re.I)


#: A quoted value may hold ">". After a quote that never closes, a tag ends at the next ">" instead.
QUOTED = token_pattern(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+""")
UNQUOTED = token_pattern("[^>]*+")
MARKUP = re.compile("</?[a-zA-Z]|<[!?]")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
LABELLED = re.compile(r"\bdata-label=\"?(\w+)")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter q "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that an opening tag of the same group ends, as their end tags are optional.
SELF_ENDING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
               "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ARTICLE = frozenset(["article", "main"])
FRAME = frozenset("nav header footer aside form menu button dialog fieldset".split())
#: Words that sites use in class, id and role for what isn't the article.
FRAME_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "dialog disqus footer form header login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo promoted recommended related replies reply respond search share sharing sidebar signup "
    "social sponsor sponsored subscribe subscription tags toolbar widget".split())
ARTICLE_WORDS = frozenset("article content entry main post story text".split())
#: Words for an article's container. It counts even in an element that looks like page frame, but not in one set apart.
CONTAINER_WORDS = ARTICLE_WORDS - {"content", "text"}
#: What is set apart, such as adverts, sidebars and comments, may hold teasers or comments marked up as articles.
APART = frozenset("aside footer nav".split())
APART_WORDS = FRAME_WORDS - frozenset(
    "dialog form header login menu modal nav navbar navigation search toolbar widget".split())
#: A name that starts so tells what an element holds or lacks, not what it is: has-sidebar.
HOLDS = frozenset("has no with without".split())
#: A name of these words alone is that of a wrapper around the page. Its other names tell of the layout.
PAGE_WORDS, WRAPPER_WORDS = frozenset("layout page site".split()), frozenset("container outer wrap wrapper".split())
SPACE = re.compile(r"\s+")
#: context: -1 in the page's frame, 1 in its article, 0 where no element tells.
FEATURES = ("words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after",
            "context")


@dataclass
class Block:
    text: str
    words: int
    linked: int
    frame: bool
    article: bool
    label: str | None

    @property
    def link_density(self) -> float:
        return self.linked / self.words if self.words else 0.0


def attitude(name: str, attributes: str, outermost: bool) -> tuple[bool, bool, bool, bool]:
    """Whether an element presents itself as page frame, as set apart, as
    article, and as an article's container."""
    names = [[word for word in re.split(r"[^a-z]+", one) if word]
             for groups in NAMED.findall(attributes) for one in "".join(groups).lower().split()]
    says = {word for words in names if words and words[0] not in HOLDS for word in words}
    wraps_page = any(PAGE_WORDS & set(words) and set(words) <= PAGE_WORDS | WRAPPER_WORDS for words in names)
    wraps_page = wraps_page or name in ("body", "html", "article", "main")
    harmless = {"header"} if says & ARTICLE_WORDS else set()
    is_frame = name in FRAME
    if name == "form" and outermost:  # some sites put the whole page into one form
        is_frame = False
        harmless.add("form")
    named_frame = not wraps_page and bool(says & FRAME_WORDS - harmless)
    apart = name in APART or named_frame and bool(says & APART_WORDS)
    container = name in ARTICLE or bool(says & CONTAINER_WORDS) and not named_frame and not is_frame
    return named_frame or is_frame, apart, name in ARTICLE or bool(says & ARTICLE_WORDS), container


def tokens_of(page: str) -> Iterator[tuple[str | None, str, str, str]]:
    """(text, slash, name, attributes) of the page's texts and tags. A tag that
    has no end is searched once, so the time is linear in the page."""
    at = 0
    for pattern in (QUOTED, UNQUOTED):
        for token in pattern.finditer(page, at):
            if token["text"] == "<" and MARKUP.match(page, token.start()):
                at = token.start()
                break
            if token["text"] or token["name"]:
                yield token["text"], token["close"], token["name"], token["rest"]
        else:
            return
    yield page[at:], "", "", ""  # no ">" follows


def blocks_of(page: str) -> list[Block]:
    """The page's blocks of text in order. Tags may be unclosed or misnested."""
    blocks: list[Block] = []
    parts: list[tuple[str, bool]] = []
    # name, frame, set apart, article and label of the open elements; a header inside an article belongs to it
    open_elements: list[tuple[str, bool, bool, bool, str | None]] = [("", False, False, False, None)]
    places: dict[str, list[int]] = defaultdict(list)  # of the open elements, by name
    solid = [0]  # places of those that aren't inline

    def end_block() -> None:
        text = SPACE.sub(" ", html.unescape("".join(t for t, _ in parts))).strip()
        if text:
            linked = sum(len(html.unescape(t).split()) for t, in_link in parts if in_link)
            _, frame, _, article, label = open_elements[-1]
            blocks.append(Block(text, len(text.split()), linked, frame, article, label))
        parts.clear()

    def leave(at: int) -> None:
        while len(open_elements) > at:
            name = open_elements.pop()[0]
            places[name].pop()
            if name not in INLINE:
                solid.pop()

    for text, close, name, rest in tokens_of(page):
        if text:
            parts.append((text, bool(places["a"])))
            continue
        name = name.lower()
        if name not in INLINE:
            end_block()
        elif name == "br":
            parts.append((" ", False))
        if close:
            if places[name] and (name not in INLINE or solid[-1] < places[name][-1]):
                leave(places[name][-1])
            continue
        if name in VOID or rest.endswith("/") and name not in INLINE:
            continue
        ends = SELF_ENDING.get(name, ())
        while len(open_elements) > 1 and (open_elements[-1][0] in ends or name not in INLINE and open_elements[-1][0] in INLINE):
            leave(len(open_elements) - 1)
        outer, frame, apart, article, label = open_elements[-1]
        is_frame, is_apart, is_article, container = attitude(name, rest, outer in ("", "body", "html"))
        if name == "header" and article and not frame:
            is_frame = False
        if name == "main" or container and not apart:
            frame = apart = False  # wrappers around it may be named after what else they hold
        given = LABELLED.search(rest)
        open_elements.append((name, frame or is_frame, apart or is_apart, article or is_article, given[1] if given else label))
        places[name].append(len(open_elements) - 1)
        if name not in INLINE:
            solid.append(len(open_elements) - 1)
    end_block()
    return blocks


def features_of(blocks: list[Block]) -> list[tuple[float, ...]]:
    edge = Block("", 0, 0, False, False, None)
    around = [edge, *blocks, edge]
    return [(b.words, b.link_density, before.words, before.link_density, after.words, after.link_density,
             -1.0 if b.frame else float(b.article)) for before, b, after in zip(around, blocks, around[2:])]


def train_tree(spark: SparkSession) -> tuple | bool:
    """A tree over the features: (feature, threshold, at most, above), or the decision."""
    rows = []
    for page in PAGES:
        blocks = blocks_of(page)
        rows += [(float(b.label == "text"), Vectors.dense(x)) for b, x in zip(blocks, features_of(blocks)) if b.label]
    model = DecisionTreeClassifier(maxDepth=6, minInstancesPerNode=2, seed=1).fit(
        spark.createDataFrame(rows, ["label", "features"]))
    return read_tree(model.toDebugString)


def read_tree(described: str) -> tuple | bool:
    """The tree in the printed rules of a fitted model."""
    lines = iter(line.strip() for line in described.splitlines()[1:] if line.strip())

    def node() -> tuple | bool:
        line = next(lines)
        if line.startswith("Predict:"):
            return float(line.split(":")[1]) > 0.5
        feature, threshold = re.match(r"If \(feature (\d+) <= ([-0-9.eE]+)\)", line).groups()
        at_most = node()
        next(lines)  # the matching Else
        return int(feature), float(threshold), at_most, node()

    return node()


def decide(tree: tuple | bool, x: tuple[float, ...]) -> bool:
    while not isinstance(tree, bool):
        feature, threshold, at_most, above = tree
        tree = at_most if x[feature] <= threshold else above
    return tree


def main_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``pages`` with ``out_col``: the article's blocks, joined by blank lines.

    Character references are decoded and white space within a block is one
    space. A page without an article, an empty or a null one gives an empty
    text. The whole page is read, and no block of the article is cut.
    """
    ship_package(pages.sparkSession)
    tree = train_tree(pages.sparkSession)
    pages = pages.drop(out_col)
    at = pages.columns.index(html_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in batch.column(at):
                blocks = blocks_of(page.as_py() or "")
                texts.append("\n\n".join(b.text for b, x in zip(blocks, features_of(blocks)) if decide(tree, x)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, out_col])

    return pages.mapInArrow(run, pages.select("*", F.lit("").alias(out_col)).schema)
