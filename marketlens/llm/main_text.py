"""Extract the main text of web pages.

A page becomes a flat list of text blocks.  A decision tree decides for each
block whether it belongs to the article, from its word count and link density,
those of its neighbours and the kind of element around it.  The tree is trained
on the small labelled table below and runs as a column expression.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = ("aside", "article", "heading", "words", "links", "words_before", "links_before", "words_after", "links_after")

#: Labelled text blocks: 1 for article text, then the features above.  ``aside``
#: marks blocks inside menus, footers, forms and the like, ``article`` those
#: inside an article or main element; ``links`` are shares of linked words.
#: A block without neighbours here is labelled alike beside any of ``NEIGHBOURS``.
LABELLED_BLOCKS = """
0  1 0 0   1 1.0
0  1 0 0   3 1.0
0  1 0 0   9 0.0
0  1 0 0  40 0.1
0  1 0 0 150 0.0
0  1 0 1   3 0.0
0  1 1 0   4 0.5
0  1 1 0  25 0.0
0  1 1 0  90 0.0
0  1 1 1   2 0.0
1  0 1 1   2 0.0
1  0 1 1   9 0.0
1  0 1 0   1 0.0
1  0 1 0   6 0.0
1  0 1 0  15 0.3
1  0 1 0  35 0.0
1  0 1 0  90 0.1
1  0 1 0 400 0.0
0  0 1 0   2 1.0
0  0 1 0   8 0.9
1  0 0 0  30 0.0
1  0 0 0  45 0.2
1  0 0 0  90 0.1
1  0 0 0 400 0.0
0  0 0 0   1 1.0
0  0 0 0   6 0.8
0  0 0 0  25 0.9
0  0 0 0   6 0.0   2 1.0   2 1.0
0  0 0 0   4 0.0   9 0.0   9 0.0
0  0 0 0   7 0.0   9 0.0   0 0.0
0  0 0 0   9 0.0   2 1.0   9 0.0
0  0 0 0   8 0.1   9 0.0   2 1.0
0  0 0 0   5 0.0  60 0.0   0 0.0
0  0 0 0   6 0.0  60 0.0   2 1.0
0  0 0 0   6 0.0   2 1.0  60 0.0
1  0 0 0   9 0.0  60 0.0  60 0.0
1  0 0 0  12 0.0  45 0.0  30 0.0
1  0 0 1   7 0.0   2 1.0  60 0.0
1  0 0 1   3 0.0  60 0.0  60 0.0
1  0 0 1   5 0.0   9 0.0  45 0.0
0  0 0 1   2 0.0   9 0.0   2 1.0
0  0 0 1   3 0.0  60 0.0   2 1.0
"""

#: Words and link density of what may stand beside a block: nothing, a link, a short text, a paragraph.
NEIGHBOURS = ((0, 0.0), (2, 1.0), (9, 0.0), (60, 0.0))

# A quote opens a value only right after an equals sign.
_PIECES = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|title|svg|iframe|select|textarea)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?)*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)

#: Elements that run within a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in class, id or role, that mark what is not the article.
ASIDE_TAGS = frozenset("nav aside footer form button dialog menu".split())
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                        "consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter "
                        "notice notices popup promo promoted related replies reply respond share sharing sidebar signup "
                        "social sponsor sponsored subscribe toolbar widget".split())
ARTICLE_TAGS = frozenset(("article", "main"))
#: Marks that an article inside does not lift: those of elements that never hold
#: the main article, and, once article text has come, of replies and teasers.
FIRM_TAGS = frozenset("nav aside footer dialog menu".split())
FIRM_NAMES = frozenset("comment comments disqus related replies reply respond".split())
#: Elements that hold blocks, and so decide what is inside what.
HOLDERS = ASIDE_TAGS | ARTICLE_TAGS | frozenset("body div section header ul ol dl table td figure details fieldset".split())

_BLOCKS = "array<struct<text:string,aside:double,article:double,heading:double,words:double,links:double>>"


def text_blocks(page: str | None) -> list[tuple]:
    """The blocks of a page in order: text, aside, article, heading, words, share of linked words."""
    page = page or ""
    blocks: list[tuple] = []
    parts: list[str] = []
    inside: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, how firmly aside, article
    linked, link, heading, begun = 0, False, False, False

    def end_block() -> None:
        nonlocal linked, begun
        words = html.unescape("".join(parts)).split()
        if words:
            _, aside, article = inside[-1]
            begun = begun or article and not aside
            blocks.append((" ".join(words), float(aside > 0), float(article), float(heading), float(len(words)),
                           min(1.0, linked / len(words))))
        parts.clear()
        linked = 0

    at = 0
    for piece in _PIECES.finditer(page):
        text = page[at:piece.start()]
        at = piece.end()
        parts.append(text)
        linked += len(text.split()) if link else 0
        tag = (piece["tag"] or "").lower()
        if not tag or tag in INLINE:
            if tag == "a":
                link = not piece["close"]
            elif tag in ("br", "img"):
                parts.append(" ")
            continue
        end_block()
        if tag[0] == "h" and tag[1:].isdigit():
            heading = not piece["close"]
        if tag not in HOLDERS:
            continue
        heading = link = False
        if piece["close"]:
            opened = [k for k, x in enumerate(inside) if x[0] == tag]
            if opened:
                del inside[opened[-1]:]
        elif tag not in VOID:
            _, aside, article = inside[-1]
            names = re.split(r"[^a-z]+", " ".join(_NAMED.findall(piece["rest"])).lower())
            if tag in FIRM_TAGS:
                aside = 3
            elif tag != "body" and not FIRM_NAMES.isdisjoint(names):
                aside = max(aside, 2)
            elif tag in ASIDE_TAGS or tag == "header" and not article or tag != "body" and not ASIDE_NAMES.isdisjoint(names):
                aside = max(aside, 1)
            if tag in ARTICLE_TAGS and aside < (2 if begun else 3):
                aside = 0
            inside.append((tag, aside, article or tag in ARTICLE_TAGS))
    parts.append(page[at:])
    end_block()
    return blocks


def article_rule(spark: SparkSession):
    """Train the tree; return it as a function from the features' columns to a condition."""
    table = []
    for line in LABELLED_BLOCKS.strip().splitlines():
        label, *features = map(float, line.split())
        beside = [()] if len(features) == len(FEATURES) else [a + b for a in NEIGHBOURS for b in NEIGHBOURS]
        table += [(label, Vectors.dense([*features, *x])) for x in beside]
    rows = spark.createDataFrame(table, ["label", "features"])
    model = DecisionTreeClassifier(maxDepth=6, maxBins=64, minInstancesPerNode=1, seed=1).fit(rows.coalesce(1))

    def rule(node, features: dict[str, Column]) -> Column:
        if not node.subtreeDepth():
            return F.lit(node.prediction() == 1.0)
        value = features[FEATURES[node.split().featureIndex()]]
        return F.when(value <= node.split().threshold(), rule(node.leftChild(), features)).otherwise(rule(node.rightChild(), features))

    root = model._java_obj.rootNode()
    return lambda features: rule(root, features)


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page (``page_id, url, html``).

    Article blocks stand in page order, parted by an empty line.  A null or
    empty page, or one without article text, gives an empty text.  Broken
    markup ends with the page; unclosed elements end with what holds them.
    """

    @F.pandas_udf(_BLOCKS)
    def blocks(column: pd.Series) -> pd.Series:
        return column.map(text_blocks)

    rule = article_rule(pages.sparkSession)

    def in_article(block: Column, i: Column) -> Column:
        before, after = F.get("blocks", i - 1), F.get("blocks", i + 1)
        beside = {f"{name}_{side}": F.coalesce(other[name], F.lit(0.0))
                  for side, other in (("before", before), ("after", after)) for name in ("words", "links")}
        return rule({name: block[name] for name in FEATURES[:5]} | beside)

    text = F.array_join(F.filter("blocks", in_article)["text"], "\n\n")
    return (pages.select("page_id", "url", blocks(F.coalesce("html", F.lit(""))).alias("blocks"))
            .select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long")))
