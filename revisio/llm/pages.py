"""Main text of web pages: flat text blocks, classified by a small decision tree.

A page becomes a list of text blocks. Each is described by its number of words, the share
of them inside links, the same of its two neighbours, and where it stands: inside elements
that announce menus, notices or comments, and inside or outside the element that
announces the article. A decision tree trained on a small labelled table says which
blocks are main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisio.tables import load

# Elements whose content is never text of the page.
SILENT = "script|style|noscript|template|title|textarea|select|button|svg|iframe|object|canvas"
# What stands between a tag's name and its end. A quote opens a value only after an equals sign;
# elsewhere it is a letter like others. Nothing here is ever read twice, however broken the page.
ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z)|))*+"
# A self-closed svg is empty; HTML ignores the slash in the other silent elements. What is never
# closed ends with the page.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/>]){ATTRIBUTES}(?<=/)>"
    rf"|<({SILENT})(?=[\s/>]){ATTRIBUTES}(?:>.*?(?:</\1(?=[\s/>]){ATTRIBUTES}(?:>|\Z)|\Z)|\Z)"
    rf"|<(?:[!?]|/(?![a-z]))[^>]*+(?:>|\Z)|<(/?)([a-z][^\s/>]*+)({ATTRIBUTES})(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark math q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# Parts of a formula, which stands in its sentence with a space between its parts.
FORMULA = frozenset(
    "annotation annotation-xml maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts "
    "mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
CONTAINERS = frozenset(
    "address article aside blockquote details dialog div dl figure footer form header main menu nav ol section table ul".split()
)
NOISY_ELEMENTS = frozenset("nav footer aside menu dialog".split())
BODY_ELEMENTS = frozenset(("article", "main"))
NOISY_NAMES = frozenset(
    "ad ads adv advert advertisement advertising adslot banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr hidden login masthead menu modal nav navbar navigation newsletter notice overlay pagination "
    "popup promo promoted promotion recommended related replies reply respond share sharing sidebar signup skip social "
    "sponsor sponsored subscribe subscription toolbar widget".split()
)
# Names that also begin or end those of topics ("share-price", "social-policy"). In a compound they
# count only beside other noisy names and words for places and parts of a page.
TOPICAL = frozenset(
    "banner comment hidden login menu navigation notice overlay promotion recommended related reply respond share sharing "
    "skip social subscription".split()
)
PLACES = frozenset(
    "area article articles bar block body bottom box btn button buttons center col column container content desktop entry "
    "fixed form global group header icon icons inner item items js left link links list main message mobile module outer "
    "page panel popup post posts primary region right row secondary section site sticky story stories text title to top "
    "ul wrap wrapper".split()
)
# Of the noisy names, those of sections that may hold article elements of their own, of advertisements, and of notices.
THREADS = frozenset("comment comments disqus recommended related replies reply respond".split())
ADVERTS = frozenset("ad ads advert advertisement advertising promo promoted promotion sponsor sponsored".split())
NOTICES = frozenset("consent cookie cookies gdpr login modal newsletter notice overlay popup signup subscribe subscription".split())
# Names that tell the topic or the state of a post: "category-cookies", "tag-navigation", "comments-open".
TOPIC = re.compile(r"(?:post[-_])?(?:category|tag)[-_]|comments?-(?:open|closed)$")
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
UNSEEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)

# Labelled blocks of everyday pages: words, share in links, both of the block before and of
# the block after, open elements that announce noise, place (1 inside the article, -1
# outside it, 0 on a page that marks none), and whether the block is main text.
LABELLED = """
   1 1.0    0 0.0    1 1.0  1  0  0
   2 1.0    2 1.0    1 1.0  1 -1  0
   5 1.0    3 1.0   12 0.0  1 -1  0
   9 0.0    1 1.0   10 0.0  1 -1  0
  45 0.0    2 1.0    8 0.0  1 -1  0
  60 0.0   14 0.0   52 0.0  1  0  0
  30 0.1   80 0.0   25 0.0  1  1  0
  18 0.0   90 0.0    0 0.0  1 -1  0
  12 0.3  120 0.0    0 0.0  1  0  0
   7 0.0   55 0.0   22 0.0  2  1  0
  80 0.0   70 0.0   65 0.0  2  1  0
   3 0.0  100 0.0    4 1.0  1  1  0
   8 0.0    0 0.0   70 0.0  0  1  1
   1 0.0   90 0.0    2 0.0  0  1  1
   2 0.0    1 0.0   80 0.0  0  1  1
  70 0.0    8 0.0   95 0.1  0  1  1
 140 0.1   60 0.0    1 0.0  0  1  1
  25 0.5   80 0.0   60 0.0  0  1  1
   4 1.0   90 0.0   75 0.0  0  1  1
   1 0.0    0 0.0    0 0.0  0  1  1
 600 0.0   10 0.0   12 0.0  0  1  1
   9 0.0    4 1.0   30 0.0  0  1  1
  35 0.0    6 1.0    3 1.0  0  1  1
   3 0.0   12 0.9    0 0.0  0  1  1
   6 1.0    5 1.0    7 1.0  0  1  1
  15 0.4    0 0.0    5 1.0  0  1  1
   2 1.0   40 0.5    2 1.0  0  1  1
   3 0.0    5 1.0   20 0.0  0  1  1
   1 0.0    2 1.0    0 0.0  0  1  1
   4 0.0    1 1.0    2 1.0  0  1  1
   6 0.0    3 1.0    9 0.0  0 -1  0
  20 0.0    5 1.0   70 0.0  0 -1  0
  50 0.0    2 1.0   11 0.0  0 -1  0
  90 0.0   90 0.0    6 0.0  0 -1  0
   4 1.0   60 0.0    3 1.0  0 -1  0
   3 1.0    2 1.0    4 1.0  0  0  0
   2 1.0    0 0.0    2 1.0  0  0  0
  12 0.9    3 1.0   10 0.9  0  0  0
  25 0.8   20 0.7   30 0.9  0  0  0
   4 0.0    2 1.0    3 1.0  0  0  0
   5 0.2    4 1.0    0 0.0  0  0  0
   3 0.0    0 0.0    3 0.0  0  0  0
   7 0.0    2 1.0   60 0.0  0  0  1
   5 0.0   80 0.0   90 0.0  0  0  1
   3 0.0   45 0.0   70 0.0  0  0  1
  40 0.0    6 0.0   55 0.0  0  0  1
  85 0.1   40 0.0   70 0.0  0  0  1
 120 0.0    3 1.0    2 1.0  0  0  1
  16 0.0   60 0.0    2 1.0  0  0  1
  22 0.2   18 0.0   35 0.1  0  0  1
 300 0.0    0 0.0    0 0.0  0  0  1
  40 0.0    0 0.0    3 0.0  0  0  1
  28 0.0    0 0.0   30 0.0  0  0  1
  65 0.0    8 1.0    0 0.0  0  0  1
  30 0.3    2 1.0    4 1.0  0  0  1
  18 0.0    3 1.0    5 0.0  0  0  1
  50 0.1   12 0.9   12 0.9  0  0  1
  14 0.6   10 0.8   12 0.7  0  0  0
  35 0.9    0 0.0   60 0.0  0  0  0
   2 1.0   50 0.0    3 1.0  0  0  0
   6 0.9   70 0.0    0 0.0  0  0  0
 100 0.0    0 0.0   40 0.0  0 -1  0
  25 0.0    0 0.0    8 0.0  0 -1  0
   5 0.0   30 0.0    0 0.0  0 -1  0
 150 0.0   12 0.0    5 1.0  0 -1  0
"""


def grow(rows: np.ndarray, labels: np.ndarray) -> tuple | bool:
    """A decision tree of ``(feature, threshold, below, above)``, split by least Gini impurity."""
    if labels.all() or not labels.any():
        return bool(labels[0])
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            above = rows[:, feature] > threshold
            impurity = sum(p.sum() * (1 - p.mean()) for p in (labels[above], labels[~above]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, float(threshold), above)
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, feature, threshold, above = best
    return feature, threshold, grow(rows[~above], labels[~above]), grow(rows[above], labels[above])


@cache
def block_tree() -> tuple | bool:
    """The tree trained on the labelled blocks."""
    table = np.array([[float(x) for x in line.split()] for line in LABELLED.strip().splitlines()])
    order = [6, 7, 0, 1, 2, 3, 4, 5]
    return grow(table[:, order], table[:, 8] == 1)


def is_main_text(features: tuple, tree: tuple | bool) -> bool:
    while not isinstance(tree, bool):
        feature, threshold, below, above = tree
        tree = above if features[feature] > threshold else below
    return tree


def noisy_names(attributes: str) -> set[str]:
    """The parts of an element's class, id and role that announce anything but main text."""
    found: set[str] = set()
    for names in NAMED.findall(attributes):
        for name in "".join(names).lower().split():
            parts = re.split(r"[-_:]+", name)
            if parts[0] not in ("has", "with", "no", "overflow") and not TOPIC.match(name):
                noisy = NOISY_NAMES.intersection(parts)
                plain = all(part in NOISY_NAMES or part in PLACES or not part.isalpha() for part in parts)
                found |= noisy if plain else noisy - TOPICAL
    return found


class Suspect:
    """An element that is noise by its names, or as a form, unless it holds the page's text.

    ``outer`` is the number of the next such element around it, -1 if there is none.
    """

    def __init__(self, tag: str, names: set[str], outer: int):
        self.form = tag == "form"
        self.names = names
        self.outer = outer
        self.has_article = self.has_title = False
        self.blocks = 0


def page_wrappers(blocks: list[tuple], suspects: list[Suspect]) -> set[int]:
    """The suspects that hold most of the page's unlinked words, and so are no noise.

    Only suspects around an article element come into question, and, unless they are named
    like notices, forms and what holds the title or all text. Comments and related articles
    can be longer than the article; they count only where there is no other text.
    """
    for _, _, _, within, _ in blocks:
        if within >= 0:
            suspects[within].blocks += 1
    for suspect in reversed(suspects):
        if suspect.outer >= 0:
            around = suspects[suspect.outer]
            around.has_article |= suspect.has_article
            around.has_title |= suspect.has_title
            around.blocks += suspect.blocks

    def in_question(suspect: Suspect) -> bool:
        if suspect.has_article:
            return True
        if not suspect.names.isdisjoint(THREADS | NOTICES):
            return False
        return suspect.form or suspect.has_title or suspect.blocks == len(blocks)

    asked = [in_question(suspect) for suspect in suspects]
    for never in (THREADS, frozenset()):
        # Open are those in question whose outer ones are so, too.
        opened: list[bool] = []
        for suspect, question in zip(suspects, asked, strict=True):
            outer_open = suspect.outer < 0 or opened[suspect.outer]
            opened.append(question and never.isdisjoint(suspect.names) and outer_open)
        held = [0.0] * len(suspects)
        total = 0.0
        for text, links, noise, within, _ in blocks:
            if not noise and (within < 0 or opened[within]):
                words = len(text.split()) * (1 - links)
                total += words
                if within >= 0:
                    held[within] += words
        for i in range(len(suspects) - 1, -1, -1):
            if suspects[i].outer >= 0:
                held[suspects[i].outer] += held[i]
        if total:
            return {i for i, words in enumerate(held) if 2 * words > total}
    return set()


def text_blocks(page: str) -> list[tuple[str, float, int, int, bool]]:
    """Text, share of words in links, open noisy elements and open article elements of each block; whether it is a title."""
    blocks: list[tuple[str, float, int, int, int]] = []
    titles: set[int] = set()
    opened: list[tuple[str, bool, bool, bool]] = []
    suspects: list[Suspect] = []
    within = -1
    still_open: Counter[str] = Counter()
    parts: list[str] = []
    linked: list[str] = []
    in_link = False
    noise = body = 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            in_links = len(html.unescape(" ".join(linked)).split())
            blocks.append((text, min(1.0, in_links / len(text.split())), noise, within, body))
        parts.clear()
        linked.clear()

    at = 0
    for found in MARKUP.finditer(page):
        if found.start() > at:
            parts.append(page[at : found.start()])
            if in_link:
                linked.append(parts[-1])
        at = found.end()
        closing, tag, attributes = found.group(2), found.group(3), found.group(4)
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not closing
        elif tag == "br" or (tag in FORMULA and not closing):
            parts.append(" ")
        elif tag not in INLINE and tag not in FORMULA:
            before = len(blocks)
            close_block()
            if tag == "h1" and closing:
                titles.update(range(before, len(blocks)))
            if tag == "h1" and not noise and within >= 0:
                suspects[within].has_title = True
            if tag not in CONTAINERS:
                continue
            if not closing:
                article = tag in BODY_ELEMENTS
                # The header of a page is noise, that of an article holds its title.
                noisy = tag in NOISY_ELEMENTS or bool(UNSEEN.search(attributes)) or (tag == "header" and not body)
                names = noisy_names(attributes) if attributes and not noisy else set()
                if article:
                    names &= THREADS | ADVERTS
                suspect = not noisy and (tag == "form" or bool(names))
                if suspect:
                    suspects.append(Suspect(tag, names, within))
                    within = len(suspects) - 1
                opened.append((tag, noisy, suspect, article))
                still_open[tag] += 1
                noise, body = noise + noisy, body + article
                if article and not noise and within >= 0:
                    suspects[within].has_article = True
            elif still_open[tag]:
                while True:
                    name, noisy, suspect, article = opened.pop()
                    still_open[name] -= 1
                    noise, body = noise - noisy, body - article
                    within = suspects[within].outer if suspect else within
                    if name == tag:
                        break
    parts.append(page[at:])
    close_block()
    wrappers = page_wrappers(blocks, suspects) if suspects else set()
    # Noise around each suspect, itself included; the last entry stands for "in none".
    around = [0] * (len(suspects) + 1)
    for i, suspect in enumerate(suspects):
        around[i] = (i not in wrappers) + (around[suspect.outer] if suspect.outer >= 0 else 0)
    return [
        (text, links, noise + around[within], body, i in titles) for i, (text, links, noise, within, body) in enumerate(blocks)
    ]


def is_marked(blocks: list[tuple], sizes: list[tuple], tree: tuple | bool) -> bool:
    """Whether article elements hold the page's text: no less than the long texts outside them.

    Short cards of other pages are often article elements too, next to a text in plain ones.
    """
    inside = outside = 0.0
    found = False
    for i, (_, _, noise, body, _) in enumerate(blocks):
        words, links = sizes[i + 1]
        if noise:
            continue
        if body:
            found = True
            inside += words * (1 - links)
        elif is_main_text((0, 0, words, links, *sizes[i], *sizes[i + 2]), tree):
            outside += words * (1 - links)
    return found and inside >= outside


def main_text(page: str | None, tree: tuple | bool) -> str:
    """The main text of one page, its blocks separated by an empty line."""
    blocks = text_blocks(page or "")
    sizes = [(0, 0.0), *((len(text.split()), links) for text, links, *_ in blocks), (0, 0.0)]
    marked = is_marked(blocks, sizes, tree)
    kept = []
    for i, (text, _, noise, body, title) in enumerate(blocks):
        # Where nothing marks the article, its title still does so for itself.
        place = (1 if body else -1) if marked else int(title)
        if is_main_text((noise, place, *sizes[i + 1], *sizes[i], *sizes[i + 2]), tree):
            kept.append(text)
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of the whole ``html``.

    Null, empty and unreadable pages give an empty text. Markup that is never closed ends
    with the page. All other columns are kept, but for an earlier ``text``.
    """
    tree = block_tree()

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p.as_py(), tree) for p in batch.column("html")]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    pages = pages.drop("text")
    return pages.mapInArrow(extracted, pages.withColumn("text", F.lit("")).schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = load(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
