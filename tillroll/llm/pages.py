"""Main text of web pages by tag-path ratios.

Each block of text belongs to a path of tags from the root. Paths that hold long, punctuated blocks carry the article;
menus and notes sit on paths with short, bare ones. The scores are smoothed along the page, so a heading counts with the
paragraphs around it, and the paths over a threshold select the regions of the page to keep. An article element with such
a region is kept whole.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

THRESHOLD = 0.2
# How much more a path counts that leads through an article or main element. Teaser cards are articles too.
ARTICLE_BONUS = 1.5

_MARKUP = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*))")
_QUOTE_OR_END = re.compile(r"""["'>]""")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript iframe template xmp svg math object select".split())
# Elements that never belong to the article, and whole class names, ids and roles that say the same.
_ASIDE = frozenset("head nav header footer aside form fieldset button dialog menu".split()) | _RAW
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies search share sharing sidebar social sponsor sponsored subscribe toolbar "
    "widget ad-banner ad-container ad-slot ad-wrapper comment-form comment-list comments-area comments-section cookie-banner "
    "cookie-bar cookie-consent cookie-notice main-menu main-nav main-navigation nav-menu newsletter-signup page-footer "
    "primary-menu related-articles related-posts search-form share-buttons sharing-buttons site-footer site-header "
    "site-navigation social-links social-share widget-area".split()
)
# Elements that may hold the article whatever they are called: their names describe the page, as in "no-sidebar".
_NEVER_ASIDE = frozenset("html body main article".split())
# A start tag on the left ends an open element on the right.
_ENDS = defaultdict(frozenset) | {
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "td", "th"]),
    "td": frozenset(["td", "th"]),
    "th": frozenset(["td", "th"]),
    "option": frozenset(["option"]),
}
_REGIONS = frozenset("article main section div td body html".split())


@dataclass
class Block:
    path: int  # number of the tags from the root to the block
    region: int
    article: int  # number of the outermost article or main element around it, 0 outside
    story: int  # the same for article elements alone
    text: str


class _Markup:
    """The tags of a page in order. No stretch is read twice, however many tags are left open."""

    def __init__(self, page: str):
        self.page = page
        self.last = {mark: page.rfind(mark) for mark in "\"'>"}

    def _tag_end(self, at: int) -> int:
        """Place after the > that ends a tag, or -1. A > in quotes doesn't end it, but a quote that stays open is no quote."""
        while at <= self.last[">"]:
            mark = _QUOTE_OR_END.search(self.page, at)
            if mark[0] == ">":
                return mark.end()
            at = mark.end()
            if at <= self.last[mark[0]]:
                at = self.page.index(mark[0], at) + 1
        return -1

    def next(self, at: int) -> tuple[int, int, str, str, str] | None:
        """(start, end, "/" if it closes, name, attributes) of the first markup from a place on; comments have no name."""
        while match := _MARKUP.search(self.page, at):
            if match[0] == "<!--":
                end = self.page.find("-->", match.end())
                return match.start(), len(self.page) if end < 0 else end + 3, "", "", ""
            end = self._tag_end(match.end())
            if end > 0:
                return match.start(), end, match[1] or "", match[2] or "", self.page[match.end() : end - 1]
            if match.end() > self.last[">"]:
                return None
            at = match.end()
        return None


def page_blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, without those in menus, forms, scripts and other side matter."""
    blocks: list[Block] = []
    markup = _Markup(page)
    # Open block elements: tag, number of the path, of the region, of the article and of the story, inside side matter.
    stack = [("", 0, 0, 0, 0, False)]
    open_tags: Counter[str] = Counter()
    paths: dict[tuple[int, str], int] = {}
    pieces: list[str] = []
    region = 0

    def flush() -> None:
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            _, path, number, article, story, aside = stack[-1]
            if text and not aside:
                blocks.append(Block(path, number, article, story, text))
            pieces.clear()

    def leave() -> str:
        tag = stack.pop()[0]
        open_tags[tag] -= 1
        return tag

    at = 0
    while found := markup.next(at):
        start, end, closing, tag, attributes = found
        pieces.append(page[at:start])
        at = end
        if not tag:
            continue
        tag = tag.lower()
        if tag in _VOID:
            pieces.append(" ")
            continue
        names = set()
        if not closing and attributes and tag not in _NEVER_ASIDE:
            values = " ".join(m[1] or m[2] or m[3] or "" for m in _NAMES.finditer(attributes))
            names = set(values.lower().replace("_", "-").split())
        aside = not closing and (
            (tag in _ASIDE and not (tag == "header" and stack[-1][4]))  # the header of an article holds its title
            or bool(names & _ASIDE_NAMES)
            or bool(attributes and _HIDDEN.search(attributes))
        )
        if tag in _RAW:
            if not closing and not attributes.rstrip().endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}(?![^\s/>])", re.I).search(page, at)
                at = page.find(">", end.end()) + 1 if end else 0
                at = at or len(page)
            continue
        if tag in _INLINE and not aside and not (closing and stack[-1][0] == tag):
            continue
        flush()
        if closing:
            if open_tags[tag]:
                while leave() != tag:
                    pass
            continue
        if tag not in _INLINE and stack[-1][0] == "p":
            leave()
        while stack[-1][0] in _ENDS[tag]:
            leave()
        _, path, number, article, story, side = stack[-1]
        if tag in _REGIONS and not (article and tag == "td"):  # the tables of an article hold data, not the layout
            region += 1
            number = region
        if tag in ("article", "main"):
            article = article or region
            story = story or (region if tag == "article" else 0)
        open_tags[tag] += 1
        stack.append((tag, paths.setdefault((path, tag), len(paths) + 1), number, article, story, side or aside))
    pieces.append(page[at:])
    flush()
    return blocks


def main_text(page: str, threshold: float = THRESHOLD) -> str:
    """The article of a page, one line per block; empty if the page has none."""
    blocks = page_blocks(page)
    if not blocks:
        return ""
    totals: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(3))
    for b in blocks:
        totals[b.path] += (len(b.text), len(_PUNCTUATION.findall(b.text)), 1)
    # Text and punctuation per block of the path, fused and smoothed over neighbouring blocks of the same article.
    ratio = {path: chars / n * (1 + marks / n) for path, (chars, marks, n) in totals.items()}
    scores = np.array([ratio[b.path] * (ARTICLE_BONUS if b.article else 1) for b in blocks])
    articles = np.array([b.article for b in blocks])
    same = articles[1:] == articles[:-1]
    before, after = scores.copy(), scores.copy()
    before[1:][same] = scores[:-1][same]
    after[:-1][same] = scores[1:][same]
    smooth = 0.25 * before + 0.5 * scores + 0.25 * after
    by_path: dict[int, list[float]] = defaultdict(list)
    for b, score in zip(blocks, smooth, strict=True):
        by_path[b.path].append(score)
    means = {path: np.mean(own) for path, own in by_path.items()}
    least = threshold * max(means.values())
    chosen = {b.region for b in blocks if means[b.path] >= least}
    # Short blocks belong to an article as much as the long ones that gave it away.
    stories = {b.story for b in blocks if b.story and b.region in chosen}
    return "\n".join(b.text for b in blocks if b.region in chosen or b.story in stories)


def extract_text(pages: DataFrame, html_col: str = "html", threshold: float = THRESHOLD) -> DataFrame:
    """The pages with their main text in place of the markup, and its length: columns text and n_chars.

    A page that is null, empty or without an article has an empty text. Columns of these names are replaced.
    """
    kept = pages.drop(*{"text", "n_chars"} - {html_col})
    names = [c for c in kept.columns if c != html_col]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != html_col), "text string, n_chars long"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", threshold) for page in batch[html_col]]
            columns = [*(batch[c] for c in names), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*names, "text", "n_chars"])

    return kept.mapInArrow(run, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
