"""Main text of web pages by a maximum-scoring subsequence.

A page is a sequence of words and tags.  Words score positive and tags negative, and one linear
scan finds the contiguous stretch with the highest total: the content.  Weights are the
log-odds of being inside the content, counted by Spark over all pages that label it themselves
with one ``<article>`` or ``<main>`` element; they then also serve pages without such a label.

The text of elements that are never content (menus, headers, footers, sidebars, forms, scripts,
adverts, notices, comments) is left out, also inside the stretch.  A class or id alone does not
condemn an element that holds the labelled content or, unless it names reader comments, most of the
page's words: ``content has-sidebar`` is no sidebar.

Defined results for odd rows: null and empty pages and pages without words give an empty text;
unclosed elements end where the page does, except those that would be left out, of which only
the tag counts; without labelled pages all tags weigh the same.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendlens.llm.frames import append_columns, bare
from attendlens.llm.wordarrays import text_slices

#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that are never content.
LEFT_OUT = frozenset("aside button canvas dialog embed footer form head iframe input label menu nav noscript object select svg template textarea title".split())
#: Other elements that may stand in content.
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var video audio picture source wbr".split())
#: Words in the class, id or role of elements that are not content.
HINTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|disqus|footer|masthead|menu|nav|navbar|navigation|newsletter|"
    r"notice|popup|promo|promoted|related|replies|search|share|sharing|sidebar|social|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
#: Hints that hold however long the element is.
COMMENT_HINTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies)(?:$|[\s_-])", re.I)
_RAW = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I)
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[/!?a-zA-Z][^>]*>")
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORD, OTHER = "word", "other"
#: Weight of the tags that label content, so that a stretch hardly ever crosses them.
LABEL_WEIGHT = -100.0


class Page:
    """Texts and tags of a page in order.  Text k stands before tag k."""

    def __init__(self, source: str | None):
        source = _RAW.sub("", source or "")
        self.texts, self.names, self.closing = [], [], []
        opened: dict[str, list[int]] = {}
        partner, unwanted, hinted, at = {}, [], {}, 0
        for number, tag in enumerate(_TAG.finditer(source)):
            self.texts.append(source[at : tag.start()])
            at = tag.end()
            name = (tag[2] or OTHER).lower()
            self.names.append(name)
            self.closing.append(bool(tag[1]))
            if not tag[1]:
                opened.setdefault(name, []).append(number)
                named = " ".join(part for found in _NAMED.findall(tag[3] or "") for part in found)
                if name in LEFT_OUT or (name == "header" and not opened.get("article")):
                    unwanted.append(number)
                elif name not in ("body", "html", "article", "main") and HINTS.search(named):
                    hinted[number] = named
            elif opened.get(name):
                partner[opened[name].pop()] = number
        self.texts.append(source[at:])
        self.content = self._labelled(partner)
        self.left_out = np.zeros(len(self.texts), bool)
        for first in unwanted:
            self.left_out[first + 1 : partner.get(first, first) + 1] = True
        if hinted:
            words = np.array([len(text.split()) for text in self.texts]) * ~self.left_out
            until, labelled = np.concatenate([[0], np.cumsum(words)]), self.content or (-1, -1)
            for first, named in hinted.items():
                last = partner.get(first, first)
                most = 2 * (until[last + 1] - until[first + 1]) > until[-1] and not COMMENT_HINTS.search(named)
                if not (most or first < labelled[0] <= labelled[1] <= last):
                    self.left_out[first + 1 : last + 1] = True

    def _labelled(self, partner: dict[int, int]) -> tuple[int, int] | None:
        """First and last text of the page's only article or main element."""
        for name in ("article", "main"):
            found = [(a + 1, b) for a, b in partner.items() if self.names[a] == name]
            if len(found) == 1:
                return found[0]
        return None

    def features(self) -> Iterator[tuple[str, int, int]]:
        """(feature, number, text or tag place) in page order, without what is inside left-out
        elements: an advert between two paragraphs does not part them."""
        for place, text in enumerate(self.texts):
            words = 0 if self.left_out[place] else len(text.split())
            if words:
                yield WORD, words, place
            if place < len(self.names) and not (self.left_out[place] and self.left_out[place + 1]):
                name = self.names[place]
                yield (name if name in BLOCKS or name in LEFT_OUT or name in INLINE else OTHER), 1, place

    def text(self, weights: dict[str, float]) -> str:
        """Text of the best-scoring stretch: blocks in page order, one a line."""
        best = total = 0.0
        start, span = 0, None
        for feature, number, place in self.features():
            if total <= 0:
                total, start = 0.0, place
            total += number * weights.get(feature, weights[OTHER])
            if total > best and feature == WORD:
                best, span = total, (start, place)
        if span is None:
            return ""
        blocks = [[]]
        for place in range(span[0], span[1] + 1):
            if place > span[0] and self.names[place - 1] in BLOCKS:
                blocks.append([])
            elif place > span[0] and self.names[place - 1] == "br":
                blocks[-1].append(" ")
            if not self.left_out[place]:
                blocks[-1].append(self.texts[place])
        lines = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
        return "\n".join(filter(None, lines))


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    inside, outside = Counter(), Counter()
    for part in text_slices(batches, "html"):
        for source in part.column("html").to_pylist():
            page = Page(source)
            if page.content:
                first, last = page.content
                for feature, number, place in page.features():
                    (inside if first <= place <= last else outside)[feature] += number
    names = sorted(inside | outside)
    yield pa.RecordBatch.from_pydict({"feature": pa.array(names, pa.string()), "inside": pa.array([inside[x] for x in names], pa.int64()), "outside": pa.array([outside[x] for x in names], pa.int64())})


def fit_weights(pages: DataFrame) -> dict[str, float]:
    """Weights of words and tags from all labelled ``pages`` (html): a word scores 1, tags score
    between -10 and -0.1, those that label content ``LABEL_WEIGHT``."""
    counted = bare(pages, "html").mapInArrow(_count_features, "feature string, inside long, outside long")
    # As many rows as there are elements in the lists above.
    rows = counted.groupBy("feature").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect()
    odds = {row["feature"]: float(np.log((row["inside"] + 1) / (row["outside"] + 1))) for row in rows}
    word = max(odds.get(WORD, 1.0), 1.0)
    weights = {name: min(-0.1, max(-10.0, value / word)) for name, value in odds.items() if name != WORD}
    return {OTHER: -1.0} | weights | {WORD: 1.0, "article": LABEL_WEIGHT, "main": LABEL_WEIGHT}


def extract_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Add the main ``text`` to ``pages`` (html)."""

    def extract(part: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"text": pa.array([Page(x).text(weights) for x in part.column("html").to_pylist()], pa.string())}

    return append_columns(pages, extract, {"text": "string"}, text="html")
