"""Main text of web pages by tag-path ratios.

Every piece of text on a page belongs to a path of tags from the root to its
element. Text length and punctuation are summed per path and set against the
path's tags and links; neighbouring paths (those of one container) are smoothed
and fused, and the text of paths above a threshold is the page's content. Elements
that are page furniture by their tag never take part. Class names are only a
hint, as layouts carry them too, so they lower a path's score.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.frames import slices

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[a-zA-Z/!?][^>]*(?:>|\Z)|(?P<text>[^<]+|<)",
    re.S,
)
PUNCTUATION = re.compile(r"[.,;:!?。，！？]")
CLASS_OR_ID = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
RAW = frozenset("script style textarea title noscript template iframe svg math xmp".split())
FURNITURE = frozenset("head nav footer aside button select dialog menu option".split())
HEAD_PARTS = frozenset("head title base link meta script style noscript template".split())
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disclaimer|disqus|footer|masthead|menu|modal"
    r"|nav\w*|newsletter|notice|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe"
    r"|toolbar|widget|complementary|contentinfo|navigation)(?:$|[\s_-])",
    re.I,
)
CONTENT = frozenset(("main", "article"))
PROSE = frozenset("p h1 h2 h3 h4 h5 h6".split())
# Stands in a path between a tag and its names, if these are like furniture.
NAMED = " "
NAMED_SHARE = 0.02
# Tags whose start ends an open element of the same kind.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}


class Place:
    """A tag path: its last label and the path before it. Equal paths are one object."""

    __slots__ = ("label", "before", "depth", "longer")

    def __init__(self, label: str = "", before: Place | None = None):
        self.label, self.before = label, before
        self.depth = before.depth + 1 if before else 0
        self.longer: dict[str, Place] = {}

    def then(self, label: str) -> Place:
        if label not in self.longer:
            self.longer[label] = Place(label, self)
        return self.longer[label]


def text_blocks(page: str) -> Iterator[tuple[Place, str, int]]:
    """Blocks of text outside furniture tags, in page order: tag path, text, letters inside links."""
    root = Place()
    stack: list[tuple[str, bool, Place]] = []  # open elements, whether they are inside furniture, and their path
    open_tags: Counter[str] = Counter()
    words: list[str] = []
    linked, path, at = 0, None, 0

    def pop() -> str:
        tag = stack.pop()[0]
        open_tags[tag] -= 1
        return tag

    while at < len(page):
        token = TOKEN.match(page, at)
        at = token.end()
        tag = (token["tag"] or "").lower()
        # The end of a page's head may be left out: anything that can't stand in it ends it.
        if stack and stack[-1][0] == "head" and (tag and tag not in HEAD_PARTS or (token["text"] or "").strip()):
            pop()
        if token["text"]:
            if not (stack and stack[-1][1]):
                path = path or (stack[-1][2] if stack else root)
                words.append(token["text"])
                linked += len(token["text"]) if any(t == "a" for t, *_ in stack[-3:]) else 0
            continue
        if not tag:
            continue
        if tag == "br":
            words.append(" ")
        elif tag not in INLINE:
            if text := " ".join(html.unescape("".join(words)).split()):
                yield path, text, linked
            words, linked, path = [], 0, None
        if token["close"]:
            if open_tags[tag]:
                while pop() != tag:
                    pass
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not token["rest"].endswith("/"):
            if tag not in INLINE:
                ends = CLOSES.get(tag, ())
                while stack and (stack[-1][0] in ("p", *ends) or stack[-1][0] in INLINE and open_tags["p"]):
                    pop()
            names = " ".join(filter(None, (x for m in CLASS_OR_ID.findall(token["rest"]) for x in m)))
            page_header = tag == "header" and not any(open_tags[t] for t in CONTENT)
            named = names and tag not in CONTENT and tag not in ("html", "body") and FURNITURE_NAMES.search(names)
            hidden = tag in FURNITURE or page_header or bool(stack and stack[-1][1])
            around = stack[-1][2] if stack else root
            label = f"{tag}{NAMED}{names}" if named or tag == "form" else tag
            stack.append((tag, hidden, around if tag in INLINE else around.then(label)))
            open_tags[tag] += 1
    if text := " ".join(html.unescape("".join(words)).split()):
        yield path, text, linked


def content_containers(
    weights: dict[Place, float], bare: dict[Place, float], prose: set[Place], least_share: float
) -> set[Place]:
    """The containers that hold a page's content, given the weight of each one's own blocks.

    ``bare`` is the part of it that stands in no element of the container, and
    ``prose`` are the containers with paragraphs or headings of their own.
    """
    own = dict(weights)
    for container in weights:
        while container.before and container.before not in own:
            container = container.before
            own[container] = 0.0
    outer_first = sorted(own, key=lambda container: container.depth)
    root = outer_first[0]

    def with_nested(of: dict[Place, float]) -> dict[Place, float]:
        sums = dict(of)
        for container in reversed(outer_first):
            if container.before:
                sums[container.before] += sums[container]
        return sums

    whole = with_nested(own)
    half = whole[root] / 2
    article = max((c for c in outer_first if c.label in CONTENT), key=whole.__getitem__, default=root)
    around_article, around = set(), article.before
    while around:
        around_article.add(around)
        around = around.before
    furniture = {
        c for c in outer_first if NAMED in c.label and whole[c] - bare.get(c, 0.0) <= half and c not in around_article
    }
    share = {root: 1.0}
    for container in outer_first[1:]:
        share[container] = share[container.before] * (NAMED_SHARE if container in furniture else 1.0)
    own = {c: weight * share[c] for c, weight in own.items()}
    whole_text = with_nested(own)
    # An article of most of the page's text says itself where the content ends.
    apart = around_article if whole[article] > half else set()
    least = least_share * max(own.values())
    content: set[Place] = set()
    for container in outer_first:
        parts_count = container in prose and container not in apart or container.label in CONTENT
        inside = container not in furniture and container.before in content
        if inside or (whole_text if parts_count else own)[container] >= least:
            content.add(container)
    return content


def main_text(page: str | None, least_share: float = 0.1) -> str:
    """Content blocks of a page joined by two line feeds; empty if there are none.

    A path's weight is its unlinked text plus its punctuation. Paths of the same
    container are fused: a container counts if it carries at least
    ``least_share`` of the weight of the heaviest, or stands inside one that
    does (lists and quotations of an article). Nested containers add to the
    weight of an article or of a container with paragraphs or headings, so a
    title and an introduction stay with their sections.

    A form, or an element named like furniture, has a fiftieth of its weight and must
    reach the threshold by itself. The name of a layout doesn't count: of an element around
    the main article or around blocks with most of the page's text.
    """
    blocks = []
    weights: dict[Place, float] = defaultdict(float)
    bare: dict[Place, float] = defaultdict(float)
    prose = set()
    for path, text, linked in text_blocks(page or ""):
        weight = max(len(text) - 2 * linked, 0) + 10 * len(PUNCTUATION.findall(text))
        container = path.before or path
        if NAMED in path.label:
            container = path
            bare[container] += weight
        blocks.append((container, text))
        weights[container] += weight
        if path.label in PROSE:
            prose.add(container)
    content = content_containers(weights, bare, prose, least_share) if blocks else set()
    return "\n\n".join(text for container, text in blocks if container in content)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Extract the main text of every page.

    Returns the id, the url and ``text``. A null or empty page, and one without
    content, has an empty text. Pages are independent, so repeated rows and ids
    give repeated results; other columns are not read or returned.
    """

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            yield frame[["id", "url"]].assign(text=[main_text(page) for page in frame["html"]])

    chosen = pages.select(F.col(id_col).cast("string").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    # Ids travel as text: pandas would turn whole numbers with nulls into fractions.
    found = chosen.mapInPandas(extract, "id string, url string, text string")
    return found.select(
        F.col("id").cast(pages.schema[id_col].dataType).alias(id_col), F.col("url").alias(url_col), "text"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))
