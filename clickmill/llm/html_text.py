"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, WWW 2010).

Parser events are streamed into lines, one per block of the page. Articles have a high text-to-tag
ratio and menus a low one. The ratios are smoothed with a Gaussian kernel and thresholded into two
clusters, and runs of lines in the dense cluster form the candidate content regions. Class names
and ids only affect the weight of an element's ratios, and nothing is kept or dropped based on
size alone.

The job is map-only. Time and memory are linear in page size, regardless of nesting depth.
"""

import bisect
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# HTML tags, grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section "
    "td".split()
)
BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_TAGS,
    "address blockquote body caption dd dl dt figcaption figure hgroup hr legend li ol p pre "
    "summary table tbody tfoot th thead tr ul".split(),
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())

# ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright footer header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe".split()
)
# A class or id only indicates boilerplate if its remaining words describe layout, as in
# `ad-slot`. Names such as `related-work` and `comments-open` describe content.
LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box buttons container content global inner item left "
    "links list main media page panel post posts primary right section signup site slot text "
    "thread tools top unit widget wrap wrapper".split()
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+").findall
_OPENS_MARKUP = re.compile("<[A-Za-z/!?]").match
# Python rejects integers with thousands of digits, and eight already exceed the Unicode range.
_OVERLONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDING_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
).search

# Ratio multiplier for elements that look like boilerplate but are not explicitly marked as such.
SUSPECT_WEIGHT = 1 / 64


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its line range and nearest relevant ancestors."""

    tag: str
    classes: str = ""
    parent: "Element | None" = None
    # Nearest container, and enclosing article or `main`. Either may be the element itself.
    container: "Element | None" = None
    body: "Element | None" = None
    is_furniture: bool = False
    is_suspect: bool = False
    unread: bool = False
    in_link: bool = False
    first_line: int = 0
    end_line: int = 0
    has_title: bool = False
    has_body: bool = False
    weight: float = 1.0


@dataclass(slots=True)
class Line:
    """A block's text, the tag count since the previous line, and its innermost element."""

    text: str
    n_link_chars: int
    n_tags: int
    element: Element


class LineParser(HTMLParser):
    """Parses an HTML page into lines, tolerating unclosed and unmatched tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("")]
        self.elements[0].container = self.elements[0]
        self._open = self.elements[:]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._owner: Element | None = None
        self._n_tags = self._n_link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._open[-1].unread:
            self._end_line()
        if (
            tag in BLOCK_TAGS
            and self._n_open["p"]
            and not any(map(self._n_open.get, IGNORED_TAGS))
        ):
            self._close("p")
        if tag in ("a", "dd", "dt", "li", "td", "th") and self._open[-1].tag == tag:
            self._close(tag)
        self._n_tags += 1
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return

        parent = self._open[-1]
        attr_map = {name: value or "" for name, value in attrs}
        element = Element(
            tag, attr_map.get("class", ""), parent, first_line=len(self.lines)
        )
        is_article = "article" in (tag, attr_map.get("role"))
        in_article = parent.body is not None and parent.body.tag != "main"
        is_hidden = "hidden" in attr_map or bool(
            _HIDING_STYLE(attr_map.get("style", ""))
        )
        # Inside an article, a header holds the title and a nested article is treated as a comment.
        is_boilerplate = (
            tag in BOILERPLATE_TAGS or attr_map.get("role") in BOILERPLATE_ROLES
        )
        element.is_furniture = is_boilerplate and not (tag == "header" and parent.body)
        element.is_suspect = (is_article and in_article) or _looks_like_boilerplate(
            tag, attr_map
        )
        element.has_title, element.has_body = tag == "h1", is_article or tag == "main"
        element.container = element if tag in CONTAINER_TAGS else parent.container
        element.body = element if element.has_body and not in_article else parent.body
        element.in_link = parent.in_link or (tag == "a" and "href" in attr_map)
        element.unread = parent.unread or tag in IGNORED_TAGS or is_hidden
        self.elements.append(element)
        self._open.append(element)
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag]:
            self._close(tag)
        elif tag == "p" and not self._open[-1].unread:
            self._end_line()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.unread:
            return
        self._parts.append(data)
        if not data.isspace():
            self._owner = self._owner or element
            self._n_link_chars += len(data.strip()) if element.in_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class fails on unknown ones."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        # Drop an unterminated trailing tag or comment, as browsers do. The base class would emit
        # it as text, in quadratic time.
        if _OPENS_MARKUP(self.rawdata):
            self.reset()
        super().close()
        self._end_line()
        self._close("")

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` and any unclosed elements inside it."""
        while True:
            element = self._open.pop()
            if element.tag in BLOCK_TAGS and not element.unread:
                self._end_line()
            self._n_open[element.tag] -= 1
            element.end_line = len(self.lines)
            if element.parent and not element.is_furniture:
                element.parent.has_title |= element.has_title
                element.parent.has_body |= element.has_body
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(text, self._n_link_chars, max(self._n_tags, 1), self._owner)
            )
            self._n_tags = 0
        self._parts, self._owner, self._n_link_chars = [], None, 0


def _looks_like_boilerplate(tag: str, attrs: dict[str, str]) -> bool:
    """Return whether the element is a form or a block with a boilerplate class or id.

    Headings are exempt because their classes and ids reflect their text.
    """
    if tag not in BLOCK_TAGS or tag in HEADING_TAGS or tag in ("body", "main", "pre"):
        return False
    names = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    word_sets = (
        {word.lower() for word in _NAME_WORDS(name)} - LAYOUT_WORDS for name in names
    )
    return tag == "form" or any(
        words and words <= BOILERPLATE_WORDS for words in word_sets
    )


def _assign_weights(elements: list[Element], is_link: np.ndarray) -> None:
    """Set the line weight of each element, visiting parents before children.

    Repeated sibling containers that start with a link are down-weighted as likely comments or
    teasers. A container holding the title is treated as page layout, regardless of class or id.
    """

    def get_teaser_signature(elem: Element) -> tuple | None:
        is_container = elem.tag in CONTAINER_TAGS or elem.tag == "li"
        if (
            is_container
            and elem.end_line - elem.first_line > 1
            and is_link[elem.first_line]
        ):
            return None if is_link[elem.end_line - 1] else _element_signature(elem)
        return None

    teaser_counts = Counter(filter(None, map(get_teaser_signature, elements)))
    for element in elements[1:]:
        weight = element.parent.weight
        if element.is_furniture and not element.has_body:
            weight = 0.0
        elif not element.has_title and (
            element.is_suspect or teaser_counts[get_teaser_signature(element)] > 1
        ):
            weight = min(weight, SUSPECT_WEIGHT)
        element.weight = weight


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth `values` with a Gaussian kernel, renormalised at the array boundaries."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    sums = np.convolve(values, kernel)
    weights = np.convolve(np.ones(len(values)), kernel)
    return sums[radius:-radius] / weights[radius:-radius]


def otsu_threshold(values: np.ndarray) -> float:
    """Return the two-cluster threshold that minimises within-cluster variance.

    If the values are nearly equal, return half the minimum so that they form a single cluster.
    """
    values = np.sort(values)
    if values[-1] - values[0] < 0.1:
        return values[0] / 2
    n_low = np.arange(1, len(values))
    split = (
        np.cumsum(values - values.mean())[:-1] ** 2 / (n_low * n_low[::-1])
    ).argmax()
    return (values[split] + values[split + 1]) / 2


def dense_lines(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Return a mask of lines whose raw and smoothed log ratios both exceed the Otsu threshold.

    Requiring both excludes short lines next to a paragraph and teasers surrounded by links. The
    highest-ratio line is always included, so a single paragraph between menus is not lost.
    """
    log_ratios = np.log1p(ratios)
    smoothed = gaussian_smooth(log_ratios, sigma)
    return (np.minimum(smoothed, log_ratios) > otsu_threshold(smoothed)) | (
        ratios == ratios.max()
    )


class Page:
    """A parsed page with the per-line features used to select its main content."""

    def __init__(self, html: str):
        parser = LineParser()
        parser.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
        parser.close()
        self.lines = parser.lines
        self.root = parser.elements[0]
        n_chars = np.array([len(line.text) for line in self.lines], np.int64)
        n_plain_chars = np.maximum(
            n_chars - [line.n_link_chars for line in self.lines], 0
        )
        is_link = 5 * n_plain_chars < n_chars
        _assign_weights(parser.elements, is_link)
        self.weights = np.array([line.element.weight for line in self.lines])
        # Link text is treated as markup and excluded from the text length.
        self.plain = n_plain_chars * self.weights
        self.ratios = self.plain / [line.n_tags for line in self.lines]
        is_link_padded = np.pad(is_link, 1)
        self.in_menu = is_link & (is_link_padded[:-2] | is_link_padded[2:])
        self._n_in_menus = np.cumsum(self.in_menu)
        self.titles = [
            element.first_line
            for element in parser.elements
            if element.tag == "h1"
            and element.weight
            and element.first_line < element.end_line
        ]

    def regions(self, is_dense: np.ndarray) -> list[list[int]]:
        """Group dense lines into regions, splitting at menus, boilerplate and article boundaries.

        A list of links within a single container or article does not split a region.
        """
        n_breaks = np.cumsum(self.in_menu | (self.weights == 0))
        regions = []
        for idx in np.flatnonzero(is_dense).tolist():
            if not (regions and self._belong_together(regions[-1][-1], idx, n_breaks)):
                regions.append([])
            regions[-1].append(idx)
        return regions

    def _belong_together(self, first: int, second: int, n_breaks: np.ndarray) -> bool:
        a = self.lines[first].element
        b = self.lines[second].element
        if a.body is not b.body:
            return False
        in_article = a.body is not None and a.body.tag != "main"
        return (
            in_article
            or a.container is b.container
            or n_breaks[first] == n_breaks[second]
        )

    def score(self, region: list[int]) -> float:
        """Score a region by weighted text length, with boosts for an article body and a title."""
        body = self.lines[region[0]].element.body
        has_title = self.title_of(region) is not None
        return self.plain[region].sum() * (4 if body else 1) * (4 if has_title else 1)

    def title_of(self, region: list[int]) -> int | None:
        """Return the line index of a region's title, or None if it has none.

        Use the nearest preceding title unless a menu separates it from the region, and otherwise
        the first title inside the region.
        """
        pos = bisect.bisect_right(self.titles, region[0])
        if pos:
            title = self.titles[pos - 1]
            title_elem = self.lines[title].element
            first_elem = self.lines[region[0]].element
            same_container = (
                title_elem.container is first_elem.container is not self.root
            )
            no_menu_between = self._n_in_menus[title] == self._n_in_menus[region[0]]
            if (
                same_container
                or title_elem.body is first_elem.body is not None
                or no_menu_between
            ):
                return title
        return next(
            (title for title in self.titles[pos : pos + 1] if title < region[-1]), None
        )

    def content(self, region: list[int]) -> list[int]:
        """Return a region's line indices, including its title and short inner or adjacent lines.

        Lines weighted below the region's maximum are dropped. Outside articles, sparse text in its
        own container between real paragraphs is also dropped, as it is likely a label or advert.
        """
        elements = [self.lines[idx].element for idx in region]
        body = elements[0].body
        containers = {element.container for element in elements}
        in_article = body is not None and body.tag != "main"
        is_bare_text = [element is element.container for element in elements]
        has_paragraphs = (
            2 * self.plain[region][is_bare_text].sum() < self.plain[region].sum()
        )
        mean_ratio = self.ratios[region].mean()
        paragraph_signatures = {
            _element_signature(c) for c in containers if c.end_line - c.first_line == 1
        }
        in_container = np.zeros(len(self.lines), bool)
        for container in sorted(
            containers - {self.root}, key=lambda c: (c.first_line, -c.end_line)
        ):
            if not in_container[container.first_line]:
                in_container[container.first_line : container.end_line] = True

        def can_extend_to(idx: int) -> bool:
            element = self.lines[idx].element
            if in_article:
                return element.body is body
            container = element.container
            is_paragraph = (
                container.end_line - container.first_line == 1
                and _element_signature(container) in paragraph_signatures
            )
            belongs_to_region = (
                in_container[idx] or container in containers or is_paragraph
            )
            return belongs_to_region and element.body is body and not self.in_menu[idx]

        def is_label(idx: int) -> bool:
            element = self.lines[idx].element
            is_standalone = (
                element is element.container
                and element.end_line - element.first_line == 1
            )
            is_sparse = 10 * self.ratios[idx] < mean_ratio
            return has_paragraphs and is_standalone and is_sparse and not in_article

        title = self.title_of(region)
        first, last = region[0] if title is None else min(title, region[0]), region[-1]
        while (in_article or first != title) and first > 0 and can_extend_to(first - 1):
            first -= 1
        while last + 1 < len(self.lines) and can_extend_to(last + 1):
            last += 1
        weight_threshold = self.weights[region].max()
        selected = [
            idx
            for idx in range(first, last + 1)
            if self.weights[idx] >= weight_threshold
        ]
        return self._without_outer_menus([idx for idx in selected if not is_label(idx)])

    def _without_outer_menus(self, kept: list[int]) -> list[int]:
        """Trim leading and trailing menu lines, keeping trailing links that follow a heading."""
        non_menu = np.flatnonzero(~self.in_menu[kept])
        if not len(non_menu):
            return kept
        ends_with_heading = self.lines[kept[non_menu[-1]]].element.tag in HEADING_TAGS
        return kept[non_menu[0] : None if ends_with_heading else non_menu[-1] + 1]


def _element_signature(element: Element) -> tuple:
    return element.parent, element.tag, element.classes


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Return a page's main content blocks in document order, separated by blank lines.

    If several regions tie for the highest score, the first is used.
    """
    page = Page(html)
    if not page.plain.any():
        return ""
    region = max(page.regions(dense_lines(page.ratios, sigma)), key=page.score)
    return "\n\n".join(page.lines[idx].text for idx in page.content(region))


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Return page_id, url, the main text and n_chars for each row of `pages` (page_id, url, html).

    `sigma` is the smoothing width, in lines. Ties go to the first region. Null, empty and
    boilerplate-only pages yield an empty string, and a page without markup is a single block. Ids
    and URLs may be null or duplicated. Other columns are ignored. Empty input yields empty output.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (
                extract_page_text(html.as_py() or "", sigma) for html in batch["html"]
            )
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    return (
        pages.select(
            F.col("page_id").cast("long"),
            "url",
            F.make_valid_utf8("html").alias("html"),
        )
        .mapInArrow(extract_batches, "page_id long, url string, text string")
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def run_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page in the pages table."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
