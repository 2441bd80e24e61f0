"""Main text extraction from web pages using text-to-tag ratios.

The parser splits a page into lines, one per text block. Each line's character-to-tag ratio is
smoothed over its neighbours, and two-means clustering finds the threshold between content and
boilerplate (Weninger, Hsu and Han, 2010). Dense lines are then expanded into content regions, so
that an article does not lose its headings and short paragraphs.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Standard deviation of the Gaussian smoothing kernel, in lines.
SIGMA = 1.0
# Without article or main markup, keep a whole element if this fraction of its text is dense.
DENSE_RATIO = 0.7
# A non-prose line is treated as a menu item if at least this fraction of its text is in links.
LINK_RATIO = 0.8

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | {"p", "blockquote", "pre"}
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    """address article aside body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hr html li main menu nav ol section summary table tbody td tfoot th
    thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li td th".split())
_NON_CONTENT_TAGS = frozenset(
    "button iframe noscript script select style svg template textarea title".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in a class, id or role that indicate boilerplate. _LAYOUT_PHRASE matches are ignored.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice popup promo related replies reply share sidebar social sponsor
    sponsored subscribe""".split()
)
# Boilerplate markers that sites also use on elements wrapping the whole page.
_WRAPPER_MARKERS = frozenset({"form", "sidebar"})
_LAYOUT_PHRASE = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S+")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z]{2})(?=[A-Z][a-z])")
_ARTICLE_HEADER = re.compile("(?:article|entry|post|story)[-_]+header")
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"[\d\W]*+(?:reader )?(?:comments?|replies|responses|kommentare|commentaires|comentarios)"
    r"[\d\W]*",
    re.IGNORECASE,
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MARKUP_START = re.compile("<[A-Za-z/!?]")


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    block: "_Element | None" = None
    article: "_Element | None" = None
    main: "_Element | None" = None
    # The nearest element with boilerplate markers: this one or an ancestor.
    furniture: "_Element | None" = None
    may_wrap: bool = False
    holds_furniture: bool = False
    unseen: bool = False
    first_line: int = 0
    end_line: int = 0


@dataclass(slots=True)
class _Line:
    text: str
    tags: int
    block: _Element
    usable: bool


def _get_boilerplate_markers(tag: str, attributes: dict, in_article: bool) -> set[str]:
    markers = {tag} & _BOILERPLATE_TAGS
    if attributes and tag not in ("html", "body"):
        names = " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
        names = _CAMEL_CASE_BOUNDARY.sub("-", names).lower()
        markers |= _BOILERPLATE_KEYWORDS.intersection(
            re.findall("[a-z]+", _LAYOUT_PHRASE.sub("", names))
        )
        in_article |= _ARTICLE_HEADER.search(names) is not None
    # An article's header contains its title, so it is not boilerplate.
    return markers - {"header"} if in_article else markers


def _find_page_wrapper(lines: list[_Line]) -> _Element | None:
    """Return the element, if any, that has boilerplate markers but wraps the page's content.

    A wrapper has an ``h1`` and more text than the page has outside boilerplate. Either it is a form
    or sidebar with nested boilerplate, or its ``h1`` is in an article and there is no ``h1`` outside
    boilerplate. Returns None if any article or main text lies outside all boilerplate.
    """
    if any(
        (line.block.article or line.block.main) and not line.block.furniture
        for line in lines
    ):
        return None
    text_lengths = Counter()
    for line in lines:
        text_lengths[line.block.furniture] += len(line.text)
    titles = [line.block for line in lines if line.block.tag == "h1"]
    title_containers = [title.furniture for title in titles if title.furniture]
    candidates = [
        element
        for element in title_containers
        if element.may_wrap and element.holds_furniture
    ]
    if len(title_containers) == len(titles):
        candidates += [title.furniture for title in titles if title.article]
    return max([None, *candidates], key=text_lengths.__getitem__)


def _is_comments_heading(line: _Line, index: int) -> bool:
    """Return whether the line is the heading of a comment section outside any article."""
    block = line.block
    starts_section = block.tag in _HEADING_TAGS and 0 < block.parent.first_line == index
    return (
        starts_section
        and not block.article
        and _COMMENTS_HEADING.fullmatch(line.text) is not None
    )


class _LineReader(HTMLParser):
    """Parses HTML into text lines. Unclosed elements are closed with their parent."""

    def __init__(self) -> None:
        super().__init__()
        self.lines: list[_Line] = []
        self._current = _Element("")
        self._current.block = self._current
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._tags = self._linked = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS and not self._current.unseen:
            self._end_line()
            enclosing_tag = self._current.block.tag
            if enclosing_tag == "p" or (
                enclosing_tag == tag and tag in _CLOSED_BY_SIBLING
            ):
                self._close(enclosing_tag)
        self._tags += 1
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._current
        if not element.unseen and element.furniture is element.block.furniture:
            self._pieces.append(data)
            if self._open["a"]:
                self._linked += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do. The base class fails on unknown sections."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # As in browsers, treat an unterminated tag or comment as markup to the end of the page. The
        # base class would emit it as text, and rescan to the end from every ``<`` inside it.
        if _MARKUP_START.match(self.rawdata):
            self.rawdata = ""
        super().close()
        while self._current.parent:
            self._close(self._current.tag)
        self._end_line()
        allowed_containers = (None, _find_page_wrapper(self.lines))
        comments_end = 0
        for index, line in enumerate(self.lines):
            if _is_comments_heading(line, index):
                comments_end = max(comments_end, line.block.parent.end_line)
            line.usable &= (
                line.block.furniture in allowed_containers and index >= comments_end
            )

    def _enter(self, tag: str, attributes: dict) -> None:
        parent = self._current
        element = _Element(tag, parent, parent.block, parent.article, parent.main)
        element.first_line = len(self.lines)
        css_hidden = _HIDDEN_STYLE.search(attributes.get("style") or "") is not None
        element.unseen = (
            parent.unseen
            or tag in _NON_CONTENT_TAGS
            or "hidden" in attributes
            or css_hidden
        )
        if tag in _BLOCK_TAGS and not parent.unseen:
            element.block = element
        if tag == "article":
            element.article = parent.article or element
        if tag == "main" or attributes.get("role") == "main":
            element.main = element
        elif tag == "span" and (self._open["pre"] or self._open["code"]):
            # In a code block, a class such as ``comment`` is only syntax highlighting.
            element.furniture = parent.furniture
        elif markers := _get_boilerplate_markers(
            tag, attributes, bool(parent.article or parent.main)
        ):
            element.furniture, element.may_wrap = element, markers <= _WRAPPER_MARKERS
            if parent.furniture:
                parent.furniture.holds_furniture = True
        else:
            element.furniture = parent.furniture
        self._open[tag] += 1
        self._current = element

    def _close(self, tag: str) -> None:
        while True:
            element = self._current
            if element.block is element:
                self._end_line()
            element.end_line = len(self.lines)
            self._open[element.tag] -= 1
            self._current = element.parent
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = self._current.block
            is_menu_item = (
                block.tag not in _PROSE_TAGS and self._linked >= LINK_RATIO * len(text)
            )
            self.lines.append(_Line(text, self._tags, block, not is_menu_item))
            self._tags = self._linked = 0
        self._pieces.clear()


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve with a Gaussian kernel truncated at three standard deviations, using zero padding."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in the two-way split with the lowest squared error."""
    sorted_values = np.sort(values)
    if len(sorted_values) == 1:
        return sorted_values[0]
    lower_sizes = np.arange(1, len(sorted_values))
    cum_deviation = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    return sorted_values[
        1 + np.argmax(cum_deviation**2 / (lower_sizes * lower_sizes[::-1]))
    ]


def _find_dense_lines(lines: list[_Line], sigma: float) -> list[int]:
    usable_mask = np.array([line.usable for line in lines], bool)
    if not usable_mask.any():
        return []
    # Use a log scale so that one very long paragraph does not form its own cluster.
    ratios = usable_mask * np.log1p(
        [len(line.text) / max(line.tags, 1) for line in lines]
    )
    smoothed = smooth(ratios, sigma)
    # Smoothing inflates lines adjacent to content, so cap each line at its unsmoothed ratio.
    density = np.minimum(ratios, smoothed)
    threshold = min(two_means_threshold(smoothed), density.max())
    return np.flatnonzero(usable_mask & (density >= threshold)).tolist()


def _find_content_regions(lines: list[_Line], dense_indices: list[int]) -> list[range]:
    """Return line ranges covering the dense lines, preferring article and main elements."""
    blocks = [lines[index].block for index in dense_indices]
    for candidates in (
        {block.article for block in blocks},
        {block.main for block in blocks},
    ):
        if containers := candidates - {None}:
            return [
                range(element.first_line, element.end_line) for element in containers
            ]

    indices_by_element = defaultdict(list)
    for index, element in zip(dense_indices, blocks):
        while element.parent and element.end_line - element.first_line < 2:
            element = element.parent
        indices_by_element[element].append(index)
    char_offsets = np.cumsum([0, *(len(line.text) for line in lines)])
    regions = []
    for element, indices in indices_by_element.items():
        dense_chars = sum(len(lines[index].text) for index in indices)
        total_chars = char_offsets[element.end_line] - char_offsets[element.first_line]
        if (
            element.tag not in ("", "html", "body")
            and dense_chars >= DENSE_RATIO * total_chars
        ):
            regions.append(range(element.first_line, element.end_line))
        else:
            has_heading = (
                indices[0] > 0 and lines[indices[0] - 1].block.tag in _HEADING_TAGS
            )
            regions.append(range(indices[0] - has_heading, indices[-1] + 1))
    return regions


def extract_main_text(html: str, sigma: float = SIGMA) -> str:
    """Return a page's content blocks joined in order, with whitespace collapsed to single spaces."""
    reader = _LineReader()
    # Python refuses to convert character references with thousands of digits, which are invalid anyway.
    reader.feed(re.sub(r"&#\d{64,};?", "\N{REPLACEMENT CHARACTER}", html))
    reader.close()
    lines = reader.lines
    content_indices = set().union(
        *_find_content_regions(lines, _find_dense_lines(lines, sigma))
    )
    return " ".join(
        lines[index].text for index in sorted(content_indices) if lines[index].usable
    )


def extract_text(pages: DataFrame, sigma: float = SIGMA) -> DataFrame:
    """Add the main ``text`` of every row's ``html``, and its length in code points, ``n_chars``.

    Each page is parsed in full and independently, so there is no shuffle and duplicate rows get the
    same result. Null, empty and boilerplate-only pages produce an empty string. Malformed markup is
    handled as in browsers: an unclosed element is closed with its parent, and a truncated tag is
    dropped. Empty input returns no rows. Existing ``text`` and ``n_chars`` columns are replaced,
    and all other columns pass through.
    """

    @F.arrow_udf("string")
    def extract_text_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(html.as_py() or "", sigma) for html in batch),
            pa.string(),
        )

    with_text = pages.withColumn("text", extract_text_udf("html"))
    return with_text.withColumn("n_chars", F.length("text").cast("long"))
