"""HTML markup removal that produces one line per block of text.

Tags are parsed in a single lenient pass that tolerates unclosed and unmatched tags. Elements whose
markup identifies them as boilerplate are removed along with their text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

# HTML tags, grouped by how they affect text extraction.
RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes xmp".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {"p", "pre"}
LAYOUT_TAGS = frozenset(
    "html body main article section div center td nav aside footer form".split()
)
BLOCK_TAGS = (PROSE_TAGS | LAYOUT_TAGS).union(
    "address blockquote caption dd details dialog dl dt fieldset figcaption figure header hgroup "
    "hr li menu ol summary table tbody tfoot th thead tr ul".split()
)

# Boilerplate is detected by tag name, ARIA role, or a keyword in the element's class or id.
BOILERPLATE_TAGS = frozenset(
    "nav menu aside footer form button select label dialog template svg canvas object video "
    "audio".split()
)
BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search form dialog alertdialog "
    "alert".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager masthead topbar footer "
    "copyright sidebar aside widget related share sharing social notice cookie cookies consent "
    "popup modal newsletter subscribe signup ad ads advert adverts advertisement advertising "
    "banner promo sponsor sponsored comment comments replies".split()
)
# Classes such as "has-sidebar" describe the surrounding layout, not the element itself.
LAYOUT_PREFIXES = frozenset("has with without no category tag".split())

# Optional HTML end tags, keyed by the start tag that implies them.
IMPLIED_END_TAGS = {
    "a": ("a",),
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))
          |[!?][^>]*+>?
          |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*+([0-9]{1,8})[0-9]*+|&#0++")


@dataclass(frozen=True)
class Line:
    """A block's text and its position in the page structure.

    ``left`` and ``entered`` count the layout containers closed and opened since the previous line,
    and ``box`` is the tag name and class of the innermost container. ``article`` identifies the
    outermost enclosing article, or is 0 if there is none.
    """

    text: str
    link_chars: int
    left: int
    entered: int
    box: str
    in_heading: bool
    in_prose: bool
    in_main: bool
    article: int

    @property
    def length(self) -> int:
        """The number of non-link characters, or 0 for a menu entry (mostly links and not prose)."""
        if not self.in_prose and 2 * self.link_chars > len(self.text):
            return 0
        return max(1, len(self.text) - self.link_chars)


@dataclass(frozen=True, slots=True)
class _Element:
    name: str
    boxes: int = 0
    box: str = ""
    furniture: bool = False
    header: bool = False
    main: bool = False
    article: int = 0


def extract_text_lines(page: str) -> list[Line]:
    """Extract text blocks in order, decoding character references and collapsing whitespace."""
    extractor, position = _TextExtractor(), 0
    while tag := _MARKUP_PATTERN.search(page, position):
        if tag.start() > position:
            extractor.text(page[position : tag.start()])
        position, name = tag.end(), (tag[2] or "").lower()
        if tag[1]:
            extractor.end(name)
        elif name in RAW_TEXT_TAGS and not tag[3].endswith("/"):
            end_tag = re.compile(rf"</{name}\b", re.IGNORECASE).search(page, position)
            position = end_tag.start() if end_tag else len(page)
        elif name:
            extractor.start(name, tag[3])
    extractor.text(page[position:])
    extractor.end_line()
    return extractor.lines


class _TextExtractor:
    """Tracks open elements and collects the text between block boundaries."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self.stack, self.open = [_Element("")], Counter()
        self.parts: list[str] = []
        self.n_elements = self.link_chars = self.last_boxes = self.shared_boxes = 0
        self.after_break = False

    def text(self, raw: str) -> None:
        """Handle the text between two tags."""
        element = self.stack[-1]
        if element.furniture or element.header and not self._within(HEADING_TAGS):
            return
        if "&" in raw:
            raw = html.unescape(
                _OVERLONG_CHARREF_PATTERN.sub(lambda match: f"&#{match[1] or 0}", raw)
            )
        self.parts.append(raw)
        self.after_break &= raw.isspace()
        if self.open["a"]:
            self.link_chars += len(raw.strip())

    def start(self, name: str, raw_attrs: str) -> None:
        """Handle a start tag. A single <br> is whitespace, and two in a row end the block."""
        if name in BLOCK_TAGS or name == "br" and self.after_break:
            self.end_line()
        if name == "br":
            self.parts.append(" ")
            self.after_break = True
        if name in BLOCK_TAGS and self.open["p"]:
            self.end("p")
        while self.stack[-1].name in IMPLIED_END_TAGS.get(name, ()):
            self.end(self.stack[-1].name)
        if name not in VOID_TAGS and (
            name in BLOCK_TAGS or name == "a" or not raw_attrs.endswith("/")
        ):
            self.n_elements += 1
            self.stack.append(
                _make_child_element(self.stack[-1], name, raw_attrs, self.n_elements)
            )
            self.open[name] += 1

    def end(self, name: str) -> None:
        """Handle an end tag, also closing any unclosed descendants."""
        if name in BLOCK_TAGS:
            self.end_line()
        target_depth = self.open[name] - 1
        while 0 <= target_depth < self.open[name]:
            if self.stack[-1].name in BLOCK_TAGS:
                self.end_line()
            self.open[self.stack.pop().name] -= 1
        self.shared_boxes = min(self.shared_boxes, self.stack[-1].boxes)

    def end_line(self) -> None:
        """Flush the current block's buffered text as a line."""
        if not self.parts:
            return
        if text := " ".join("".join(self.parts).split()):
            element = self.stack[-1]
            line = Line(
                text,
                self.link_chars,
                left=self.last_boxes - self.shared_boxes,
                entered=element.boxes - self.shared_boxes,
                box=element.box,
                in_heading=self._within(HEADING_TAGS),
                in_prose=self._within(PROSE_TAGS),
                in_main=element.main,
                article=element.article,
            )
            self.lines.append(line)
            self.last_boxes = self.shared_boxes = element.boxes
        self.parts, self.link_chars, self.after_break = [], 0, False

    def _within(self, names: frozenset[str]) -> bool:
        return any(map(self.open.get, names))


def _make_child_element(
    parent: _Element, name: str, raw_attrs: str, element_id: int
) -> _Element:
    """Create an element from its tag and the state inherited from its parent.

    A header inside the main content keeps its headings. The main element never inherits the
    boilerplate flag from its ancestors.
    """
    attrs = {
        key: "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs.lower())
    }
    role, keywords = attrs.get("role"), set()
    is_article = (
        name == "article" or role == "article" or attrs.get("itemprop") == "articlebody"
    )
    is_main = name == "main" or role == "main"
    if name not in ("html", "body") and not is_main:
        for class_or_id in f"{attrs.get('class', '')} {attrs.get('id', '')}".split():
            tokens = re.findall("[a-z]+", class_or_id)
            if LAYOUT_PREFIXES.isdisjoint(tokens):
                keywords.update(tokens)
    is_header = name == "header" or "header" in keywords
    is_boilerplate = (
        name in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or not keywords.isdisjoint(BOILERPLATE_KEYWORDS)
        or (is_header and not parent.main and not parent.article)
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )
    return _Element(
        name,
        parent.boxes + (name in LAYOUT_TAGS),
        " ".join([name, *sorted(keywords)]) if name in LAYOUT_TAGS else parent.box,
        (parent.furniture and not is_main) or is_boilerplate,
        (parent.header and not is_main) or is_header,
        parent.main or is_main,
        parent.article or element_id * is_article,
    )
