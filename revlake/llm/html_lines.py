"""Parse an HTML page into text lines using the standard library's streaming HTML parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their role in the page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary table tbody tfoot th thead tr "
    "ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    "article center details div fieldset main section td".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS

# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo recommended related replies reply share "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

# Modifier classes such as `with-sidebar`, `tag-social` and `comments-open` do not identify an element's role.
_MODIFIER_CLASS = re.compile(
    r"(?<!\S)((category|has|no|tag|with|without)[-_]\S*|\S*[-_](closed|enabled|free|open)(?!\S))"
)
_ARTICLE_HEADER = re.compile(r"(article|entry|post|story)[-_]*header", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Character references with over eight significant digits are invalid, and the parser fails on several thousand digits.
_LONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and the range of lines it spans.

    `container` is the nearest ancestor that groups blocks. `aside` and `article` are the nearest elements, including
    this one, marked as boilerplate and as main content respectively.
    """

    tag: str
    kind: str = ""
    first: int = 0
    end: int = 0
    container: "Element | None" = None
    aside: "Element | None" = None
    outer_aside: "Element | None" = None
    article: "Element | None" = None
    is_unseen: bool = False
    in_link: bool = False
    block: str = ""

    @property
    def heads_article(self) -> bool:
        """Whether the class attribute marks this element as an article header rather than a page header."""
        return _ARTICLE_HEADER.search(self.kind) is not None


@dataclass(slots=True)
class Line:
    """The text of one block, with its enclosing elements and the number of tags since the previous line."""

    text: str
    link_chars: int
    tags: int
    block: str
    container: Element
    aside: Element | None
    article: Element | None
    is_headline: bool = False


def parse_lines(html: str) -> list[Line]:
    """Return the visible lines of a page, with character references decoded and whitespace collapsed.

    A heading is marked as a headline if it makes up most of the page title. If none does, all `h1` headings are marked.
    """
    parser = _LineParser()
    parser.feed(_LONG_CHAR_REF.sub(r"&#\1", html))
    parser.close()
    title = " ".join(parser.title.split())
    headings = [line for line in parser.lines if line.block in HEADING_TAGS]
    title_matches = [
        line
        for line in headings
        if 2 * len(line.text) > len(title) and line.text in title
    ]
    for line in title_matches or [line for line in headings if line.block == "h1"]:
        line.is_headline = True
    return parser.lines


class _LineParser(HTMLParser):
    """An HTML parser that tracks only the stack of open elements and handles omitted end tags as browsers do."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.title = ""
        self._open = [Element("")]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._tags = 0
        self._line_in = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_line()
        self._tags += 1
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if (
            tag in _BLOCK_TAGS
            and self._open[-1].block == "p"
            and not self._open[-1].is_unseen
        ):
            self._close("p")
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._open[-1].tag)
        element = self._element(tag, dict(attrs))
        if element.aside is element:
            self._end_line()
        element.first = len(self.lines)
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        parent = self._open[-1]
        if parent.tag == "title":
            self.title = self.title or data
        elif not parent.is_unseen:
            self._pieces.append(data)
            if not data.isspace():
                self._line_in = self._line_in or parent
                self._link_chars += parent.in_link * len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat `<![...>` as a comment, as browsers do. The base class would fail to parse the page."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in self._open:
            element.end = len(self.lines)

    def _element(self, tag: str, attrs: dict[str, str | None]) -> Element:
        parent = self._open[-1]
        css_class = attrs.get("class") or ""
        role = attrs.get("role") or ""
        element = Element(
            tag,
            css_class,
            container=_get_container(parent),
            aside=parent.aside,
            article=parent.article,
        )
        element.block = tag if tag in _BLOCK_TAGS else parent.block
        element.in_link = parent.in_link or (tag == "a" and "href" in attrs)
        element.is_unseen = (
            parent.is_unseen or tag in _INVISIBLE_TAGS or _is_hidden(attrs)
        )
        element_id = "" if tag in HEADING_TAGS else attrs.get("id") or ""
        attr_text = (
            ""
            if self._open_tags["pre"]
            else _MODIFIER_CLASS.sub("", f"{css_class} {element_id} {role}")
        )
        name_tokens = map(str.lower, _NAME_PARTS.findall(attr_text))
        if tag in _BOILERPLATE_TAGS or not _BOILERPLATE_NAMES.isdisjoint(name_tokens):
            element.aside, element.outer_aside = element, parent.aside
        if (
            tag in ("article", "main")
            or role in ("article", "main")
            or attrs.get("itemprop") == "articleBody"
        ):
            element.article = element
        return element

    def _close(self, tag: str) -> None:
        closed = None
        while closed is None or closed.tag != tag:
            closed = self._open.pop()
            if closed.tag in _BLOCK_TAGS or closed.aside is closed:
                self._end_line()
            closed.end = len(self.lines)
            self._open_tags[closed.tag] -= 1

    def _end_line(self) -> None:
        parent = self._line_in
        text = " ".join("".join(self._pieces).split())
        if text:
            context = parent.block, _get_container(parent), parent.aside, parent.article
            self.lines.append(
                Line(text, min(self._link_chars, len(text)), self._tags, *context)
            )
            self._tags = 0
        self._pieces, self._link_chars, self._line_in = [], 0, None


def _get_container(element: Element) -> Element:
    return (
        element
        if element.tag in _CONTAINER_TAGS or element.container is None
        else element.container
    )


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    has_hidden_style = _HIDDEN_STYLE.search(attrs.get("style") or "") is not None
    return has_hidden_style or "hidden" in attrs or attrs.get("aria-hidden") == "true"
