"""Split an HTML page into text lines and classify each line based on its markup.

Tags such as `nav` are treated as definite boilerplate. A form, or a class keyword such as
"sidebar", is only a weak signal, since themes also use these on the article and its wrappers. If
the highest-scoring text lies in suspected boilerplate, the page is parsed again with those elements
exempted.
"""

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple, Self

# HTML tag names, grouped by how the parser handles them.
_NON_RENDERED_TAGS = "script|style|title|textarea|noscript|template|iframe"
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PROSE_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BOILERPLATE_TAGS = set(
    "aside button dialog footer header label menu nav select svg".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    "address article aside body br center details dialog div dl fieldset figure footer form header "
    "hr html main menu nav ol section summary table tr ul".split()
)
_PAGE_LEVEL_TAGS = {"html", "body", "main"}
_CLOSED_BY_SIBLING = set("dd dt li td th tr".split())

# Keywords in a class, id or role that identify an element as article content or boilerplate.
_ARTICLE_PATTERN = re.compile(r"(?:article|entry|post|story)[-_]?(?:body|content|text)")
_BOILERPLATE_KEYWORD = (
    r"(?:ad|advert|advertisement|banner|breadcrumb|comment|complementary|consent|contentinfo"
    r"|cookie|footer|header|masthead|menu|nav|navbar|navigation|newsletter|notice|pagination|popup"
    r"|promo|related|share|sidebar|social|sponsor|sponsored|subscribe|widget)s?"
)
_BOILERPLATE_PATTERN = re.compile(
    rf"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-){_BOILERPLATE_KEYWORD}(?![a-z])"
)
# Matches an id made up only of boilerplate keywords and generic container or list names.
_BOILERPLATE_ID_PATTERN = re.compile(
    rf"{_BOILERPLATE_KEYWORD}"
    rf"(?:[-_](?:{_BOILERPLATE_KEYWORD}|area|articles|bar|box|links|list|posts|section|stories|\d+))*"
)
# Keywords that themes use for the article and its wrapper elements.
_WRAPPER_PATTERN = re.compile(
    r"(?<![a-z])(?:container|content|entry|layout|main|page|post|wrap|wrapper)(?![a-z])"
)

# Text weights for scoring article candidates. In order: a form or an element with both boilerplate
# and wrapper keywords, an element with only boilerplate keywords, and definite boilerplate.
_DOUBTED = 1 / 3
_SUSPECTED = 1 / 30
_CONDEMNED = 0.0
# Score multiplier, applied once for a headline and once for an article marking.
_EVIDENCE = 3
# Marked text without the page's headline is a teaser if the text outside it is more than this many
# times as long.
_TEASER_FACTOR = 2

# Article marking levels, from least to most specific. Only the most specific on a page is used.
_UNMARKED, _IN_MAIN, _IN_ARTICLE = range(3)
# Link density (fraction of characters in links) above which an unmarked line is a menu.
_MENU_SHARE = 0.6

# Unclosed markup extends to the end of the page, as in a browser, so no match is retried.
_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(?P<unshown>{_NON_RENDERED_TAGS})(?![^\s/>]){_ATTRIBUTE_LIST_PATTERN}>?(?P<body>.*?)(?:</(?P=unshown)\s*>|\Z)"
    rf"|(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})>?"
    r"|[!?][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Matches an overlong numeric character reference, which could exceed the digit limit of `int`.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    text: str
    # True if the markup identifies the line as boilerplate (menu, ad, etc.) or outside the article.
    is_furniture: bool
    # True if the markup identifies the line as a paragraph, heading or item of the article.
    is_prose: bool


class Page(NamedTuple):
    title: str
    lines: list[Line]


@dataclass(slots=True)
class _Zone:
    """Text statistics for an article-marked or suspected element, excluding nested zones."""

    number: int = 0
    parent: Self | None = None
    trust: float = 1.0
    is_marked: bool = False
    has_headline: bool = False
    characters: int = 0

    def weight(self) -> float:
        num_signals = self.is_marked + self.has_headline
        is_candidate = num_signals or self.trust > _SUSPECTED
        return (
            self.characters * self.trust * _EVIDENCE**num_signals if is_candidate else 0
        )


class _Element(NamedTuple):
    zone: _Zone
    tag: str = ""
    block: str = ""
    marking: int = _UNMARKED
    in_article_tag: bool = False
    # Tag of the outermost enclosing boilerplate element, if any.
    furniture: str = ""


def parse_page(html: str) -> Page:
    """Parse HTML into one line per text block, decoding entities and collapsing whitespace."""
    parser = _LineParser(html, cleared=())
    if exempt_zone_ids := parser.suspects_around_article():
        parser = _LineParser(html, cleared=exempt_zone_ids)
    return Page(parser.title, parser.judged_lines())


class _LineParser:
    def __init__(self, html: str, cleared: Container[int]):
        self.title = ""
        self._cleared = cleared
        self._zones = [_Zone()]
        self._stack = [_Element(self._zones[0])]
        self._open = Counter()
        self._pieces: list[tuple[str, _Element, bool]] = []
        self._lines: list[tuple[str, _Element, bool]] = []
        self._read(html.removeprefix("\ufeff"))

    def suspects_around_article(self) -> set[int]:
        """Return the ids of the top-scoring zone and its ancestors, stopping at a trusted zone."""
        zone = max(self._zones, key=_Zone.weight)
        zone_ids = set()
        while zone.trust < 1:
            zone_ids.add(zone.number)
            zone = zone.parent
        return zone_ids

    def judged_lines(self) -> list[Line]:
        level, lines = self._article_marking(), []
        # Teasers link to other articles. Marked text without such links is left to be classified
        # from its neighbouring lines.
        has_teasers = any(
            is_menu and element.marking > level for _, element, is_menu in self._lines
        )
        for text, element, is_menu in self._lines:
            in_article = element.marking == level != _UNMARKED and not element.furniture
            outside_article = (
                element.marking < level
                and element.block != "h1"
                or element.marking > level
                and has_teasers
            )
            is_boilerplate = bool(element.furniture) or (
                (is_menu or outside_article) and not in_article
            )
            lines.append(
                Line(
                    text,
                    is_boilerplate,
                    is_prose=in_article and element.block in _PROSE_TAGS,
                )
            )
        return lines

    def _article_marking(self) -> int:
        """Return the most specific marking level that contains more than just teasers."""
        seen_levels = {_UNMARKED}
        headline_levels = set()
        char_counts = [0, 0, 0]
        for text, element, is_menu in self._lines:
            if not element.furniture:
                seen_levels.add(element.marking)
                if element.block == "h1":
                    headline_levels.add(element.marking)
                elif not is_menu:
                    char_counts[element.marking] += len(text)
        return max(
            level
            for level in seen_levels
            if min(headline_levels, default=_UNMARKED) >= level
            or sum(char_counts[:level]) <= _TEASER_FACTOR * sum(char_counts[level:])
        )

    def _read(self, html: str) -> None:
        position = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            non_rendered_tag, body, closing_slash, tag, attributes = markup.groups()
            if closing_slash:
                self._close_tag(tag.lower())
            elif tag:
                self._open_tag(tag.lower(), attributes)
            elif (
                non_rendered_tag
                and not self.title
                and non_rendered_tag.lower() == "title"
            ):
                self.title = " ".join(body.split())
        self._add_text(html[position:])
        self._end_line()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        self._pieces.append((text, self._stack[-1], self._open["a"] > 0))

    def _open_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            parent_block = self._stack[-1].block
            if parent_block == "p" or (
                parent_block == tag and tag in _CLOSED_BY_SIBLING
            ):
                self._close_tag(parent_block)
        if tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self._stack.append(self._element(tag, attributes, self._stack[-1]))
            self._open[tag] += 1

    def _close_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        remaining = self._open[tag] - 1
        while 0 <= remaining < self._open[tag]:
            self._open[self._stack.pop().tag] -= 1

    def _end_line(self) -> None:
        spans, self._pieces = self._pieces, []
        non_blank = [span for span in spans if span[0].strip()]
        if content := [span for span in non_blank if not span[1].furniture]:
            non_blank, spans = content, [
                span for span in spans if not span[1].furniture
            ]
        if non_blank:
            text = " ".join("".join(span[0] for span in spans).split())
            link_text = "".join(
                span_text for span_text, _, in_link in non_blank if in_link
            )
            is_menu = len("".join(link_text.split())) > _MENU_SHARE * len(
                text.replace(" ", "")
            )
            element = non_blank[0][1]
            self._lines.append((text, element, is_menu))
            if not is_menu:
                element.zone.characters += len(text)
                element.zone.has_headline |= element.block == "h1"

    def _element(self, tag: str, attributes: str, parent: _Element) -> _Element:
        marking, trust = _standing(tag, attributes)
        # Per the HTML standard, a nested article is related content such as a comment.
        if tag == "article" and parent.in_article_tag:
            trust = _CONDEMNED
        # Some sites wrap the whole page in a form, and many put the headline into a header.
        is_headline = tag == "h1" and parent.marking and parent.furniture == "header"
        resets_boilerplate = tag in _PAGE_LEVEL_TAGS or (
            marking and parent.furniture == "form"
        )
        zone = parent.zone
        boilerplate_tag = "" if resets_boilerplate or is_headline else parent.furniture
        if marking or trust < 1:
            zone_id = len(self._zones)
            inherited_trust = zone.trust if boilerplate_tag else 1
            zone = _Zone(
                zone_id, zone, min(trust, inherited_trust), is_marked=bool(marking)
            )
            self._zones.append(zone)
            if trust < 1 and zone_id not in self._cleared and not is_headline:
                boilerplate_tag = boilerplate_tag or tag
        block = tag if tag in _BLOCK_TAGS else parent.block
        in_article_tag = parent.in_article_tag or tag == "article"
        return _Element(
            zone,
            tag,
            block,
            max(parent.marking, marking),
            in_article_tag,
            boilerplate_tag,
        )


def _standing(tag: str, attributes: str) -> tuple[int, float]:
    """Return an element's own article marking level and trust weight, ignoring its ancestors."""
    marking = {"article": _IN_ARTICLE, "main": _IN_MAIN}.get(tag, _UNMARKED)
    trust = _CONDEMNED if tag in _BOILERPLATE_TAGS else _DOUBTED if tag == "form" else 1
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes := attributes.lower()):
        if name in ("class", "id", "role", "itemprop"):
            value = value.strip("\"'")
            if _ARTICLE_PATTERN.search(value):
                marking = _IN_ARTICLE
            elif value == "main":
                marking = max(marking, _IN_MAIN)
            if _BOILERPLATE_PATTERN.search(value) and not _is_anchor(
                tag, attributes, name, value
            ):
                trust = min(
                    trust, _DOUBTED if _WRAPPER_PATTERN.search(value) else _SUSPECTED
                )
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            trust = _CONDEMNED
    return marking, 1 if tag in _PAGE_LEVEL_TAGS else trust


def _is_anchor(tag: str, attributes: str, name: str, value: str) -> bool:
    """Return whether this is a heading or section id derived from its text rather than its role."""
    is_section = tag == "section" or "section" in attributes.replace(value, "")
    return name == "id" and (
        tag in _PROSE_TAGS
        or (is_section and not _BOILERPLATE_ID_PATTERN.fullmatch(value))
    )
