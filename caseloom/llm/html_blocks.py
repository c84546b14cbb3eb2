"""Parse HTML, including malformed markup, into visible text blocks linked to their DOM elements."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Page region types inferred from the markup.
UNMARKED, ARTICLE, ARTICLE_HEADER, FORM, BOILERPLATE, INVISIBLE = range(6)

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rb rt ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header label menu nav select textarea".split()
)
# Maps each start tag to the open elements it implicitly closes.
SIBLING_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
SIBLING_TAGS["tr"] = {"td", "th", "tr"}

# Keywords matched against an element's id, class and role attributes.
BOILERPLATE_HINTS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright disqus "
    "footer gdpr header masthead menu menubar modal nav navbar navigation newsletter notice notices pagination "
    "popup promo related replies reply respond share sharing sidebar sidebars signup social sponsor sponsored "
    "subscribe toolbar topbar widget widgets".split()
)
ARTICLE_HINTS = frozenset("article entry main post story".split())
# Classes such as "has-sidebar" or "tag-social" describe the content, not the element's purpose.
DESCRIPTIVE_CLASS = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
HINT_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element:
    """A DOM node. Text inside an inline element belongs to the enclosing ``block``."""

    def __init__(self, tag: str, parent: "Element | None", region: int):
        self.tag, self.region = tag, region
        self.parent = parent.block if parent else None
        self.block = (
            parent.block if tag in INLINE_TAGS and region == parent.region else self
        )


class TextBlock(NamedTuple):
    """Text with whitespace collapsed and character references decoded, plus its element and link density."""

    text: str
    element: Element
    link_share: float


def parse_blocks(html: str) -> list[TextBlock]:
    """Return the non-empty text blocks in document order."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[TextBlock] = []
        self._open = [Element("", None, UNMARKED)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        if tag not in INLINE_TAGS and tag not in INVISIBLE_TAGS:
            while (
                enclosing_tag := self._open[-1].block.tag
            ) == "p" or enclosing_tag in SIBLING_TAGS.get(tag, ()):
                self.handle_endtag(enclosing_tag)
        element = Element(tag, self._open[-1], self._region(tag, dict(attrs)))
        if element.block is element and element.region != INVISIBLE:
            self.end_block()
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in ("br", "p") and not self._open_tags[tag]:
            # Browsers insert a line break for these end tags even without a matching start tag.
            self.handle_data(" ")
        remaining = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > remaining:
            element = self._open[-1]
            if element.block is element and element.region != INVISIBLE:
                self.end_block()
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if self._open[-1].region != INVISIBLE:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Browsers treat "<![" as the start of a comment; the base class rejects unknown keywords.
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                TextBlock(
                    text, self._open[-1].block, min(self._linked / len(text), 1.0)
                )
            )
        self._pieces, self._linked = [], 0

    def _region(self, tag: str, attrs: dict[str, str | None]) -> int:
        parent_region = self._open[-1].region
        if (
            parent_region == INVISIBLE
            or tag in INVISIBLE_TAGS
            or (attrs and _is_hidden(attrs))
        ):
            return INVISIBLE
        if (
            tag == "main"
            or attrs.get("role") == "main"
            or (parent_region == ARTICLE_HEADER and tag in HEADING_TAGS)
        ):
            return ARTICLE
        ignore_hints = (
            tag in HEADING_TAGS
            or tag in ("html", "body")
            or self._open_tags["pre"]
            or self._open_tags["code"]
        )
        hints = set() if ignore_hints or not attrs else _extract_hints(attrs)
        boilerplate_markers = hints & BOILERPLATE_HINTS | {tag} & BOILERPLATE_TAGS
        if boilerplate_markers or parent_region == BOILERPLATE:
            return (
                ARTICLE_HEADER
                if boilerplate_markers == {"header"}
                and parent_region in (ARTICLE, ARTICLE_HEADER)
                else BOILERPLATE
            )
        if tag == "form":
            return FORM
        return (
            ARTICLE
            if tag == "article"
            or (parent_region != ARTICLE_HEADER and hints & ARTICLE_HINTS)
            else parent_region
        )


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    return "hidden" in attrs or bool(HIDING_STYLE.search(attrs.get("style") or ""))


def _extract_hints(attrs: dict[str, str | None]) -> set[str]:
    attr_text = DESCRIPTIVE_CLASS.sub(
        "", " ".join(attrs.get(name) or "" for name in ("id", "class", "role"))
    )
    return {word.lower() for word in HINT_WORD.findall(attr_text)}
