"""HTML parsing into a sequence of leaf blocks: the runs of text between block-level tags."""

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

# Zone labels inferred from a page's markup.
CONTENT = "content"
BOILERPLATE = "boilerplate"
UNMARKED = "unmarked"
# Boilerplate containers that some sites use to wrap the whole page, including the article.
_FRAME = "frame"

# HTML tag categories.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu "
    "nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
LANDMARK_TAGS = _BOILERPLATE_TAGS | {"article", "main"}
# tag -> (siblings, containers): the tag closes an open sibling unless a container lies in between.
_IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}
# Keywords commonly used in class, id and role attributes.
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright footer header masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply search "
    "share sidebar social sponsor sponsored subscribe widget".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate an element's role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|tag|category)-\S*")
# Very long numeric character references exceed Python's integer string conversion limit.
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{100,};?")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """A text block with its enclosing block-level tags, zone and link density."""

    text: str
    tag: str
    ancestors: frozenset[str]
    zone: str
    link_share: float


class _Element(NamedTuple):
    tag: str
    block_depth: int
    ancestors: frozenset[str]
    zone: str
    is_unread: bool


def leaf_blocks(html: str | None) -> list[Block]:
    """Return the visible, non-blank blocks in document order, with whitespace collapsed.

    Character references are decoded. Common cases of missing or unmatched end tags are handled as
    in a browser, and nesting depth is unlimited. If a page has content in an ``article`` element,
    the content zone is restricted to that element.
    """
    parser = _BlockParser()
    # Treat marked sections as comments, as browsers do; HTMLParser may otherwise reject them.
    parser.feed(_OVERSIZED_CHAR_REF.sub("\ufffd", html or "").replace("<![", "<!_["))
    parser.close()

    if not any(
        block.zone == CONTENT and "article" in block.ancestors
        for block in parser.blocks
    ):
        return parser.blocks
    return [
        (
            block._replace(zone=UNMARKED)
            if block.zone == CONTENT and "article" not in block.ancestors
            else block
        )
        for block in parser.blocks
    ]


def _classify_zone(tag: str, keywords: set[str], parent_zone: str) -> str:
    """Return an element's zone. Only ``main`` overrides an inherited boilerplate zone."""
    if tag in ("html", "body", "main"):
        return CONTENT if tag == "main" else parent_zone
    if parent_zone != BOILERPLATE and (
        tag == "form" or "sidebar" in keywords and keywords & _CONTENT_WORDS
    ):
        return _FRAME
    if (
        parent_zone == BOILERPLATE
        or tag in _BOILERPLATE_TAGS
        or keywords & _BOILERPLATE_WORDS
    ):
        return BOILERPLATE
    return (
        CONTENT
        if tag == "article" or parent_zone != _FRAME and keywords & _CONTENT_WORDS
        else parent_zone
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [_Element("body", 0, frozenset(), UNMARKED, False)]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._texts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            self._end_implied(tag)
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return

        _, block_depth, ancestors, parent_zone, is_skipped = self._stack[-1]
        keywords, is_hidden = _parse_attributes(attrs)
        # A header inside an article contains its title, so it inherits the parent zone.
        is_article_header = tag == "header" and "article" in ancestors
        zone = (
            parent_zone
            if is_article_header
            else _classify_zone(tag, keywords, parent_zone)
        )
        is_skipped = is_skipped or is_hidden or tag in _SKIPPED_TAGS
        if is_block:
            element = _Element(
                tag, len(self._stack), ancestors | {tag}, zone, is_skipped
            )
        else:
            is_inline_boilerplate = (
                parent_zone != zone == BOILERPLATE and "pre" not in ancestors
            )
            element = _Element(
                tag,
                block_depth,
                ancestors,
                parent_zone,
                is_skipped or is_inline_boilerplate,
            )
        self._depths[tag].append(len(self._stack))
        self._stack.append(element)

    def handle_endtag(self, tag: str) -> None:
        depth = self._depths[tag][-1]
        if tag in _BLOCK_TAGS and (depth or tag == "p"):
            self._end_block()
            self._close(depth)
        elif depth > self._stack[-1].block_depth or self._stack[depth].is_unread:
            self._close(depth)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_unread:
            self._texts.append(data)
            self._link_chars += len(data) if self._depths["a"][-1] else 0

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_implied(self, tag: str) -> None:
        if (
            not self._stack[-1].is_unread
            or self._stack[self._depths["p"][-1]].is_unread
        ):
            self._close(self._depths["p"][-1])
        if tag in _IMPLICIT_CLOSE_RULES:
            sibling_depth, container_depth = (
                max(self._depths[name][-1] for name in names)
                for names in _IMPLICIT_CLOSE_RULES[tag]
            )
            self._close(sibling_depth if sibling_depth > container_depth else 0)

    def _close(self, depth: int) -> None:
        while 0 < depth < len(self._stack):
            self._depths[self._stack.pop().tag].pop()

    def _end_block(self) -> None:
        if not self._texts:
            return
        raw_text = "".join(self._texts)
        if text := " ".join(raw_text.split()):
            parent = self._stack[self._stack[-1].block_depth]
            link_density = self._link_chars / len(raw_text.strip())
            zone = BOILERPLATE if parent.zone == _FRAME else parent.zone
            self.blocks.append(
                Block(text, parent.tag, parent.ancestors, zone, link_density)
            )
        self._texts, self._link_chars = [], 0


def _parse_attributes(
    attributes: list[tuple[str, str | None]],
) -> tuple[set[str], bool]:
    """Return an element's class, id, role and itemprop keywords, and whether it is hidden."""
    keywords, is_hidden = set(), False
    for name, value in attributes:
        if name in ("class", "id", "role", "itemprop"):
            cleaned_value = _MODIFIER_CLASS_PATTERN.sub("", value or "")
            keywords.update(word.lower() for word in _NAME_WORD.findall(cleaned_value))
        elif (
            name == "hidden"
            or name == "style"
            and re.search(r"display:\s*none", value or "")
        ):
            is_hidden = True
    return keywords, is_hidden
