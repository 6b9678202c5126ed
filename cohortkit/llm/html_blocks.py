"""Parse an HTML page into a sequence of leaf blocks and extract features for classifying them."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Inline elements, void elements, and elements whose content is not visible page text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "body": {"head"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in tag names, classes, IDs and roles that indicate boilerplate or main content.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising alert aside banner breadcrumb breadcrumbs"
    " button comment comments complementary consent contentinfo cookie cookies copyright dialog"
    " discussion disqus foot footer form gdpr legal login masthead menu modal nav navbar navigation"
    " newsletter notice pager pagination popup promo recommended related replies reply respond"
    " search share sharing side sidebar signup social sponsor sponsored subscribe tags teaser"
    " toolbar topbar trending widget".split()
)
CONTENT_WORDS = frozenset("article content entry main post prose story".split())

_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MAX_ANCESTOR_DISTANCE = 3


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element with its own and inherited hints (``marks``) and the block range it spans.

    ``furniture_depth`` counts the boilerplate elements among this element and its ancestors.
    """

    tag: str = "page"
    parent: "_Element | None" = None
    marks: frozenset[str] = frozenset()
    depth: int = 0
    furniture_depth: int = 0
    is_hidden: bool = False
    is_embedded: bool = False
    is_link: bool = False
    first_block: int = 0
    end_block: float = float("inf")

    def holds(self, block_index: int) -> bool:
        return self.first_block <= block_index < self.end_block


class Block(NamedTuple):
    """A run of text between block-level tags, with whitespace collapsed."""

    text: str
    link_chars: int
    element: _Element

    @property
    def container(self) -> _Element:
        """The element that contains this block and its siblings."""
        has_multiple_blocks = self.element.end_block - self.element.first_block > 1
        return self.element if has_multiple_blocks else self.element.parent


class _BlockParser(HTMLParser):
    """HTML parser that closes elements implicitly, like a browser, and skips unmatched end tags."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def _block_element(self) -> _Element:
        top = self._open[-1]
        return (
            top.parent if top.tag in _INLINE_TAGS or top.tag in _IGNORED_TAGS else top
        )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, min(self._link_chars, len(text)), self._block_element())
            )
        self._pieces, self._link_chars = [], 0

    def _close(self, tag: str) -> None:
        while True:
            closed = self._open.pop()
            closed.end_block = len(self.blocks)
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "br" and not self._after_break:
            self._pieces.append(" ")
            self._after_break = True
        elif not (
            tag in _INLINE_TAGS or tag in _IGNORED_TAGS or self._open[-1].is_embedded
        ):
            if not self._open[-1].is_hidden:
                self._end_block()
            while tag != "br" and self._block_element().tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(self._block_element().tag)
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        hints = (
            set() if tag in _INLINE_TAGS else _extract_element_hints(tag, attributes)
        )
        element = _Element(
            tag,
            self._block_element(),
            parent.marks if hints <= parent.marks else parent.marks | hints,
            depth=self._block_element().depth + 1,
            furniture_depth=parent.furniture_depth + ("furniture" in hints),
            is_embedded=parent.is_embedded or tag in _IGNORED_TAGS,
            is_hidden=parent.is_hidden or is_hidden or tag in _IGNORED_TAGS,
            is_link=parent.is_link or (tag == "a" and "href" in attributes),
            first_block=len(self.blocks),
        )
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if not self._open_tags[tag]:
            return
        if tag in _INLINE_TAGS:
            innermost = next(
                e
                for e in reversed(self._open)
                if e.tag == tag or e.tag not in _INLINE_TAGS
            )
            if innermost.tag != tag:
                return
        elif tag not in _IGNORED_TAGS and not self._block_element().is_hidden:
            self._end_block()
        self._close(tag)

    def handle_data(self, data):
        if not self._open[-1].is_hidden:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) * self._open[-1].is_link
            self._after_break &= data.isspace()

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, report)

    def close(self):
        # If the page was truncated inside a tag or comment, don't emit the remainder as text.
        if re.match(r"<[a-zA-Z!/?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()
        for element in self._open[1:]:
            element.end_block = len(self.blocks)


def _extract_element_hints(tag: str, attributes: dict[str, str]) -> set[str]:
    if tag in ("html", "body"):
        return set()
    attribute_text = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    )
    words = {tag, *map(str.lower, _NAME_PART_PATTERN.findall(attribute_text))}
    if words & BOILERPLATE_WORDS:
        return {tag, "furniture"}
    return {tag, *(["content"] if words & CONTENT_WORDS else []), *(words & {"header"})}


def leaf_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order.

    A single ``<br>`` becomes a space, and two in a row end the block.
    """
    parser = _BlockParser()
    # Python's int() rejects strings with thousands of digits. Such character references are out of
    # range anyway, so replace them before parsing.
    parser.feed(re.sub(r"&#[0-9]{100,};?", "\ufffd", html))
    parser.close()
    return parser.blocks


def _find_main_container(blocks: list[Block], title_index: int) -> _Element:
    """Return the likeliest article container, scored by non-link text and title proximity."""
    scores = Counter()
    for block in blocks:
        weight = 0.01**block.element.furniture_depth * (
            4 if "content" in block.element.marks else 1
        )
        scores[block.container] += weight * (len(block.text) - block.link_chars)
    for container in {
        block.container for block in blocks[title_index : title_index + 2]
    }:
        scores[container] *= 4
    return max(scores, key=scores.get)


def extract_block_features(blocks: list[Block]) -> list[list[str]]:
    """Return each block's feature names, derived from its text and its ancestors' tags and hints.

    Ancestors shared with the main container are distinguished from the block's own, so a page-wide
    form or ``with-sidebar`` wrapper does not mark the article as boilerplate.
    """
    if not blocks:
        return []
    h1_indices = [i for i, block in enumerate(blocks) if block.element.tag == "h1"]
    title_index = min(
        h1_indices, key=lambda i: blocks[i].element.furniture_depth, default=len(blocks)
    )
    ancestors = [main_container := _find_main_container(blocks, title_index)]
    while ancestors[-1].parent and len(ancestors) < _MAX_ANCESTOR_DISTANCE:
        ancestors.append(ancestors[-1].parent)
    # An article rarely extends beyond the lowest common ancestor of its main container and title.
    scope = next(
        (ancestor for ancestor in ancestors if ancestor.holds(title_index)), None
    )

    def build_features(index: int, block: Block) -> list[str]:
        common_ancestors = [ancestor for ancestor in ancestors if ancestor.holds(index)]
        distance_prefix = f"kin{len(ancestors) - len(common_ancestors)}"
        own_hints = block.element.marks - main_container.marks - {"furniture"}
        if block.element.furniture_depth > (
            common_ancestors[0].furniture_depth if common_ancestors else 0
        ):
            own_hints |= {"furniture"}
        location_feature = f"{distance_prefix}:{'furniture' in own_hints}:{'content' in block.element.marks}"
        text_features = (
            f"tag={block.element.tag}",
            f"words={min(block.text.count(' ').bit_length(), 6)}",
            f"links={round(4 * block.link_chars / len(block.text))}",
            f"sentence={block.text[-1] in '.!?。'}",
            f"copyright={'©' in block.text}",
            f"before_title={index < title_index if h1_indices else None}",
        )
        return [
            location_feature,
            f"in_scope={scope and scope.holds(index)}",
            f"{distance_prefix}:in_scope={scope and scope.holds(index)}",
            f"{distance_prefix}:nesting={max(-2, min(block.container.depth - main_container.depth, 2))}",
            f"{distance_prefix}:shared={common_ancestors[0].tag if common_ancestors else None}",
            f"{distance_prefix}:shared_content={bool(common_ancestors) and 'content' in common_ancestors[0].marks}",
            *(f"own={hint}" for hint in sorted(own_hints)),
            *(
                f"furniture:{feature}"
                for feature in text_features
                if "furniture" in own_hints
            ),
            *(
                f"lacks={hint}"
                for hint in sorted(main_container.marks - block.element.marks)
            ),
            *text_features,
            *(f"{distance_prefix}:{feature}" for feature in text_features),
        ]

    return [build_features(index, block) for index, block in enumerate(blocks)]
