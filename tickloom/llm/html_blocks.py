"""Parse HTML, including malformed markup, into block-level elements and their text blocks."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Layout containers, followed by the full set of tags that start a new text block.
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer header hgroup "
        "legend li menu nav ol p pre summary tfoot th thead ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is excluded from the page text.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# The open elements that each start tag implicitly closes, for pages that omit end tags.
_IMPLIED_END_TAGS = {
    tag: peers for peers in ({"li"}, {"dt", "dd"}, {"td", "th"}) for tag in peers
} | {"tr": {"td", "th", "tr"}}

# Tags and class, id or role keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads adv advert adverts advertisement adsbygoogle promo sponsor sponsored".split()
)
_LAYOUT_WORDS = _ADVERT_WORDS | frozenset(
    "breadcrumb breadcrumbs comments contentinfo footer masthead nav navbar pagination replies sidebar toolbar".split()
)
# Combined with other words, these can also describe real content, as in "related-work" or "social-impact".
_AMBIGUOUS_WORDS = frozenset(
    "banner comment complementary consent cookie cookies dialog menu modal navigation newsletter notice popup "
    "related reply share sharing social subscribe widget".split()
)
# First-line labels that identify a boilerplate container when its markup does not.
_BOILERPLATE_LABEL = re.compile(
    r"(\d+ |reader |user )?(comments?|replies|responses|advertisement|sponsored|related(?P<subject> \w+)?)[\W\d]*",
    re.I,
)
# Boilerplate levels, and the weight that each level gives an element's text when locating the article.
UNMARKED, HINTED, DECLARED, _HIDDEN = range(4)
_BOILERPLATE_WEIGHTS = (1, 1 / 4, 1 / 32, 0)

_MARKUP = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|<!--.*?(?:-->|\Z)|<[!?][^>]*>?""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Python refuses to parse integers with thousands of digits. Eight significant digits already exceed the Unicode range.
_OVERLONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``token`` hashes its DOM path, so the same tag at different paths gets different tokens."""

    parent: "Element | None"
    tag: str
    token: int
    mark: int = UNMARKED
    weight: float = 1

    @property
    def furniture(self) -> bool:
        """Whether this element or any ancestor is marked as boilerplate."""
        return self.weight < 1


class Block(NamedTuple):
    """A run of text directly inside an element. ``token`` hashes the text together with the element's DOM path."""

    element: Element
    text: str
    token: int
    unlinked_chars: int


class Page(NamedTuple):
    """Elements and text blocks in document order. The first element is the root."""

    elements: list[Element]
    blocks: list[Block]


def _hash_token(parent: Element, content: str) -> int:
    return xxh3_64_intdigest(content.encode(), parent.token) >> 1


def _parse_attributes(attribute_text: str) -> tuple[str, list[set[str]], bool]:
    """Return the letters of the first class (or else the id), the words of each class, id and role, and a hidden flag."""
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(attribute_text)
    }
    names = [
        *attributes.get("class", "").split(),
        attributes.get("id", ""),
        attributes.get("role", ""),
    ]
    semantic_names = (
        name
        for name in names
        if name and not name.startswith(("has-", "no-", "with-", "tag-", "category-"))
    )
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    word_sets = [
        set(map(str.lower, _NAME_WORD.findall(name))) for name in semantic_names
    ]
    return "".join(_NAME_WORD.findall(names[0])), word_sets, is_hidden


def _classify_name(words: set[str]) -> int:
    if words & _LAYOUT_WORDS or words and words <= _AMBIGUOUS_WORDS:
        return DECLARED
    return HINTED if words & _AMBIGUOUS_WORDS else UNMARKED


class _PageParser:
    def __init__(self):
        self.current = Element(None, "body", 0)
        self.page = Page([self.current], [])
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.linked_chars, self.in_link = 0, False
        self.muted_by: list[str] = []

    def text(self, raw: str) -> None:
        if not self.muted_by:
            self.pieces.append(
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            self.linked_chars += self.in_link * len(self.pieces[-1])

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                unlinked_chars = max(0, len(text) - self.linked_chars)
                self.page.blocks.append(
                    Block(
                        self.current,
                        text,
                        _hash_token(self.current, f" {text}"),
                        unlinked_chars,
                    )
                )
            self.pieces, self.linked_chars = [], 0

    def start_tag(self, tag: str, attribute_text: str) -> None:
        if tag in _BLOCK_TAGS:
            self._open(tag, attribute_text)
        elif tag == "a":
            self.in_link = "href" in attribute_text.lower()
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag in self.muted_by:
            self.muted_by.append(tag)
        elif (
            attribute_text
            and tag not in _VOID_TAGS
            and tag not in ("html", "body")
            and not self.muted_by
        ):
            _, word_sets, is_hidden = _parse_attributes(attribute_text)
            self.muted_by = (
                [tag]
                if is_hidden or any(words & _ADVERT_WORDS for words in word_sets)
                else []
            )

    def end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            tag = (
                self.current.tag
                if tag in HEADING_TAGS and self.current.tag in HEADING_TAGS
                else tag
            )
            while self.open_tags[tag] and self._close() != tag:
                pass
        elif tag == "a":
            self.in_link = False
        elif tag in self.muted_by:
            self.muted_by.pop()

    def _open(self, tag: str, attribute_text: str) -> None:
        while self.current.tag == "p" or self.current.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        self.end_block()
        name, word_sets, is_hidden = (
            _parse_attributes(attribute_text) if attribute_text else ("", [], False)
        )
        words = {tag}.union(*word_sets)
        is_page_header = "header" in words and (
            self.current.parent is None or "site" in words
        )
        mark = (
            DECLARED
            if is_page_header or tag in _BOILERPLATE_TAGS
            else max(map(_classify_name, word_sets), default=UNMARKED)
        )
        self.current = Element(
            self.current,
            tag,
            _hash_token(self.current, f"{tag}.{name}"),
            _HIDDEN if is_hidden else mark,
        )
        self.page.elements.append(self.current)
        self.open_tags[tag] += 1

    def _close(self) -> str:
        self.end_block()
        closed, self.current, self.muted_by = self.current, self.current.parent, []
        self.open_tags[closed.tag] -= 1
        return closed.tag


def compute_subtree_totals(
    elements: list[Element], counts: Counter[Element]
) -> Counter[Element]:
    """Add each element's count to all of its ancestors, updating ``counts`` in place."""
    for element in reversed(elements[1:]):
        if element in counts:
            counts[element.parent] += counts[element]
    return counts


def compute_content_weights(
    elements: list[Element], blocks: list[Block]
) -> Counter[Element]:
    """Count the non-link characters of ``blocks`` in each element's subtree, down-weighting boilerplate."""
    direct_weights: Counter[Element] = Counter()
    for block in blocks:
        direct_weights[block.element] += block.unlinked_chars * block.element.weight
    return compute_subtree_totals(elements, direct_weights)


def _find_boilerplate_containers(blocks: list[Block]) -> Iterator[tuple[Element, int]]:
    """Yield each innermost container that starts with a boilerplate label, along with its boilerplate level."""
    visited = set()
    for block in blocks:
        element, container = block.element, None
        while element.parent and element not in visited:
            visited.add(element)
            element, container = element.parent, container or (
                element if element.tag in ("div", "section") else None
            )
        if container and (label := _BOILERPLATE_LABEL.fullmatch(block.text)):
            yield container, HINTED if label["subject"] else DECLARED


def _weight_visible_content(page: Page) -> Page:
    """Assign element weights and drop hidden content. Wrappers holding an h1 or main and most of the text are unmarked."""
    weights = compute_content_weights(*page)
    landmarks = compute_subtree_totals(
        page.elements,
        Counter(element for element in page.elements if element.tag in ("h1", "main")),
    )
    for container, mark in _find_boilerplate_containers(page.blocks):
        container.mark = max(container.mark, mark)
    for element in page.elements[1:]:
        if element.parent.mark == _HIDDEN:
            element.mark = _HIDDEN
        elif element in landmarks and 2 * weights[element] > weights[page.elements[0]]:
            element.mark = UNMARKED
        element.weight = element.parent.weight * _BOILERPLATE_WEIGHTS[element.mark]
    visible_elements = [element for element in page.elements if element.mark != _HIDDEN]
    return Page(
        visible_elements,
        [block for block in page.blocks if block.element.mark != _HIDDEN],
    )


def parse_page(html: str, with_furniture: bool = False) -> Page:
    """Parse HTML into a ``Page``, decoding character references and collapsing whitespace. A ``<br>`` ends a block.

    Hidden blocks are always dropped. Boilerplate blocks are dropped unless ``with_furniture`` is true.
    """
    parser = _PageParser()
    position = 0
    unclosed_tags = set()
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        position, (closing, tag, attribute_text) = markup.end(), markup.groups("")
        tag = tag.lower()
        if closing:
            parser.end_tag(tag)
        elif tag not in _NON_CONTENT_TAGS:
            parser.start_tag(tag, attribute_text)
        elif tag not in unclosed_tags and not attribute_text.endswith("/"):
            if end_match := re.compile(f"</{tag}", re.I).search(html, position):
                position = end_match.start()
            elif tag in ("script", "style"):
                position = len(html)
            else:
                unclosed_tags.add(tag)
    parser.text(html[position:])
    parser.end_block()
    page = _weight_visible_content(parser.page)
    return Page(
        page.elements,
        [
            block
            for block in page.blocks
            if with_furniture or not block.element.furniture
        ],
    )
