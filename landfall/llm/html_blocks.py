"""Parse an HTML page into text blocks and the hashed element subtrees that contain them."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

from xxhash import xxh64

# Tag categories, based on the HTML standard.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "p blockquote pre li dt dd td th figcaption".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | frozenset(
    "address article aside body caption center details dialog div dl fieldset figure footer form "
    "header hgroup html legend main menu nav ol section summary table tbody tfoot thead tr "
    "ul".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Boilerplate is identified by tag, ARIA role, or a keyword in the class or id.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe".split()
)
# Names with these prefixes describe a layout or topic and are ignored: "has-sidebar", "tag-cookies".
_QUALIFIERS = frozenset("category has no tag with without".split())
_LABEL_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Subtree(NamedTuple):
    """An element spanning blocks ``first`` to ``last``. ``prose`` flags likely article content."""

    hash: int
    first: int
    last: int
    prose: bool


class Page(NamedTuple):
    """A parsed page. Blocks that the markup places outside the main content are None."""

    blocks: list[str | None]
    subtrees: list[Subtree]


def read_page(html: str) -> Page:
    """Parse any string as HTML, closing unclosed elements and ignoring unmatched end tags."""
    parser = _PageParser()
    # Browsers treat marked sections as comments, whereas HTMLParser rejects unknown ones.
    parser.feed(html.replace("<![", "<! ["))
    return parser.page()


@dataclass(slots=True)
class _Element:
    tag: str
    first_block: int
    content: xxh64
    scope: str | None = None
    in_scope: bool = False
    unseen: bool = False
    furniture: bool = False
    holds_title: bool = False
    holds_article: bool = False


class _PageParser(HTMLParser):
    """Hashes each element from its tag, text and children. Attributes and inline markup are
    excluded, so a menu has the same hash on every page even if it highlights the current one.
    """

    def __init__(self):
        super().__init__()
        self._stack = [_Element("", 0, xxh64())]
        self._n_open = Counter()
        self._pending: list[str] = []
        self._blocks: list[str] = []
        self._subtrees: list[Subtree] = []
        self._ranges: dict[str, list[Subtree]] = {
            "furniture": [],
            "article": [],
            "main": [],
        }

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BREAK_TAGS:
            self._pending.append(" ")
        elif tag in _BLOCK_TAGS:
            while self._stack[-1].tag in ("p", *_IMPLICITLY_CLOSED_TAGS.get(tag, ())):
                self._close_element()
            self._open_element(tag, dict(attrs))
        elif tag in _NON_TEXT_TAGS or self._n_open[tag]:
            self._open_element(tag, dict(attrs))
        elif attrs and tag not in _VOID_TAGS and self._is_furniture(tag, dict(attrs)):
            self._open_element(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag]:
            while self._close_element() != tag:
                pass
        elif tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._pending.append(" ")

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._pending.append(data)

    def page(self) -> Page:
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.close()
        while len(self._stack) > 1:
            self._close_element()
        self._end_block()

        content_mask = [not inside for inside in self._covered("furniture")]
        for scope in ("article", "main"):
            scoped_mask = [
                keep and inside
                for keep, inside in zip(content_mask, self._covered(scope))
            ]
            if any(scoped_mask):
                content_mask = scoped_mask
                break
        offsets = [0, *accumulate(map(len, self._blocks))]
        subtrees = [
            Subtree(
                digest,
                first,
                last,
                is_prose or 2 * (offsets[last + 1] - offsets[first]) > offsets[-1],
            )
            for digest, first, last, is_prose in self._subtrees
        ]
        return Page(
            [text if keep else None for text, keep in zip(self._blocks, content_mask)],
            subtrees,
        )

    def _open_element(self, tag: str, attrs: dict[str, str | None]) -> None:
        parent = self._stack[-1]
        skip_text = parent.unseen or tag in _NON_TEXT_TAGS
        if not skip_text:
            self._end_block()
        role = attrs.get("role") or tag
        scope = role if role in ("article", "main") else None
        in_scope = parent.in_scope or scope is not None
        element = _Element(
            tag, len(self._blocks), xxh64(tag.encode()), scope, in_scope, skip_text
        )
        element.furniture = self._is_furniture(tag, attrs)
        element.holds_title = tag == "h1"
        self._stack.append(element)
        self._n_open[tag] += 1

    def _close_element(self) -> str:
        if not self._stack[-1].unseen:
            self._end_block()
        element = self._stack.pop()
        parent = self._stack[-1]
        self._n_open[element.tag] -= 1
        if element.first_block == len(self._blocks):
            return element.tag

        digest = element.content.digest()
        is_prose = element.in_scope or element.tag in _PARAGRAPH_TAGS
        signed_hash = int.from_bytes(digest, signed=True)
        subtree = Subtree(
            signed_hash, element.first_block, len(self._blocks) - 1, is_prose
        )
        self._subtrees.append(subtree)
        if element.scope:
            self._ranges[element.scope].append(subtree)
            element.holds_article |= element.scope == "main" or element.holds_title
        # A wrapper around the article is not boilerplate, even if its class is "sidebar-layout".
        if element.furniture and not element.holds_article:
            self._ranges["furniture"].append(subtree)
        parent.content.update(digest)
        parent.holds_title |= element.holds_title
        parent.holds_article |= element.holds_article
        return element.tag

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self._blocks.append(text)
                self._stack[-1].content.update(text.encode())
            self._pending.clear()

    def _is_furniture(self, tag: str, attrs: dict[str, str | None]) -> bool:
        in_scope = self._stack[-1].in_scope
        if tag in _BOILERPLATE_TAGS or (tag == "header" and not in_scope):
            return True
        if not attrs or tag in ("html", "body") or self._n_open["pre"]:
            return False
        tokens = _tokenize_label(attrs.get("class"))
        # Skip ids in headings: they are anchors derived from the text, such as "related-work".
        if tag not in _HEADING_TAGS and self._stack[-1].tag not in _HEADING_TAGS:
            tokens |= _tokenize_label(attrs.get("id"))
        return (
            not tokens.isdisjoint(_BOILERPLATE_KEYWORDS)
            or ("header" in tokens and not in_scope)
            or attrs.get("role") in _BOILERPLATE_ROLES
            or "hidden" in attrs
            or _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "") is not None
        )

    def _covered(self, kind: str) -> list[bool]:
        """Return a mask of the blocks that are inside an element of the given kind."""
        depth_deltas = [0] * (len(self._blocks) + 1)
        for subtree in self._ranges[kind]:
            depth_deltas[subtree.first] += 1
            depth_deltas[subtree.last + 1] -= 1
        return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


@lru_cache(maxsize=1024)
def _tokenize_label(label: str | None) -> frozenset[str]:
    """Split a class or id into lowercase words, skipping names that start with a qualifier."""
    names = (
        [word.lower() for word in _LABEL_WORD_PATTERN.findall(name)]
        for name in (label or "").split()
    )
    return frozenset(
        word for words in names if _QUALIFIERS.isdisjoint(words[:1]) for word in words
    )
