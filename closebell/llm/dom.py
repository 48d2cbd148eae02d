"""Lenient HTML parser that builds a tree of block elements, with inline markup flattened into text leaves."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser

TEXT_NODE = "#text"

# HTML tag categories: void elements (no end tag), block-level elements, and elements that render no prose.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set("blockquote dl figure ol p pre ul".split())
BLOCK_TAGS = PROSE_TAGS | set(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer form header hgroup legend"
    " li main menu nav section summary table tbody td tfoot th thead tr".split()
)
NON_CONTENT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open siblings it implicitly closes and the containers that limit the search for them.
IMPLIED_END_TAGS = {
    "a": ({"a"}, NON_CONTENT_TAGS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
# Tags and ARIA roles that explicitly mark an element as boilerplate.
BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
# Words in a class or id: boilerplate keywords, qualifiers that only describe position or form, and leading
# modifiers that make the name describe a state or property of the element, as in ``has-comments``.
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer"
    " masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sidebar"
    " social sponsor sponsored subscribe".split()
)
QUALIFIER_WORDS = set(
    "area article articles bar block body bottom box button buttons container content entry form global header icons"
    " inline inner item js left link links list main media page panel post posts primary reader right section side"
    " signup site slot stories text thread top unit user widget wrap wrapper".split()
)
MODIFIER_WORDS = set("cat category has hide is no show tag topic with without".split())

_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class BoilerplateSignal(IntEnum):
    """How strongly the markup indicates that a block is boilerplate."""

    NONE = 0
    # A class or id mixes a boilerplate keyword with unrelated words, like ``related-work``.
    HINTED = 1
    # A class or id contains only boilerplate keywords and qualifiers, like ``top-ad``, or the block is a form.
    NAMED = 2
    # The tag or ARIA role is boilerplate by definition.
    DECLARED = 3


@dataclass(slots=True, eq=False)
class Node:
    """A block or text node. Nodes can align if they share a ``label``: the tag plus the first class or id, minus digits."""

    label: str
    mark: BoilerplateSignal = BoilerplateSignal.NONE
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0


def parse_html(html: str) -> list[Node]:
    """Parse any string and return the root, then all text nodes and blocks containing text, in document order.

    Character references are decoded, and whitespace is collapsed to single spaces.
    """
    builder = _TreeBuilder()
    builder.feed(html)
    # Unparsed input is either an unterminated tag or comment, which browsers drop, or text ending in a reference.
    if not _MARKUP_START.match(builder.rawdata):
        builder.close()
    builder.end_text()
    root, *nodes = traverse_preorder(builder.root)
    for node in (*reversed(nodes), root):
        node.children = [
            child for child in node.children if child.children or child.text
        ]
    return [root, *(node for node in nodes if node.children or node.text)]


def traverse_preorder[Tree](root: Tree) -> list[Tree]:
    """Return all nodes of a tree in pre-order, each before its ``children``."""
    nodes, stack = [], [root]
    while stack:
        nodes.append(stack.pop())
        stack += reversed(nodes[-1].children)
    return nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("body")
        # Stack of open elements as (tag, node receiving its content), plus an index of stack positions by tag.
        self._open: list[tuple[str, Node]] = [("", self.root)]
        self._open_tags: defaultdict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self._parts.append(" ")
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS and self._open_tags["p"]:
            self._end_sibling({"p"}, NON_CONTENT_TAGS)
        if tag in IMPLIED_END_TAGS:
            self._end_sibling(*IMPLIED_END_TAGS[tag])

        _, node = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = (
            tag in NON_CONTENT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
        signal = self._mark(tag, attributes.get("role", ""), names)
        if is_hidden or signal >= BoilerplateSignal.NAMED or tag in BLOCK_TAGS:
            self.end_text()
            parent = node
            node = Node(
                " ".join([tag, *_NAME_WORD.findall("".join(names[:1]))]), signal
            )
            if not is_hidden:
                parent.children.append(node)
        self._open_tags[tag].append(len(self._open))
        self._open.append((tag, node))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self.end_text()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._open[-1][1] is not self._open[-2][1]:
                self.end_text()
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag].pop()

    def handle_data(self, data: str) -> None:
        self._parts.append(data)
        if self._open_tags["a"]:
            self._link_chars += len(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` sections as comments, like browsers do. The base class fails on most of them."""
        return self.parse_bogus_comment(start, report)

    def end_text(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self._open[-1][1].children.append(
                Node(TEXT_NODE, text=text, link_chars=min(len(text), self._link_chars))
            )
        self._parts, self._link_chars = [], 0

    def _end_sibling(self, siblings: set[str], containers: set[str]) -> None:
        if (position := self._innermost(siblings)) > self._innermost(containers):
            self.handle_endtag(self._open[position][0])

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (
                positions[-1]
                for positions in map(self._open_tags.get, tags)
                if positions
            ),
            default=0,
        )

    def _mark(self, tag: str, role: str, names: list[str]) -> BoilerplateSignal:
        # Two exemptions: an article's header holds its title, and a heading's class or id is often derived from its text.
        in_article = bool(self._open_tags["article"] or self._open_tags["main"])
        if (
            tag in BOILERPLATE_TAGS
            or role in BOILERPLATE_ROLES
            or tag == "header"
            and not in_article
        ):
            return BoilerplateSignal.DECLARED
        if tag == "form":
            return BoilerplateSignal.NAMED
        return max(
            (
                _classify_name(name, in_article)
                for name in names
                if tag not in HEADING_TAGS
            ),
            default=BoilerplateSignal.NONE,
        )


@lru_cache(maxsize=1 << 12)
def _classify_name(name: str, in_article: bool) -> BoilerplateSignal:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not any(
        word in BOILERPLATE_WORDS or word == "header" and not in_article
        for word in words
    ):
        return BoilerplateSignal.NONE
    if words[0] in MODIFIER_WORDS:
        return BoilerplateSignal.NONE
    return (
        BoilerplateSignal.NAMED
        if all(word in BOILERPLATE_WORDS or word in QUALIFIER_WORDS for word in words)
        else BoilerplateSignal.HINTED
    )
