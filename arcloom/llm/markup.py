"""Parse HTML into an element tree with subtree hashes and boilerplate/content hints."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Callable, Iterator

from xxhash import xxh3_64_intdigest

# HTML tag names, grouped by parsing behaviour and semantics.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd "
    "label mark nobr q rb rp rt ruby s samp select small span strike strong sub sup svg time tt u "
    "var wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer form header menu nav object select svg "
    "template video".split()
)

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "a": ({"a"}, set()),
}

# Keywords in a class, id or role that indicate boilerplate or main content.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disqus footer gdpr header masthead menu menubar modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noembed|noframes"
_TOKEN = re.compile(
    rf"""([^<]++)
    | <({_RAW_TEXT_TAGS})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\2\b[^>]*+>?|\Z))
    | <(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
    | <!--.*?(?:-->|\Z)
    | <[!?/][^>]*+>?
    | (<)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


class Element:
    """An HTML element whose ``children`` are elements and text nodes.

    ``digest`` hashes the tags and text of the whole subtree. Attributes are excluded because link
    targets and "current" classes vary between pages that share a template.
    """

    def __init__(self, tag: str, attributes: str = "") -> None:
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []
        self.is_furniture = tag in BOILERPLATE_TAGS
        self.is_content = tag in ("article", "main")
        self.digest = self.size = self.in_links = 0
        if attributes and tag not in ("html", "body"):
            self._read_hints(attributes)

    def _read_hints(self, attributes: str) -> None:
        words = set()
        for name, value in _ATTRIBUTE.findall(attributes):
            name, value = name.lower(), value.strip("\"'")
            if name == "hidden" or (name == "style" and _INVISIBLE.search(value)):
                self.is_furniture = True
            elif name in ("class", "id", "role", "itemprop"):
                names = " ".join(
                    n for n in value.split() if not n.startswith(_STATE_PREFIXES)
                )
                words.update(part.lower() for part in _NAME_PARTS.findall(names))
        self.is_furniture |= self.tag != "main" and not words.isdisjoint(
            BOILERPLATE_WORDS
        )
        self.is_content |= self.tag not in INLINE_TAGS and not words.isdisjoint(
            CONTENT_WORDS
        )

    def close(self) -> None:
        """Compute the digest and character counts once the subtree is complete."""
        parts = [self.tag]
        for child in self.children:
            if isinstance(child, str):
                parts += child.split()
            else:
                parts.append(f"<{child.digest}>")
        self.digest = xxh3_64_intdigest(" ".join(parts).encode()) >> 1
        self.measure()

    def measure(self) -> None:
        """Recompute the subtree's total and link text lengths from its children."""
        self.size = self.in_links = 0
        for child in self.children:
            if isinstance(child, str):
                self.size += len(child.strip())
            else:
                self.size += child.size
                self.in_links += child.in_links
        if self.tag == "a":
            self.in_links = self.size

    def elements(self) -> Iterator[Element]:
        """Yield this element and its descendant elements in document order."""
        stack = [self]
        while stack:
            yield (element := stack.pop())
            stack += [
                child for child in element.children[::-1] if not isinstance(child, str)
            ]

    def delete(self, predicate: Callable[[Element], bool]) -> int:
        """Clear the outermost subtrees matching ``predicate`` and return the number cleared."""
        n_deleted = 0
        for element in self.elements():
            if element.children and predicate(element):
                element.children = []
                n_deleted += 1
        for element in reversed(list(self.elements()) if n_deleted else []):
            element.measure()
        return n_deleted

    def text(self) -> str:
        """Return the subtree's text, with blocks separated by spaces and whitespace collapsed."""
        parts, stack = [], [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(html.unescape(_OVERLONG_CHAR_REF.sub("\ufffd", node)))
            elif node.tag in INLINE_TAGS and node.tag != "br":
                stack += node.children[::-1]
            else:
                stack += [" ", *node.children[::-1], " "]
        return " ".join("".join(parts).split())


class _TreeBuilder:
    """Builds the element tree, inferring omitted end tags and ignoring unmatched ones."""

    def __init__(self) -> None:
        self.path = [Element("#page")]
        # Maps each tag to the indices of its open elements in ``path``.
        self._open: defaultdict[str, list[int]] = defaultdict(list)

    def start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE_TAGS:
            self.end("p")
        if tag in _IMPLIED_END_TAGS:
            self._end_nearest(*_IMPLIED_END_TAGS[tag])
        element = Element(tag, attributes)
        self.path[-1].children.append(element)
        if tag in VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            element.close()
        else:
            self._open[tag].append(len(self.path))
            self.path.append(element)

    def end(self, tag: str) -> None:
        if tag in HEADING_TAGS:
            self._end_nearest(HEADING_TAGS, set())
        elif self._open[tag]:
            while self.pop() != tag:
                pass

    def pop(self) -> str:
        element = self.path.pop()
        element.close()
        self._open[element.tag].pop()
        return element.tag

    def _end_nearest(self, tags: frozenset[str] | set[str], scope: set[str]) -> None:
        if any(self._open[tag] for tag in tags):
            _, nearest = max((self._open[tag][-1:], tag) for tag in tags | scope)
            while nearest in tags and self.pop() != nearest:
                pass


def parse(page: str) -> Element:
    """Parse possibly malformed HTML into a tree, dropping comments, scripts and styles."""
    builder = _TreeBuilder()
    root = builder.path[0]
    for text, _, closing_slash, tag, attributes, literal_bracket in _TOKEN.findall(
        page.lstrip("\ufeff")
    ):
        if text or literal_bracket:
            builder.path[-1].children.append(text or literal_bracket)
        elif closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    while builder.path[-1] is not root:
        builder.pop()
    root.close()
    return root
