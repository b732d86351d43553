"""Extract article content from a page after its site template has been removed."""

from __future__ import annotations

from collections.abc import Container

from arcloom.llm.markup import HEADING_TAGS, INLINE_TAGS, Element

# Tags that make up body text.
_LINE_TAGS = INLINE_TAGS | HEADING_TAGS | {"p"}
PROSE_TAGS = _LINE_TAGS | {"pre", "blockquote", "ul", "ol", "li", "dl", "figure"}


def extract_article_text(root: Element) -> str:
    """Return the text of the page's marked articles, falling back to its main content block."""
    _remove_boilerplate(root)
    articles = find_marked_articles(root)
    for element in articles or [root]:
        element.delete(_find_link_lists(element).__contains__)
    return " ".join(
        filter(
            None, (article.text() for article in articles or [_find_main_content(root)])
        )
    )


def find_marked_articles(
    root: Element, preserved: Container[Element] = ()
) -> list[Element]:
    """Find the outermost ``article`` elements, falling back to those with content-like names.

    Candidates much shorter than the longest, or alongside one with the headline, are dropped as
    teasers or comments. Without such a headline, all are dropped if they are a tiny fraction of
    the page.
    """
    for is_marked in (lambda e: e.tag == "article", lambda e: e.is_content):
        candidates, outside_size, stack = [], 0, [root]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                outside_size += len(node.strip())
            elif (node.is_furniture and node not in preserved) or node.tag == "a":
                continue
            elif is_marked(node):
                candidates.append(node)
            else:
                stack += node.children[::-1]
        with_headline = [
            e for e in candidates if e.tag == "article" and _find_headline(e)
        ]
        max_size = max(
            (article.size for article in with_headline or candidates), default=0
        )
        if with_headline or (candidates and max_size * 20 >= outside_size):
            return [
                e
                for e in with_headline or candidates
                if e.size * 4 >= max_size or _find_headline(e)
            ]
    return []


def _find_headline(element: Element) -> Element | None:
    return next((e for e in element.elements() if e.tag == "h1" and e.size), None)


def _remove_boilerplate(root: Element) -> None:
    """Remove elements marked up as menus, headers, ads, comments or similar boilerplate.

    Elements that wrap the whole article are preserved regardless of name, as is the headline in
    an article's own header.
    """
    wrappers = _find_article_wrappers(root)
    stack = find_marked_articles(root, wrappers)
    while stack:
        node = stack.pop()
        if node.is_furniture and node not in wrappers:
            if not (headline := _find_headline(node)):
                continue
            node.children, node.is_furniture = headline.children, False
        stack += [child for child in node.children if not isinstance(child, str)]
    root.delete(lambda element: element.is_furniture and element not in wrappers)


def _find_article_wrappers(root: Element) -> set[Element]:
    """Find the elements that contain the page's ``main``, or its headline and most of its text."""
    wrappers: set[Element] = set()
    with_headline: set[Element] = set()
    for element in reversed(list(root.elements())):
        children = [child for child in element.children if not isinstance(child, str)]
        if element.tag == "h1" or not with_headline.isdisjoint(children):
            with_headline.add(element)
        has_most_text = (
            element in with_headline
            and _direct_prose_size(element) * 2 > root.size - root.in_links
        )
        is_article = has_most_text or (
            element.tag == "article" and element in with_headline
        )
        if element.tag == "main" or is_article or not wrappers.isdisjoint(children):
            wrappers.add(element)
    return wrappers - {
        element for element in wrappers if element.tag in ("header", "aside")
    }


def _find_link_lists(root: Element) -> set[Element]:
    """Find containers with multiple links, high link density and no prose paragraphs."""
    link_lists: set[Element] = set()
    with_prose: set[Element] = set()
    n_links: dict[Element, int] = {}
    for element in reversed(list(root.elements()) if root.in_links else []):
        children = [child for child in element.children if not isinstance(child, str)]
        n_links[element] = (element.tag == "a") + sum(
            n_links[child] for child in children
        )
        is_prose = element.tag == "p" and element.in_links * 2 < element.size
        if is_prose or not with_prose.isdisjoint(children):
            with_prose.add(element)
        elif n_links[element] > 1 and element.in_links * 5 > element.size * 4:
            link_lists.add(element)
    return {element for element in link_lists if element.tag not in _LINE_TAGS}


def _prose_size(node: Element | str) -> int:
    if isinstance(node, str):
        return len(node.strip())
    return node.size - node.in_links if node.tag in PROSE_TAGS else 0


def _direct_prose_size(element: Element) -> int:
    """Return the total prose length of a container's direct children."""
    return 0 if element.tag in PROSE_TAGS else sum(map(_prose_size, element.children))


def _find_main_content(root: Element) -> Element:
    """Return the section of the page from the headline to the end of the article body.

    The body is the container with the most prose, plus similar siblings. If there is a headline,
    the first container after it with a substantial share of that length is used instead, since
    comments can be longer than the article.
    """
    elements = list(root.elements())
    headline = _find_headline(root)
    parents = {child: parent for parent in elements for child in parent.children}
    body = max(elements, key=_direct_prose_size)
    if headline:
        candidates = [parents[headline], *elements[elements.index(headline) :]]
        threshold = _direct_prose_size(body) / 4 + headline.size
        body = next((e for e in candidates if _direct_prose_size(e) > threshold), body)

    ancestor_paths = [_get_ancestor_path(e, parents) for e in (body, headline or body)]
    common_ancestor = next(e for e in ancestor_paths[0] if e in ancestor_paths[1])
    if common_ancestor is body and not headline:
        common_ancestor = parents.get(body, body)
    signatures = {
        (e.tag, e.attributes)
        for e in ancestor_paths[0]
        if parents.get(e) is common_ancestor
    }

    def is_main_content(child: Element | str) -> bool:
        if common_ancestor is body and _prose_size(child):
            return True
        if isinstance(child, str):
            return False
        is_similar = (child.tag, child.attributes) in signatures and _has_paragraphs(
            child
        )
        return is_similar or child in ancestor_paths[0] or child in ancestor_paths[1]

    content = Element("div")
    indices = [
        i for i, child in enumerate(common_ancestor.children) if is_main_content(child)
    ]
    content.children = (
        common_ancestor.children[indices[0] : indices[-1] + 1] if indices else []
    )
    return content


def _has_paragraphs(element: Element) -> bool:
    return any(
        not isinstance(child, str) and child.tag == "p" for child in element.children
    )


def _get_ancestor_path(
    element: Element, parents: dict[Element | str, Element]
) -> dict[Element, None]:
    """Return an element and its ancestors, ordered from the element up to the root."""
    path = {element: None}
    while element := parents.get(element):
        path[element] = None
    return path
