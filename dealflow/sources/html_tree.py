"""A small element tree over the standard library's ``html.parser``.

Stored pages are ordinary, sometimes sloppy HTML (unclosed ``<br>``, stray
end tags, entities), which XML-based XPath rejects.  This module builds just
enough of a tree for the page extractors: elements with tag, attributes,
children and document order, and the text rule the extractors share - text
nodes with entities decoded, each trimmed, empty ones dropped, joined by one
space.  It runs inside ``mapInPandas`` tasks, one page at a time.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
                       "source", "track", "wbr"})
# Elements whose start closes an open element of the same tag (HTML's optional end tags).
SELF_CLOSING_SIBLINGS = frozenset({"li", "p"})


class Element:
    __slots__ = ("tag", "attrs", "children", "parent", "order")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None", order: int):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        self.order = order

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_classes(self, *names: str) -> bool:
        own = self.classes
        return all(n in own for n in names)

    def get(self, name: str):
        return self.attrs.get(name)

    def elements(self):
        """Descendant elements in document order (the element itself excluded)."""
        stack = [c for c in reversed(self.children) if isinstance(c, Element)]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Element))

    def nodes(self):
        """Descendant elements and text nodes in document order."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            yield node
            if isinstance(node, Element):
                stack.extend(reversed(node.children))

    def find_all(self, tag: str | None = None, classes: tuple = ()) -> list["Element"]:
        return [e for e in self.elements() if (tag is None or e.tag == tag) and e.has_classes(*classes)]

    def find(self, tag: str | None = None, classes: tuple = ()) -> "Element | None":
        for e in self.elements():
            if (tag is None or e.tag == tag) and e.has_classes(*classes):
                return e
        return None

    def child_elements(self, tag: str | None = None) -> list["Element"]:
        return [c for c in self.children if isinstance(c, Element) and (tag is None or c.tag == tag)]

    def following(self, number: int) -> list["Element"]:
        """Up to ``number`` sibling elements right after this one, with nothing but white space between."""
        found = []
        for node in self.parent.children[self.parent.children.index(self) + 1:]:
            if isinstance(node, Element):
                found.append(node)
            elif node.strip():
                break
            if len(found) == number:
                break
        return found

    def has_ancestor(self, tag: str, classes: tuple = ()) -> "Element | None":
        node = self.parent
        while node is not None:
            if node.tag == tag and node.has_classes(*classes):
                return node
            node = node.parent
        return None

    def text(self) -> str:
        parts = (n.strip() for n in self.nodes() if isinstance(n, str))
        return " ".join(p for p in parts if p)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None, 0)
        self.stack = [self.root]
        self.count = 0

    def _new(self, tag, attrs):
        self.count += 1
        node = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1], self.count)
        self.stack[-1].children.append(node)
        return node

    def handle_starttag(self, tag, attrs):
        if tag in SELF_CLOSING_SIBLINGS and self.stack[-1].tag == tag:
            self.stack.pop()
        node = self._new(tag, attrs)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self._new(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str) -> Element:
    """Parse markup into an :class:`Element` tree rooted at ``#document``."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root
