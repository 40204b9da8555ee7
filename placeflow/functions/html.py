"""A small lenient HTML reader for use inside ``mapInPandas`` tasks.

Spark's XPath functions need well-formed XML, which locator pages rarely are,
so each executor parses pages with the standard library's ``html.parser`` into
a light element tree.  Only the selections the page layouts need are offered:
tag and class tests, first/all descendants, direct children, attributes and
three readings of "text" (all descendant text, direct text nodes, first direct
text node).  Entities are decoded by the parser.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from html.parser import HTMLParser

# Elements that never have content.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# An open element of the key's tag is closed when a new one of the same group
# starts, unless one of the boundary tags lies in between (as browsers do).
_IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th"}, {"table", "thead", "tbody", "tfoot"}),
    "option": ({"option"}, {"select", "datalist"}),
    "p": ({"p"}, {"div", "td", "li", "body", "table", "section", "article"}),
}


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    # -- selection ---------------------------------------------------------
    def iter(self):
        """All descendant elements in document order (self excluded)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def find_all(self, tag: str | None = None, cls: str | None = None, **attrs):
        return [e for e in self.iter() if e.matches(tag, cls, **attrs)]

    def find(self, tag: str | None = None, cls: str | None = None, **attrs):
        for e in self.iter():
            if e.matches(tag, cls, **attrs):
                return e
        return None

    def kids(self, tag: str | None = None, cls: str | None = None):
        return [c for c in self.children if isinstance(c, Element) and c.matches(tag, cls)]

    def matches(self, tag: str | None = None, cls: str | None = None, **attrs) -> bool:
        if tag is not None and self.tag != tag:
            return False
        if cls is not None and not all(c in self.classes() for c in cls.split()):
            return False
        for k, v in attrs.items():
            if self.attrs.get(k.replace("_", "-")) != v:
                return False
        return True

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def get(self, name: str):
        return self.attrs.get(name)

    # -- text --------------------------------------------------------------
    def text(self) -> str:
        """All descendant text, joined with no separator."""
        out: list[str] = []
        stack: list = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)

    def direct_texts(self) -> list[str]:
        """The element's own text nodes, in order."""
        return [c for c in self.children if isinstance(c, str)]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.cur = self.root
        self.broken = False

    def _attrs(self, attrs):
        out: dict = {}
        for k, v in attrs:
            out.setdefault(k, "" if v is None else v)
        return out

    def handle_starttag(self, tag, attrs):
        rule = _IMPLIED.get(tag)
        if rule is not None:
            closes, bounds = rule
            node = self.cur
            while node is not None and node.tag not in bounds:
                if node.tag in closes:
                    self.cur = node.parent
                    break
                node = node.parent
        el = Element(tag, self._attrs(attrs), self.cur)
        self.cur.children.append(el)
        if tag not in VOID:
            self.cur = el

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Element(tag, self._attrs(attrs), self.cur))

    def handle_endtag(self, tag):
        node = self.cur
        while node is not None and node.tag != tag:
            node = node.parent
        if node is None or node.parent is None:
            return  # a stray end tag is ignored
        self.cur = node.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def is_table(el: Element) -> bool:
    return el.tag == "table"


def parse_html(body: str | None, holds_records: Callable[[Element], bool] = is_table) -> tuple[Element | None, bool]:
    """Parse ``body`` leniently; return the document and whether it is complete.

    A page is incomplete (cut off) when it ends inside a tag, or inside an
    element that ``holds_records`` (a table, a card) and that neither its own
    end tag nor that of an enclosing element closes.  Other unclosed elements
    are read as browsers read them.
    """
    if body is None:
        return None, False
    b = _TreeBuilder()
    try:
        b.feed(body)
        leftover = b.rawdata
        b.close()
    except Exception:
        return None, False
    complete = not leftover.strip() or "<" not in leftover
    node = b.cur
    while complete and node is not None:
        complete = not holds_records(node)
        node = node.parent
    return b.root, complete


class _MarkReader(HTMLParser):
    """Collects the elements and classes of start tags."""

    def __init__(self):
        super().__init__()
        self.marks: set[str] = set()

    def handle_starttag(self, tag, attrs):
        classes = next((value for name, value in attrs if name == "class"), None)
        self.marks.update(f"{tag}.{c}" for c in re.split(r"[ \t\n\f\r]+", classes or "") if c)


def class_marks(body: str | None) -> set[str]:
    """Every ``element.class`` of the page's start tags; tags in comments or scripts and a tag cut off don't count."""
    reader = _MarkReader()
    # Without close(), what the page's end cuts off stays unread.
    reader.feed(body or "")
    return reader.marks
