"""A small HTML tree and CSS selector matcher for use inside Spark tasks.

Pages are parsed with the standard library's ``html.parser`` and recovered the
way browsers recover common faults: void elements have no children, a block
start tag or a new ``li`` closes an open ``p`` (and a new ``li`` an open
``li``), a stray ``</p>`` makes an empty paragraph, end tags without a
matching open element are ignored, a self-closing slash on a non-void tag
is ignored, and everything still open is closed at the end.  Script and
style content is text, never markup.  Entities are decoded in text and
attribute values.

Selectors: type (``a``), class (``.x``), id (``#x``), attribute presence
(``[x]``) or value (``[x=v]``), compounds of these, and the descendant
(space), child (``>``) and adjacent-sibling (``+``) combinators.  Text of an
element is all descendant text, untrimmed.
"""

from __future__ import annotations

import re
from html import unescape
from html.entities import html5
from html.parser import HTMLParser

VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen".split()
)
# Start tags that close an open paragraph.
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li dd dt main menu nav ol p pre section "
    "summary table ul".split()
)
# Elements that bound the search for an open p or li.
SCOPE_LIMITS = frozenset("html table td th caption button marquee object applet template".split())
LIST_LIMITS = SCOPE_LIMITS | {"ul", "ol"}
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Open elements that a start tag closes, and what bounds the search for them.
CLOSED_BY = {
    "td": (("td", "th"), {"table"}), "th": (("td", "th"), {"table"}), "tr": (("tr",), {"table"}),
    "tbody": (("thead", "tbody", "tfoot"), {"table"}), "tfoot": (("thead", "tbody", "tfoot"), {"table"}),
    "option": (("option",), {"select", "datalist"}), "optgroup": (("optgroup", "option"), {"select"}),
}
# End tags of other elements, such as span, never close one of these.
SPECIAL = CLOSES_P | SCOPE_LIMITS | {"body", "head", "tr", "tbody", "thead", "tfoot", "select", "title", "textarea", "iframe"}
_ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_REFERENCE = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|([a-zA-Z0-9]+;?)(=?))")


def attribute_text(raw: str) -> str:
    """An attribute value with its character references decoded.

    A name without a semicolon counts only if nothing that could belong to a
    link's parameter follows it, so ``?a=1&region=uk`` stays as written.
    """

    def decoded(m: re.Match) -> str:
        name = m.group(1)
        if name is None or (name in html5 and not (m.group(2) and name[-1] != ";")):
            return unescape(m.group(0))
        return m.group(0)

    return _REFERENCE.sub(decoded, raw)


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def elements(self):
        return [c for c in self.children if isinstance(c, Element)]

    def text(self) -> str:
        out: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def previous_element(self) -> "Element | None":
        if self.parent is None:
            return None
        prev = None
        for c in self.parent.children:
            if c is self:
                return prev
            if isinstance(c, Element):
                prev = c
        return None


class _TreeBuilder(HTMLParser):
    # Markup inside these is text.
    CDATA_CONTENT_ELEMENTS = ("script", "style", "title", "textarea", "iframe", "noframes", "xmp")

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    @property
    def current(self) -> Element:
        return self.stack[-1]

    def _find_open(self, tag: str, limits: frozenset) -> int:
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tag:
                return i
            if t in limits:
                return -1
        return -1

    def _pop_to(self, index: int) -> None:
        del self.stack[index:]

    def _open(self, tag: str, attrs) -> Element:
        values: dict = {}
        for k, v in attrs:
            if k not in values:
                values[k] = v if v is not None else ""
        el = Element(tag, values, self.current)
        self.current.children.append(el)
        if tag not in VOID:
            self.stack.append(el)
        return el

    def handle_starttag(self, tag, attrs):
        source = self.get_starttag_text() or ""
        if "&" in source:
            found = _ATTRIBUTE.finditer(source, len(tag) + 1)
            attrs = [(m[1].lower(), None if m[2] is m[3] is m[4] is None else attribute_text(m[2] or m[3] or m[4] or "")) for m in found]
        closed, limits = CLOSED_BY.get(tag, ((), frozenset()))
        for other in closed:
            i = self._find_open(other, frozenset(limits))
            if i > 0:
                self._pop_to(i)
        if tag in HEADINGS and self.current.tag in HEADINGS:
            self._pop_to(len(self.stack) - 1)
        if tag in CLOSES_P:
            i = self._find_open("p", SCOPE_LIMITS)
            if i > 0:
                self._pop_to(i)
        if tag == "li":
            i = self._find_open("li", LIST_LIMITS)
            if i > 0:
                self._pop_to(i)
        elif tag in ("dd", "dt"):
            for other in ("dd", "dt"):
                i = self._find_open(other, LIST_LIMITS | {"dl"})
                if i > 0:
                    self._pop_to(i)
        elif tag == "a":
            i = self._find_open("a", SCOPE_LIMITS)
            if i > 0:
                self._pop_to(i)
        self._open(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in VOID:
            return
        limits = LIST_LIMITS if tag == "li" else SCOPE_LIMITS
        i = self._find_open(tag, limits if tag in ("p", "li") else frozenset() if tag in SPECIAL else SPECIAL)
        if i > 0:
            self._pop_to(i)
        elif tag == "p":
            self._open("p", [])
            self.stack.pop()

    def handle_data(self, data):
        if data and self.current.tag in ("title", "textarea"):
            data = unescape(data)
        if data:
            self.current.children.append(data)


def parse(html: str) -> Element:
    """Parse a page into a tree rooted at a ``#document`` element."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


# ---- selectors ----------------------------------------------------------------

_TOKEN = re.compile(r"\s*([>+])\s*|\s+|([^\s>+]+)")
_SIMPLE = re.compile(r"([#.]?)([-\w]+)|\[\s*([-\w:]+)\s*(?:=\s*[\"']?([^\"'\]]*)[\"']?\s*)?\]")


def _compound(text: str):
    tag, ids, classes, attrs = None, [], [], []
    pos = 0
    while pos < len(text):
        if text[pos] == "*":
            pos += 1
            continue
        m = _SIMPLE.match(text, pos)
        if not m:
            raise ValueError(f"unsupported selector part: {text!r}")
        if m.group(3) is not None:
            attrs.append((m.group(3).lower(), m.group(4)))
        elif m.group(1) == "#":
            ids.append(m.group(2))
        elif m.group(1) == ".":
            classes.append(m.group(2))
        else:
            tag = m.group(2).lower()
        pos = m.end()
    return tag, ids, classes, attrs


def compile_selector(selector: str):
    """A selector as a list of (combinator, compound), right-most last."""
    parts: list = []
    combinator = None
    for m in _TOKEN.finditer(selector.strip()):
        if m.group(1):
            combinator = m.group(1)
        elif m.group(2):
            parts.append((combinator if parts else None, _compound(m.group(2))))
            combinator = None
        elif parts:
            combinator = combinator or " "
    if not parts:
        raise ValueError("empty selector")
    return [(c if c else (" " if i else None), comp) for i, (c, comp) in enumerate(parts)]


def _matches_compound(el: Element, comp) -> bool:
    tag, ids, classes, attrs = comp
    if tag is not None and el.tag != tag:
        return False
    if ids and el.attrs.get("id") not in ids:
        return False
    if classes:
        have = el.classes()
        if any(c not in have for c in classes):
            return False
    for name, value in attrs:
        if name not in el.attrs:
            return False
        if value is not None and el.attrs[name] != value:
            return False
    return True


def _matches(el: Element, parts, i: int, scope: Element) -> bool:
    combinator, comp = parts[i]
    if not _matches_compound(el, comp):
        return False
    if i == 0:
        return True
    if combinator == ">":
        parent = el.parent
        return parent is not None and parent is not scope and _matches(parent, parts, i - 1, scope)
    if combinator == "+":
        prev = el.previous_element()
        return prev is not None and _matches(prev, parts, i - 1, scope)
    node = el.parent
    while node is not None and node is not scope:
        if _matches(node, parts, i - 1, scope):
            return True
        node = node.parent
    return False


def iter_elements(scope: Element):
    """Descendant elements of ``scope`` in document order."""
    stack = list(reversed(scope.elements()))
    while stack:
        el = stack.pop()
        yield el
        stack.extend(reversed(el.elements()))


def select(scope: Element, selector) -> list[Element]:
    """All descendants of ``scope`` matching ``selector``, in document order."""
    parts = compile_selector(selector) if isinstance(selector, str) else selector
    last = len(parts) - 1
    return [el for el in iter_elements(scope) if _matches(el, parts, last, scope)]


def select_first(scope: Element, selector) -> Element | None:
    found = select(scope, selector)
    return found[0] if found else None


def value_of(el: Element | None, attr: str | None) -> str | None:
    """An attribute (null if absent) or, with ``attr`` None, the element's text."""
    if el is None:
        return None
    if attr is None:
        return el.text()
    return el.attrs.get(attr)
