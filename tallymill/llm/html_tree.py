"""Parse HTML into a tree of visible content, inferring optional tags that were omitted."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

from tallymill.llm.html_styles import HIDING_VALUES, Styles

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
CELL_TAGS = frozenset("td th".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header "
        "hgroup hr legend li listing main nav p pre search section summary table xmp".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_UNRENDERED_TAGS = frozenset(
    "audio canvas datalist iframe noembed noframes noscript object rp script style svg template title video".split()
)
_PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
_TABLE_CONTAINER_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
_TABLE_PART_TAGS = ROW_GROUP_TAGS | CELL_TAGS | {"caption", "tr"}
_IGNORED_TAGS = frozenset("body colgroup head html".split())

# Scope boundaries: a tag cannot close elements outside the nearest enclosing boundary.
_TABLE_SCOPE = frozenset("table template".split())
_SCOPE = _TABLE_SCOPE | CELL_TAGS | {"button", "caption", "noscript", "object"}
_INLINE_SCOPE = _SCOPE | BLOCK_TAGS
_ITEM_SCOPE = _INLINE_SCOPE - {"address", "div", "p"}

# Maps a start tag to the open elements it implicitly closes and the scope to search for them.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _INLINE_SCOPE),
    "li": ({"li"}, _ITEM_SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _ITEM_SCOPE)),
    **dict.fromkeys(("optgroup", "option"), ({"option"}, _SCOPE)),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE)),
}

# Deeper elements are flattened into siblings, as in browsers, to bound recursion depth during tree traversal.
_MAX_DEPTH = 150


@dataclass(slots=True)
class Element:
    """An HTML tree node whose children are elements and ``(text, CSS white-space value)`` pairs."""

    tag: str
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)
    display: str | None = None
    white_space: str = "normal"
    rendered: bool = True
    visible: bool = True


class TreeBuilder(HTMLParser):
    """Parses a page into ``root`` and ``title``. Hidden elements are tracked but never attached to the tree.

    An element can be hidden by its tag, the ``hidden`` attribute, its ``display`` or ``visibility`` style, or by being
    a closed ``<dialog>`` or the body of a closed ``<details>``. If there are multiple titles, the first is used.
    """

    def __init__(self, html: str):
        super().__init__()
        self.root = Element("html")
        self.title = None
        self._title_element = None
        self._stack = [self.root]
        self._depths = defaultdict(list)
        text = (
            html.removeprefix("\ufeff")
            .replace("\r\n", "\n")
            .replace("\r", "\n")
            .replace("\0", "")
        )
        self._styles = Styles(text)
        # Browsers treat marked sections as comments, whereas HTMLParser would reject unknown ones.
        self.feed(text.replace("<![", "<! ["))
        # Flush any trailing text, but discard an incomplete tag or comment left by a truncated download.
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _IGNORED_TAGS or (
            tag in _TABLE_PART_TAGS and not self._enter_table(tag)
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE)
        current = self._stack[-1].tag
        if (tag in HEADING_TAGS and current in HEADING_TAGS) or (
            tag == "table" and current in _TABLE_CONTAINER_TAGS
        ):
            self.handle_endtag(tag)
        self._open(tag, dict(reversed(attrs)))
        if tag in _VOID_TAGS:
            self._unwind(len(self._stack) - 1)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        # Self-closing syntax is honored only in embedded XML (SVG, MathML) and for unrendered tags.
        if tag not in _VOID_TAGS and (
            self._depths["svg"] or self._depths["math"] or tag in _UNRENDERED_TAGS
        ):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == self._stack[-1].tag and len(self._stack) > 1:
            self._unwind(len(self._stack) - 1)
        elif tag == "br":
            self.handle_starttag(tag, [])
        else:
            closed = self._close(
                HEADING_TAGS if tag in HEADING_TAGS else {tag}, _end_tag_scope(tag)
            )
            if tag == "p" and not closed:
                self._open(tag, {})
                self._unwind(len(self._stack) - 1)

    def handle_data(self, data: str) -> None:
        parent = self._stack[-1]
        if parent is self._title_element:
            self.title = (self.title or "") + data
        elif (
            _is_child_rendered(parent, None)
            and parent.visible
            and (parent.tag not in _TABLE_CONTAINER_TAGS or data.strip())
        ):
            if parent.tag in _PREFORMATTED_TAGS and not parent.children:
                data = data.removeprefix("\n")
            parent.children.append((data, parent.white_space))

    def _open(self, tag: str, attributes: dict) -> None:
        parent = self._stack[-1]
        style = self._styles.of(tag, attributes)
        hidden = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        element = Element(
            tag, attributes, display=style.get("display", "none" if hidden else None)
        )
        element.white_space = style.get(
            "white-space", "pre" if tag in _PREFORMATTED_TAGS else parent.white_space
        )
        element.rendered = (
            _is_child_rendered(parent, tag)
            and tag not in _UNRENDERED_TAGS
            and element.display != "none"
        )
        visibility = style.get("visibility")
        element.visible = visibility == "visible" or (
            parent.visible and visibility not in HIDING_VALUES
        )
        if element.rendered and len(self._stack) > _MAX_DEPTH:
            parent.children.append(
                Element(
                    "div" if tag in _TABLE_PART_TAGS else tag, display=element.display
                )
            )
            element.children = parent.children
        elif element.rendered:
            parent.children.append(element)
        if tag == "title" and not (
            self._title_element or self._depths["svg"] or self._depths["template"]
        ):
            self._title_element = element
        self._depths[tag].append(len(self._stack))
        self._stack.append(element)

    def _enter_table(self, tag: str) -> bool:
        """Close or insert elements until the current one can contain this table tag. Return False outside a table."""
        if (
            not self._depths["table"]
            or self._stack[self._nearest(_TABLE_SCOPE)].tag != "table"
        ):
            return False
        parent_tags = (
            _TABLE_CONTAINER_TAGS
            if tag in CELL_TAGS
            else ROW_GROUP_TAGS | {"table"} if tag == "tr" else {"table"}
        )
        self._unwind(self._nearest(parent_tags) + 1)
        if self._stack[-1].tag == "table" and (tag in CELL_TAGS or tag == "tr"):
            self._open("tbody", {})
        if self._stack[-1].tag != "tr" and tag in CELL_TAGS:
            self._open("tr", {})
        return True

    def _close(self, tags: Iterable[str], scope: Iterable[str]) -> bool:
        """Close the innermost open element in ``tags`` and its descendants, unless a ``scope`` boundary intervenes."""
        depth = self._nearest(tags)
        if not depth or depth < self._nearest(scope):
            return False
        self._unwind(depth)
        return True

    def _nearest(self, tags: Iterable[str]) -> int:
        return max(
            (depths[-1] for depths in map(self._depths.get, tags) if depths), default=0
        )

    def _unwind(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack.pop()
            self._depths[element.tag].pop()
            if element.children is self._stack[-1].children and (
                element.tag in BLOCK_TAGS or element.tag in _TABLE_PART_TAGS
            ):
                element.children.append(Element("div"))


def _end_tag_scope(tag: str) -> frozenset[str]:
    if tag in _UNRENDERED_TAGS:
        return frozenset()
    if tag in _TABLE_PART_TAGS or tag == "table":
        return _TABLE_SCOPE
    return _SCOPE if tag in _INLINE_SCOPE else _INLINE_SCOPE


def _is_child_rendered(parent: Element, child_tag: str | None) -> bool:
    return parent.rendered and (
        parent.tag != "details" or child_tag == "summary" or "open" in parent.attributes
    )
