"""Anchors and element texts of untidy HTML.

Nesting cannot be expressed with built-in functions, so one pass over each page runs in Python. Tag names ignore case.
Comments and scripts hold neither elements nor text. An unclosed element ends with its parent or the page, and
an end tag that closes nothing is ignored.
"""

import re
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from html import unescape
from itertools import repeat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# The characters that betray markup which has leaked into a text.
MARKUP_CHARS = "<>&/"

# The HTML elements that never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | script(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</script\s*>|\Z)
            | (?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>
            | [a-z/!?][^>]*+>?
         )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_SELF_CLOSING = ("/", " /", '"/', "'/")


@dataclass(slots=True)
class _Element:
    """An element's extent in the page and in the page's list of text pieces; None means the end of the page."""

    name: str
    attributes: str
    start: int
    first_piece: int
    end: int | None = None
    end_piece: int | None = None


def anchors(html: Column) -> Column:
    """The page's anchors that have an ``href``, in order, as structs of the decoded ``href`` and the raw ``markup``."""

    def find(pages: pa.Array) -> pa.Array:
        found = [_extract_anchors(page or "") for page in pages.to_pylist()]
        return pa.array(
            found, pa.list_(pa.struct({"href": pa.string(), "markup": pa.string()}))
        )

    return arrow_udf(find, "array<struct<href:string,markup:string>>")(html)


def element_texts(html: Column, tags: Column, container: str = "div") -> Column:
    """For each of ``tags`` a struct of the ``tag`` and the ``fragments`` of text its elements hold, in opening order.

    Only elements inside the page's first ``container`` count. A fragment includes the text of nested elements and has
    its entities decoded.
    """

    def find(pages: pa.Array, wanted: pa.Array) -> pa.Array:
        found = [
            list(
                zip(
                    names,
                    _extract_text_fragments(page or "", names, container) or repeat([]),
                )
            )
            for page, names in zip(pages.to_pylist(), wanted.to_pylist())
        ]
        return pa.array(
            found,
            pa.list_(
                pa.struct({"tag": pa.string(), "fragments": pa.list_(pa.string())})
            ),
        )

    return arrow_udf(find, "array<struct<tag:string,fragments:array<string>>>")(
        html, tags
    )


def fragments_by_tag(
    html: Column, tags: Sequence[str], container: str = "div"
) -> Column:
    """The fragments of ``element_texts`` as one array for each of the tags; null if the page has no ``container``."""

    def find(pages: pa.Array) -> pa.Array:
        found = [
            _extract_text_fragments(page or "", tags, container)
            for page in pages.to_pylist()
        ]
        return pa.array(found, pa.list_(pa.list_(pa.string())))

    return arrow_udf(find, "array<array<string>>")(html)


def is_text(fragment: Column) -> Column:
    """Whether a fragment is free of ``MARKUP_SIGNS``."""
    return ~fragment.rlike(f"[{MARKUP_CHARS}]")


def _extract_anchors(page: str) -> list[tuple[str, str]]:
    found = []
    for anchor in _scan(page, {"a"})[0]:
        hrefs = [
            "".join(value)
            for name, *value in _ATTRIBUTE.findall(anchor.attributes)
            if name.lower() == "href"
        ]
        if hrefs:
            found.append((unescape(hrefs[0]), page[anchor.start : anchor.end]))
    return found


def _extract_text_fragments(
    page: str, tags: Sequence[str], container: str
) -> list[list[str]] | None:
    fragments = {tag.lower(): [] for tag in tags}
    elements, pieces = _scan(page, {container, *fragments})
    box = next((element for element in elements if element.name == container), None)
    if box is None:
        return None
    for element in elements:
        if element.name in fragments and box.start < element.start < (
            box.end or len(page)
        ):
            fragments[element.name].append(
                "".join(map(unescape, pieces[element.first_piece : element.end_piece]))
            )
    return [fragments[tag.lower()] for tag in tags]


def _scan(page: str, names: Collection[str]) -> tuple[list[_Element], list[str]]:
    """The elements with the given names in opening order, and the pieces of text between all tags."""
    elements = []
    pieces = []
    stack = []
    n_open = Counter()
    position = 0
    for token in _TOKEN.finditer(page):
        pieces.append(page[position : token.start()])
        position = token.end()
        is_end, name, attributes = token.groups()
        if name is None or (name := name.lower()) in _VOID_TAGS:
            continue
        if not is_end:
            stack.append(_Element(name, attributes, token.start(), len(pieces)))
            n_open[name] += 1
            if name in names:
                elements.append(stack[-1])
        closing = n_open[name] if is_end else attributes[-2:] in _SELF_CLOSING
        while closing:
            element = stack.pop()
            n_open[element.name] -= 1
            closing = element.name != name
            element.end, element.end_piece = (
                token.start() if closing else position
            ), len(pieces)
    pieces.append(page[position:])
    return elements, pieces
