"""Resolution of the CSS properties that control text visibility and line breaks, from embedded and inline styles.

A rule is *certain* if its selector consists only of a tag, classes and an id. Any other rule is conditional on the
surrounding elements, the pointer state or the screen. Conditional rules never hide content and are applied only to
reveal otherwise hidden elements, so ambiguous cases keep their text. External style sheets are not part of the page
and are not applied.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import count
from typing import NamedTuple

HIDING_VALUES = frozenset("collapse hidden none".split())

# Matches style elements, plus the comments and raw-text sections in which a style tag has no effect.
_RAW_SECTION = re.compile(
    r"<!--.*?(?:-->|\Z)|<(noscript|script|style|template|textarea)(?=[\s>])([^<>]*)>(.*?)(?:</\1|\Z)",
    re.I | re.S,
)
_CONDITIONAL_MEDIA = re.compile(
    r"""\smedia\s*=(?![\s"']*(?:all|screen)\s*(?:["']|$))""", re.I
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.S)
_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)(\s*!\s*important)?"
)
_CONDITION = re.compile(r"\[[^\[\]]*\]|\([^()]*\)|:+[\w-]+")
_COMBINATOR = re.compile(r"[\s>+~]+")
_NAME = re.compile(r"[.#]?[\w-]+|\*")

_INLINE_SPECIFICITY = (1, 0, 0, 0)


class _Declaration(NamedTuple):
    """A CSS declaration for elements matching all selectors in ``names``. Sorts by ascending cascade precedence."""

    important: bool
    specificity: tuple[int, int, int, int]
    number: int
    attribute: str
    value: str
    names: frozenset[str] = frozenset()
    certain: bool = True


class Styles:
    """CSS rules collected from all ``style`` elements anywhere in a page."""

    def __init__(self, html: str):
        self._by_name = defaultdict(dict)
        self._numbers = count()
        for tag, attributes, content in _RAW_SECTION.findall(html):
            if tag.lower() == "style":
                for selectors, block, is_nested in _parse_rules(content):
                    self._add_rule(
                        selectors,
                        block,
                        certain=not is_nested
                        and not _CONDITIONAL_MEDIA.search(attributes),
                    )

    def of(self, tag: str, attributes: Mapping[str, str | None]) -> dict[str, str]:
        """Resolve the ``display``, ``visibility`` and ``white-space`` values set for an element."""
        matched = []
        if self._by_name:
            classes = (f".{name}" for name in (attributes.get("class") or "").split())
            names = {"*", tag, f"#{attributes.get('id') or ''}", *classes}
            for name in names & self._by_name.keys():
                matched += (
                    decl for decl in self._by_name[name].values() if decl.names <= names
                )
        if attributes.get("style"):
            matched += self._declarations(attributes["style"])
        style = {}
        for decl in sorted(matched):
            if decl.certain or style.get(decl.attribute) in HIDING_VALUES:
                style[decl.attribute] = decl.value
        return style

    def _declarations(self, block: str) -> list[_Declaration]:
        return [
            _Declaration(
                bool(important),
                _INLINE_SPECIFICITY,
                next(self._numbers),
                property_name,
                value,
            )
            for property_name, value, important in _DECLARATION.findall(block.lower())
        ]

    def _add_rule(self, selectors: str, block: str, certain: bool) -> None:
        declarations = self._declarations(block)
        # Replace each condition (e.g. a pseudo-class) with a "?" placeholder, which has the specificity of a class.
        for selector in (
            _CONDITION.sub("?", selectors).split(",") if declarations else ()
        ):
            subject = _NAME.findall(_COMBINATOR.split(selector.strip())[-1]) or ["*"]
            names = frozenset(
                name if name[0] in ".#" else name.lower() for name in subject
            )
            n_tags = sum(name[0] not in ".#*" for name in _NAME.findall(selector))
            specificity = (
                0,
                selector.count("#"),
                selector.count(".") + selector.count("?"),
                n_tags,
            )
            is_certain = certain and "".join(subject) == selector.strip()
            for decl in declarations:
                if is_certain or decl.value not in HIDING_VALUES:
                    self._keep_strongest(
                        decl._replace(
                            specificity=specificity, names=names, certain=is_certain
                        )
                    )

    def _keep_strongest(self, declaration: _Declaration) -> None:
        """Keep only the highest-precedence declaration per key, so large style sheets don't slow down every lookup."""
        bucket = self._by_name[min(declaration.names)]
        key = declaration.names, declaration.attribute, declaration.certain
        bucket[key] = max(bucket.get(key, declaration), declaration)


def _parse_rules(stylesheet: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selectors, its declaration block and whether it is nested, e.g. inside a media query."""
    parts = re.split("([{}])", _COMMENT.sub("", stylesheet))
    prelude_stack = []
    for text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{":
            prelude_stack.append(text.rpartition(";")[2].strip())
        elif prelude_stack and not (prelude := prelude_stack.pop()).startswith("@"):
            yield prelude, text, bool(prelude_stack)
