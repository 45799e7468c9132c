"""The subset of CSS that controls text visibility and line breaks.

Selectors may combine tags, classes, IDs and attributes with the descendant and child combinators.
They are matched during a top-down tree traversal, so no ancestor lookups are needed. Unsupported
selectors, such as ``:hover``, are ignored. Media queries are evaluated against a given viewport
size.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Hashable, Iterator
from functools import cache
from typing import NamedTuple

from liftgate.llm.html_tree import Element

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_DECLARATION = re.compile(
    r"(?<![\w-])(display|font-size|opacity|visibility|white-space)"
    r"\s*+:\s*+([\w.%-]++)\s*+(!\s*+important)?"
)
_STYLE_TEXT = re.compile(r"<style.*?(?:</style[\s/>]|\Z)", re.DOTALL | re.IGNORECASE)
_MEDIA_SIZE_CONDITION = re.compile(
    r"(min-|max-)?(?:device-)?(width|height)(:|[<>]?=?)(\d++(?:\.\d++)?|\.\d++)(px|r?em)?"
)
_COMPARISONS = {
    **dict.fromkeys(["min-:", ">="], operator.ge),
    **dict.fromkeys(["max-:", "<="], operator.le),
    ">": operator.gt,
    "<": operator.lt,
}
_EM_PIXELS = 16
_SIMPLE_SELECTOR = re.compile(
    r"""([.#]?[\w-]++|\*)|\[([\w-]++)(?:(=)["']?([^\s"'\]>]*+)["']?)?\]"""
)
_COMPOUND_SELECTOR = re.compile(r"(>?)\s*+([^\s>]++)")


class Viewport(NamedTuple):
    """The browser viewport size in pixels."""

    width: int = 1280
    height: int = 800

    def matches(self, media_queries: str) -> bool:
        """Return whether any query in the list matches. Unknown features evaluate to false."""
        for query in media_queries.lower().split(","):
            negated, query = re.fullmatch(
                r"(?s)\s*+(?:(not)\b|only\b)?(.*)", query
            ).groups()
            conditions = (
                re.sub(r"[\s()]", "", part) for part in re.split(r"\band\b", query)
            )
            if all(map(self._holds, conditions)) != bool(negated):
                return True
        return False

    def _holds(self, condition: str) -> bool:
        if size_match := _MEDIA_SIZE_CONDITION.fullmatch(condition):
            prefix, dimension, op, number, unit = size_match.groups("")
            pixels = float(number) * (_EM_PIXELS if "em" in unit else 1)
            return _COMPARISONS.get(prefix + op, operator.eq)(
                getattr(self, dimension), pixels
            )
        orientation = "landscape" if self.width > self.height else "portrait"
        return condition in ("", "all", "screen", f"orientation:{orientation}")


class _SelectorStep(NamedTuple):
    """A compound selector. Steps within a selector are numbered consecutively.

    Attributes:
        combinator: ``>`` for child, a space for descendant, or empty for the first step.
        keys: Simple selectors an element must match, such as ``p``, ``.note`` or ``[role=menu]``.
        declarations: The rule's ``(priority, property, value)`` tuples, on the last step only.
    """

    number: int
    combinator: str
    keys: frozenset[str]
    declarations: list[tuple[tuple, str, str]]


class MatchState(NamedTuple):
    """Step numbers matched by an element (``here``) and by it or any ancestor (``so_far``)."""

    here: frozenset[int] = frozenset()
    so_far: frozenset[int] = frozenset()


class StyleSheet:
    """A page's CSS rules, indexed by one key per selector step."""

    def __init__(self, source: str, viewport: Viewport) -> None:
        self._steps: dict[str, list[_SelectorStep]] = {}
        self._size = 0
        for selectors, block in _iter_screen_rules(source, viewport):
            declarations = _DECLARATION.findall(block.lower())
            for selector in selectors.split(",") if declarations else ():
                self._add(selector, declarations)

    def __len__(self) -> int:
        return self._size

    def cascade(
        self, element: Element, parent: MatchState
    ) -> tuple[dict[str, str], MatchState]:
        """Return an element's cascaded properties and the match state for its children.

        Precedence is ``!important``, then inline style, then specificity, then source order.
        """
        steps = list(self._matching(element, parent)) if self._steps else []
        declarations = [
            declaration for step in steps for declaration in step.declarations
        ]
        if "style" in element.attributes:
            inline = _DECLARATION.findall(element.attributes["style"].lower())
            declarations += _rank_declarations(inline, is_inline=True)
        matched = frozenset(step.number for step in steps)
        all_matched = (
            parent.so_far if matched <= parent.so_far else parent.so_far | matched
        )
        return {name: value for _, name, value in sorted(declarations)}, MatchState(
            matched, all_matched
        )

    def _add(self, selector: str, declarations: list[tuple[str, str, str]]) -> None:
        parts = _COMPOUND_SELECTOR.findall(selector.strip())
        if any(_SIMPLE_SELECTOR.sub("", compound) for _, compound in parts):
            return
        key_types = ""
        for pos, (combinator, compound) in enumerate(parts, 1):
            keys = [
                _selector_key(*simple) for simple in _SIMPLE_SELECTOR.findall(compound)
            ]
            key_types += "".join(key[0] if key[0] in "#.[*" else "t" for key in keys)
            specificity = (
                key_types.count("#"),
                key_types.count(".") + key_types.count("["),
                key_types.count("t"),
            )
            self._size += 1
            ranked = _rank_declarations(
                declarations if pos == len(parts) else [], specificity, self._size
            )
            step = _SelectorStep(
                self._size, (combinator or " ") * (pos > 1), frozenset(keys), ranked
            )
            self._steps.setdefault(keys[-1], []).append(step)

    def _matching(
        self, element: Element, parent: MatchState
    ) -> Iterator[_SelectorStep]:
        tag, attributes, _ = element
        keys = {"*", tag, f"#{attributes.get('id', '')}"}
        keys.update(f".{name}" for name in attributes.get("class", "").split())
        for name, value in attributes.items():
            keys.update((f"[{name}]", f"[{name}={value}]"))
        for key in keys:
            for step in self._steps.get(key, ()):
                prior_matches = parent.here if step.combinator == ">" else parent.so_far
                if (
                    not step.combinator or step.number - 1 in prior_matches
                ) and step.keys <= keys:
                    yield step


def make_style_key_fn(html: str) -> Callable[[Element], Hashable]:
    """Build a function that keys elements by style-relevant features, without parsing the page."""

    @cache
    def get_style_tokens() -> set[str]:
        return {
            "hidden",
            *re.findall(r"[\w-]+", "".join(_STYLE_TEXT.findall(html)).lower()),
        }

    def get_style_key(element: Element) -> Hashable:
        tag, attributes, _ = element
        names = [attributes.get("id", ""), *attributes.get("class", "").split()]
        return (
            tag,
            *(name for name in names if name.lower() in get_style_tokens()),
            *(
                attribute
                for attribute in attributes.items()
                if attribute[0] in get_style_tokens()
            ),
            *_DECLARATION.findall(attributes.get("style", "").lower()),
        )

    return get_style_key


def _iter_screen_rules(source: str, viewport: Viewport) -> Iterator[tuple[str, str]]:
    """Yield the selectors and declaration block of each rule that applies to the viewport."""
    # One entry per open brace: its prelude, and whether the rules nested inside it apply.
    stack = [("", True)]
    for content, brace in _UP_TO_BRACE.findall(_COMMENT.sub("", source)):
        if brace == "{":
            prelude = content.rpartition(";")[2].strip()
            media_matches = prelude.startswith("@media") and viewport.matches(
                prelude.removeprefix("@media")
            )
            stack.append((prelude, stack[-1][1] and media_matches))
        elif len(stack) > 1:
            selectors, _ = stack.pop()
            if stack[-1][1]:
                # The commas in a selector like ``:not(a, b, c)`` do not start new selectors.
                yield re.sub(r"\([^()]*+\)", "()", selectors), content


def _selector_key(name: str, attribute: str, equals: str, value: str) -> str:
    if attribute:
        return f"[{attribute.lower()}{equals}{value}]"
    return name if name[0] in ".#" else name.lower()


def _rank_declarations(
    declarations: list[tuple[str, str, str]],
    *sort_keys: object,
    is_inline: bool = False,
) -> list[tuple[tuple, str, str]]:
    return [
        ((bool(important), is_inline, *sort_keys, pos), name, value)
        for pos, (name, value, important) in enumerate(declarations)
    ]
