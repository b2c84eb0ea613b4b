"""Strict JSON parsing and serialization in Python, with unlimited nesting depth and lossless numbers."""

from __future__ import annotations

import json
import re
import sys
from collections import deque
from collections.abc import Callable
from decimal import MAX_EMAX, MAX_PREC, MIN_EMIN, Context, Decimal, InvalidOperation
from typing import NamedTuple

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Beyond this limit, use scientific notation: expanding the zeros could turn a few bytes into gigabytes.
MAX_EXPANDED_ZEROS = 100_000

_EXACT_CONTEXT = Context(prec=MAX_PREC, Emin=MIN_EMIN, Emax=MAX_EMAX)
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)
_LITERALS = {None: b"null", True: b"true", False: b"false"}


class Number(NamedTuple):
    """A JSON number stored as its original text."""

    sent: str

    def as_double(self) -> str:
        """Return the shortest double representation, preserving integers and values that overflow a double."""
        if self.sent.lstrip("-").isdigit():
            return "0" if self.sent == "-0" else self.sent
        double_repr = repr(float(self.sent))
        return self.sent if "inf" in double_repr else double_repr

    def without_loss(self) -> str:
        """Return the ``as_double`` representation if it is lossless, otherwise the original text."""
        double_repr = self.as_double()
        return (
            double_repr
            if double_repr == self.sent
            or Number(double_repr).by_value() == self.by_value()
            else self.sent
        )

    def by_value(self) -> str:
        """Return the canonical decimal representation, without redundant zeros."""
        try:
            value = _EXACT_CONTEXT.normalize(Decimal(self.sent)) or Decimal(0)
        except InvalidOperation:
            return self.sent
        return format(
            value,
            (
                "f"
                if abs(value.adjusted()) <= len(self.sent) + MAX_EXPANDED_ZEROS
                else "e"
            ),
        )


def read(text: str) -> object:
    """Parse JSON, representing numbers as ``Number``. Raise ``ValueError`` if the text is not strict JSON."""
    try:
        return _decode(text, deque())
    except RecursionError:
        pass
    # Decode the innermost containers first, using NaN as a placeholder for each child in its parent's text.
    stack: list[tuple[list[str], deque]] = [([], deque())]
    offset = 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in ("[", "{"):
            stack[-1][0].append(text[offset : token.start()] + " NaN ")
            stack.append(([], deque()))
            offset = token.start()
        elif token[0] in ("]", "}") and len(stack) > 1:
            fragments, children = stack.pop()
            stack[-1][1].append(
                _decode("".join(fragments) + text[offset : token.end()], children)
            )
            offset = token.end()
    fragments, children = stack.pop()
    return _decode("".join(fragments) + text[offset:], children)


def write(value: object, spell: Callable[[Number], str]) -> bytes:
    """Serialize a value to UTF-8 JSON, with sorted keys and one space after each comma and colon."""
    chunks, stack = [], [value]
    while stack:
        item = stack.pop()
        if isinstance(item, bytes):
            chunks.append(item)
        elif isinstance(item, str):
            # UTF-8 cannot encode lone surrogates, so keep them as JSON escapes.
            chunks.append(
                json.encoder.encode_basestring(item).encode(errors="backslashreplace")
            )
        elif isinstance(item, Number):
            chunks.append(spell(item).encode())
        elif isinstance(item, dict):
            members = [
                part for key in sorted(item) for part in (b", ", key, b": ", item[key])
            ]
            stack += [b"}", *members[:0:-1], b"{"]
        elif isinstance(item, list):
            stack += [
                b"]",
                *[part for element in item for part in (b", ", element)][:0:-1],
                b"[",
            ]
        else:
            chunks.append(_LITERALS[item])
    return b"".join(chunks)


def _decode(text: str, children: deque) -> object:
    def resolve_placeholder(constant: str) -> object:
        if not children:
            raise ValueError(f"{constant} is not JSON")
        return children.popleft()

    return json.loads(
        text, parse_int=Number, parse_float=Number, parse_constant=resolve_placeholder
    )
