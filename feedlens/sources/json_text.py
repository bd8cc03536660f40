"""Split JSON text without deserialising its values, for the few pages Spark cannot parse."""

import json
import re

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SCALAR = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|true|false|null"
_WHITESPACE = r"[ \t\n\r]*+"
_VALUE = re.compile(
    rf"{_WHITESPACE}({_STRING}|{_SCALAR}|\[{_WHITESPACE}\]|\{{{_WHITESPACE}\}}|\[|\{{)"
)
_KEY = re.compile(rf"{_WHITESPACE}({_STRING}){_WHITESPACE}:")
_AFTER_VALUE = re.compile(rf"{_WHITESPACE}([,\]}}]|\Z)")
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


def _expect(pattern: re.Pattern, text: str, position: int) -> re.Match:
    if not (match := pattern.match(text, position)):
        raise ValueError(f"No JSON at position {position}")
    return match


def parts(text: str) -> list[tuple[str | None, str]]:
    """Split a JSON object or array into top-level (key, raw text) pairs. Scalars yield no pairs.

    Raises ValueError unless ``text`` is exactly one JSON value. There is no size or depth limit.
    """
    if not text.rstrip().endswith(_CLOSING_BRACKETS.get(text.lstrip()[:1], "")):
        raise ValueError("The JSON is cut off")
    members = []
    bracket_stack = []
    position = 0
    key = None
    start = 0
    while True:
        key_match = (
            _expect(_KEY, text, position) if bracket_stack[-1:] == ["}"] else None
        )
        value_match = _expect(_VALUE, text, key_match.end() if key_match else position)
        position = value_match.end()
        if len(bracket_stack) == 1:
            key = key_match and as_text(key_match[1])
            start = value_match.start(1)
        if value_match[1] in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[value_match[1]])
            continue
        while True:
            if len(bracket_stack) == 1:
                members.append((key, text[start:position]))
            delimiter_match = _expect(_AFTER_VALUE, text, position)
            position = delimiter_match.end()
            if bracket_stack and delimiter_match[1] == ",":
                break
            if delimiter_match[1] != (bracket_stack.pop() if bracket_stack else ""):
                raise ValueError(f"No JSON at position {delimiter_match.start(1)}")
            if not delimiter_match[1]:
                return members


def as_text(value: str) -> str | None:
    """Unescape a JSON string, map JSON null to None, and return any other value unchanged."""
    if value.startswith('"'):
        return json.loads(value).encode(errors="replace").decode()
    return None if value == "null" else value
