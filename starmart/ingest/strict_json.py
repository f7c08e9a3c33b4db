"""Strict parser for a single JSON object, with no limit on nesting depth or on number, key or string length."""

import json
import re
from dataclasses import dataclass

_TOKEN = re.compile(
    r"""[ \t\n\r]*+(?:
        (?P<text>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
      | (?P<number>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)
      | (?P<word>true|false|null)
      | (?P<sign>.|\Z))""",
    re.VERBOSE | re.DOTALL,
)
_CLOSING_BRACKETS = {"{": "}", "[": "]"}


@dataclass(frozen=True)
class JsonNumber:
    """A JSON number stored as its original literal."""

    literal: str


def parse_top_level_members(payload: str) -> dict[str, object] | None:
    """Return the top-level members of `payload`, or None if it is not exactly one valid JSON object.

    Nested objects and arrays are validated but returned as ().
    """
    members = {}
    bracket_stack = []
    key = None
    expected = {"{"}
    for match in _TOKEN.finditer(payload):
        token_type = match.lastgroup
        token = match[match.lastgroup]
        if token_type == "text" and "name" in expected:
            key, expected = json.loads(token), {":"}
            continue
        starts_value = token_type != "sign" or token in _CLOSING_BRACKETS
        if token not in expected and not (starts_value and "value" in expected):
            return None
        if starts_value and len(bracket_stack) == 1:
            members[key] = (
                ()
                if token_type == "sign"
                else JsonNumber(token) if token_type == "number" else json.loads(token)
            )
        if token in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[token])
        elif token in _CLOSING_BRACKETS.values():
            bracket_stack.pop()

        if token in ("{", "[", ","):
            expected = {
                "name" if bracket_stack[-1] == "}" else "value",
                _CLOSING_BRACKETS.get(token),
            }
        elif token == ":":
            expected = {"value"}
        else:
            expected = {",", bracket_stack[-1]} if bracket_stack else {""}
    return members
