"""A strict JSON parser with no depth or length limits, for payloads that Spark's parser rejects.

It normalizes a payload to a compact equivalent, which Spark then decodes as usual.
"""

import json
import re
from collections.abc import Collection

_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_TOKEN = re.compile(
    r"[ \t\r\n]*+(?:"
    r'(?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")'
    rf"|(?P<scalar>{_NUMBER}|true|false|null)|(?P<other>NaN|.))",
    re.DOTALL,
)
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_TIME_WITHOUT_OFFSET = re.compile(
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?", re.ASCII
)


def parse_top_level_members(
    text: str, nan_keys: Collection[str] = ()
) -> dict[str, str] | None:
    """Map each top-level key to its raw JSON value, or return None if not exactly one JSON object.

    Duplicate keys keep their last value, and nested values are replaced with `[]`. An unquoted NaN
    is parsed as null for keys in `nan_keys`.
    """
    members, bracket_stack, key = {}, [], None
    expected, can_close = "{", False
    for match in _TOKEN.finditer(text.rstrip(" \t\r\n")):
        token_type = match.lastgroup
        token = match[match.lastgroup]
        is_top_level = len(bracket_stack) == 1
        if token == "NaN" and is_top_level and key in nan_keys:
            token_type, token = "scalar", "null"
        if expected == "value" and is_top_level:
            members[key] = "[]" if token in _CLOSING_BRACKETS else token

        if can_close and bracket_stack[-1:] == [token]:
            bracket_stack.pop()
            expected = "," if bracket_stack else "nothing"
        elif token in _CLOSING_BRACKETS and expected in ("value", token):
            bracket_stack.append(_CLOSING_BRACKETS[token])
            expected = "key" if token == "{" else "value"
            can_close = True
        elif expected == "value" and token_type != "other":
            expected, can_close = ",", True
        elif expected == "key" and token_type == "string":
            key = json.loads(token) if is_top_level else key
            expected, can_close = ":", False
        elif token == expected:
            expected = "key" if token + bracket_stack[-1] == ",}" else "value"
            can_close = False
        else:
            return None
    return members if expected == "nothing" else None


def normalize_payload(
    text: str, measure_keys: Collection[str], repair: bool = False
) -> str | None:
    """Return the payload with only the reading fields, or None if it is not a single JSON object.

    A string that cannot be encoded as UTF-8 becomes `[]`, so it is rejected rather than corrupted.
    With `repair`, measures may be quoted numbers or NaN, the meter id may be an unsigned integer, and
    a timestamp without an offset is treated as UTC.
    """
    members = parse_top_level_members(text, measure_keys if repair else ())
    if members is None:
        return None
    reading_keys = "meter_id", "timestamp", *measure_keys
    values = {key: members[key] for key in reading_keys if key in members}
    if repair:
        values = {key: _repair_value(key, value) for key, value in values.items()}
    return (
        "{"
        + ",".join(
            f'"{key}":{_normalize_number(value)}' for key, value in values.items()
        )
        + "}"
    )


def _repair_value(key: str, value: str) -> str:
    if key == "meter_id":
        return f'"{value}"' if value.isdigit() else value
    unquoted = json.loads(value) if value.startswith('"') else ""
    if key == "timestamp":
        return f'"{unquoted}Z"' if _TIME_WITHOUT_OFFSET.fullmatch(unquoted) else value
    return unquoted if re.fullmatch(_NUMBER, unquoted) else value


def _normalize_number(value: str) -> str:
    if value.startswith('"'):
        return "[]" if re.search(r"[\ud800-\udfff]", json.loads(value)) else value
    return repr(float(value)).replace("inf", "1e999") if value[-1].isdigit() else value
