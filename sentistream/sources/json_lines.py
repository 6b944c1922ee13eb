"""Exact decoding of producer lines, whole ones and those cut off in transit.

A good line is a JSON object whose members are objects with decimal names. Every
member is one record entry: its name, the JSON text of its label and its text.
"""

from __future__ import annotations

import json
import re
from typing import NamedTuple

LABEL_KEY = "feature0"
TEXT_KEY = "feature1"

_SPACE = re.compile(r"[ \t\n\r]*")
_DECIMAL = re.compile(r"[0-9]+")
_CHARS = r'"[^"\\\x00-\x1f]*(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*)*'
_NUMBER = r"-?(?:0|[1-9][0-9]*)"
_STRING = re.compile(_CHARS + '"')
_SCALAR = re.compile(rf'{_CHARS}"|{_NUMBER}(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null')
#: What a string, number or literal can look like when the text ends in it or right after it.
_CUT_STRING = re.compile(rf'{_CHARS}(?:"|\\(?:u[0-9a-fA-F]{{0,3}})?)?')
_CUT_SCALAR = re.compile(rf"{_CUT_STRING.pattern}|-|{_NUMBER}(?:\.[0-9]*|(?:\.[0-9]+)?[eE][+-]?[0-9]*)?|t(?:r(?:ue?)?)?|f(?:a(?:l(?:se?)?)?)?|n(?:u(?:ll?)?)?")


class Number(str):
    """A JSON number as it is written."""


class Members(tuple):
    """The members of a JSON object in their order, repeated names included."""


class Entry(NamedTuple):
    row_key: str
    label_raw: str | None
    text: str | None


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(object_pairs_hook=Members, parse_int=Number, parse_float=Number, parse_constant=_no_constant)


def _encodable(text: str) -> str:
    """The text with a question mark for each half of a surrogate pair that stands alone."""
    return text if text.isascii() else text.encode("utf-8", "replace").decode()


def compact(value: object) -> str:
    """JSON text without white space; numbers and the order of members stay as they were written."""
    match value:
        case Members():
            return "{" + ",".join(f"{compact(name)}:{compact(member)}" for name, member in value) + "}"
        case list():
            return "[" + ",".join(map(compact, value)) + "]"
        case Number():
            return str(value)
        case _:
            return json.dumps(value, ensure_ascii=False)


def decode(line: str | None) -> list[Entry] | None:
    """The entries of a well-formed line, else None. Where a key repeats inside an entry, the last value counts."""
    try:
        members = _DECODER.decode(line or "")
    except (ValueError, RecursionError):
        return None
    if not isinstance(members, Members) or len({name for name, _ in members}) < len(members):
        return None
    entries = []
    for name, member in members:
        if not isinstance(member, Members) or not _DECIMAL.fullmatch(name):
            return None
        fields = dict(member)
        text = fields.get(TEXT_KEY)
        entries.append(Entry(name, _encodable(compact(fields[LABEL_KEY])) if LABEL_KEY in fields else None,
                             _encodable(text) if isinstance(text, str) and not isinstance(text, Number) else None))
    return entries


def _skip(text: str, at: int) -> int:
    return _SPACE.match(text, at).end()


def _goes_on(text: str, at: int) -> bool:
    """Whether the text from here on is the beginning of a JSON value that isn't complete."""
    inside: list[str] = []
    expected = "value"
    while True:
        at = _skip(text, at)
        if at == len(text):
            return True
        char = text[at]
        if expected in ("value", "first value") and char in "{[":
            inside.append(char)
            expected = "first name" if char == "{" else "first value"
            at += 1
        elif (expected == "first name" and char == "}") or (expected == "first value" and char == "]") or (expected == "next" and inside and char == {"{": "}", "[": "]"}[inside[-1]]):
            inside.pop()
            expected = "next"
            at += 1
        elif expected in ("value", "first value"):
            if _CUT_SCALAR.fullmatch(text, at):
                return True
            scalar = _SCALAR.match(text, at)
            if not scalar:
                return False
            at, expected = scalar.end(), "next"
        elif expected in ("name", "first name"):
            if _CUT_STRING.fullmatch(text, at):
                return True
            name = _STRING.match(text, at)
            if not name:
                return False
            at, expected = name.end(), "colon"
        elif expected == "colon" and char == ":":
            at, expected = at + 1, "value"
        elif expected == "next" and inside and char == ",":
            at, expected = at + 1, "name" if inside[-1] == "{" else "value"
        else:
            return False


def close_cut_line(line: str | None) -> str | None:
    """A line that was cut off, closed after its last complete member; None for any other line.

    A line is cut off if more text would make it a JSON object. A member is
    complete if its value surely ended before the cut: a number at the very end
    could have gone on.
    """
    if not line:
        return None
    at = _skip(line, 0)
    if at == len(line):
        return "{}"
    if line[at] != "{":
        return None
    begin = complete = at + 1
    at = _skip(line, begin)
    while at < len(line):
        name = _STRING.match(line, at)
        if not name:
            cut = _CUT_STRING.fullmatch(line, at)
            break
        at = _skip(line, name.end())
        if at < len(line) and line[at] != ":":
            return None
        at = _skip(line, at + 1)
        if at >= len(line):
            cut = True
            break
        try:
            value, end = _DECODER.raw_decode(line, at)
        except (ValueError, RecursionError):
            cut = _goes_on(line, at)
            break
        after = _skip(line, end)
        if after == len(line):
            complete = complete if isinstance(value, Number) and end == after else end
            cut = True
            break
        if line[after] != ",":
            cut = isinstance(value, Number) and _CUT_SCALAR.fullmatch(line, at)
            break
        complete, at = end, _skip(line, after + 1)
    else:
        cut = True
    return line[:complete] + "}" if cut else None
