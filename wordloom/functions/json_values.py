"""Looking into JSON text of unknown structure, one value at a time.

Spark parses JSON into types known beforehand. These helpers run in Arrow batches inside tasks where
the structure itself is the question, or where a value has to stay as it was written.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict

from pyspark.sql import types as T


class Number(str):
    """A JSON number, as written."""


class Integer(Number):
    """A JSON number without fraction and exponent."""


def _reject(name: str):
    raise ValueError(f"{name} is no JSON")


_DECODER = json.JSONDecoder(parse_int=Integer, parse_float=Number, parse_constant=_reject)
_NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", Integer: "integer", Number: "number"}
_HALF_CHARACTER = re.compile("[\ud800-\udfff]")


def parse(text: str | None):
    """The JSON value that is all of ``text``; ValueError if there is none.

    Of repeated keys the last value counts, at the place of the first. Values nested too deeply to be
    read count as no JSON.
    """
    try:
        return _DECODER.decode(text or "")
    except RecursionError as error:
        raise ValueError("nested too deeply") from error


def parse_object(text: str | None) -> dict | None:
    """The JSON object that is all of ``text``, or None."""
    try:
        value = parse(text)
    except ValueError:
        return None
    return value if type(value) is dict else None


def storable(text: str) -> str:
    """``text`` with halves of characters, which JSON can escape but UTF-8 can't hold, as ``?``."""
    return text if text.isascii() else _HALF_CHARACTER.sub("?", text)


def compact(value) -> str:
    """``value`` as JSON without spaces between its parts; numbers as written, no needless escapes."""
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{compact(key)}:{compact(inner)}" for key, inner in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return _HALF_CHARACTER.sub(lambda half: f"\\u{ord(half[0]):04x}", json.dumps(value, ensure_ascii=False))


def types_by_path(value, path: str) -> set[tuple[str, str]]:
    """The different pairs of path and JSON type of ``value``, found at ``path``, and of all values inside it.

    ``.key`` leads to a key of an object and ``[]`` to the elements of a list. Values with one path are
    looked at together, so a long list of alike objects costs little more than its keys.
    """
    found, waiting = set(), [(path, [value])]
    while waiting:
        path, values = waiting.pop()
        kinds = set(map(type, values))
        found.update((path, _NAMES[kind]) for kind in kinds)
        if list in kinds and (inner := [x for v in values if type(v) is list for x in v]):
            waiting.append((f"{path}[]", inner))
        if dict in kinds:
            by_key = defaultdict(list)
            for v in values:
                if type(v) is dict:
                    for key, x in v.items():
                        by_key[key].append(x)
            waiting += [(f"{path}.{key}", inner) for key, inner in by_key.items()]
    return found


def types_of_schema(schema: T.StructType) -> set[tuple[str, str]]:
    """Pairs of path and JSON type, as above, of all that columns of ``schema`` can hold."""
    names = {T.StringType: "string", T.LongType: "integer", T.BooleanType: "boolean", T.DoubleType: "number"}
    found, waiting = set(), [(field.name, field.dataType) for field in schema.fields]
    while waiting:
        path, kind = waiting.pop()
        if isinstance(kind, T.ArrayType):
            found.add((path, "array"))
            waiting.append((f"{path}[]", kind.elementType))
        elif isinstance(kind, T.StructType):
            found.add((path, "object"))
            waiting += [(f"{path}.{field.name}", field.dataType) for field in kind.fields]
        else:
            found.add((path, names[type(kind)]))
    return found
