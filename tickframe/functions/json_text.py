"""Exact reading of JSON texts, in Arrow batches.

Spark's own parsers stop after the first complete value, turn numbers into
strings and accept quoted ``NaN`` as a number. Stored quotes must not depend on
that, so one small reader decides what a text is.
"""

from __future__ import annotations

import json
import sys
from json.decoder import JSONArray, JSONObject
from json.scanner import py_make_scanner

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T

LONG_RANGE = range(-(2**63), 2**63)


def _text(value) -> str | None:
    """A JSON string; halves of surrogate pairs become U+FFFD."""
    if not isinstance(value, str):
        return None
    return value.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def _whole(value) -> int | None:
    return value if type(value) is int and value in LONG_RANGE else None


def _number(value) -> float | None:
    if type(value) not in (int, float):
        return None
    try:
        return float(value)
    except OverflowError:  # an integer beyond the range of doubles
        return float("inf") if value > 0 else float("-inf")


# A boolean field tells whether its key holds an integer of any size.
READERS = {T.StringType(): (_text, pa.string()), T.LongType(): (_whole, pa.int64()), T.DoubleType(): (_number, pa.float64()),
           T.BooleanType(): (lambda value: type(value) is int, pa.bool_())}

# Digits from which an integer is only known to be beyond all numeric types.
MANY_DIGITS = 4_000


def _integer(digits: str) -> int:
    if len(digits) < MANY_DIGITS:
        return int(digits)
    return -(1 << 1100) if digits[0] == "-" else 1 << 1100


def _deep_value(text: str, **hooks):
    """The value of a JSON text that is nested too deeply for the standard parser."""
    decoder = json.JSONDecoder(**hooks)
    decoder.parse_object, decoder.parse_array = JSONObject, JSONArray
    decoder.scan_once = py_make_scanner(decoder)
    limit = sys.getrecursionlimit()
    sys.setrecursionlimit(limit + 4 * (text.count("[") + text.count("{")))
    try:
        return decoder.decode(text)
    finally:
        sys.setrecursionlimit(limit)


def parse(text: str | None) -> tuple[bool, bool, object]:
    """Whether the text is one JSON value, whether it is strict JSON, and the value.

    A value that holds NaN or Infinity tokens, or a key twice in one object, is
    not strict; the last of equal keys counts.
    """
    strict = True

    def constant(name: str) -> float:
        nonlocal strict
        strict = False
        return float(name)

    def pairs(items: list[tuple[str, object]]) -> dict:
        nonlocal strict
        found = dict(items)
        strict = strict and len(found) == len(items)
        return found

    hooks = {"parse_constant": constant, "object_pairs_hook": pairs, "parse_int": _integer}
    try:
        try:
            value = json.loads(text or "", **hooks)
        except RecursionError:
            value = _deep_value(text, **hooks)
    except ValueError:
        return False, False, None
    return True, strict, value


def read_texts(texts: pa.Array, schema: T.StructType) -> pa.Array:
    """For each text ``strict, is_object, keys`` and the typed ``record``.

    A field reads the key of its name, or the one that its metadata names as
    ``key``. A value of another JSON type is NULL. The record is NULL if the text
    is not one JSON object, and all of it is NULL for a NULL text.
    """
    if texts.null_count:
        given = texts.is_valid().to_numpy(zero_copy_only=False)
        return read_texts(texts.drop_null(), schema).take(pa.array(np.cumsum(given) - 1, mask=~given))
    fields = [(f.metadata.get("key", f.name), *READERS[f.dataType]) for f in schema.fields]
    strict, is_object, keys = [], [], []
    columns: list[list] = [[] for _ in fields]
    for text in texts.to_pylist():
        _, exact, value = parse(text)
        found = isinstance(value, dict)
        strict.append(exact)
        is_object.append(found)
        keys.append([k for k, _, _ in fields if k in value] if found else None)
        for column, (key, read, _) in zip(columns, fields):
            column.append(read(value.get(key)) if found else None)
    record = pa.StructArray.from_arrays([pa.array(c, kind) for c, (_, _, kind) in zip(columns, fields)], names=schema.names,
                                        mask=pa.array([not found for found in is_object], pa.bool_()))
    return pa.StructArray.from_arrays([pa.array(strict, pa.bool_()), pa.array(is_object, pa.bool_()), pa.array(keys, pa.list_(pa.string())), record],
                                      names=["strict", "is_object", "keys", "record"])
