"""Plain-Python versions of the JSON and time rules, to test the Spark jobs against.

They process rows one at a time in one process, which is only fit for
small test tables; that is their point: they state each rule directly.
"""

from __future__ import annotations

import datetime
import json
import math
import re
from zoneinfo import ZoneInfo

QUOTE_FIELDS = ["symbol", "timestamp", "open", "high", "low", "close", "volume", "previous_close"]
PRICES = ["open", "high", "low", "close", "volume", "previous_close"]
BODY = [("o", "open"), ("h", "high"), ("l", "low"), ("c", "close"), ("v", "volume"), ("pc", "previous_close")]
WALL = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")
UTC = datetime.timezone.utc
LONG_MAX = 2**63 - 1


class _Duplicate(ValueError):
    pass


def _no_constants(token):
    raise ValueError(f"non-standard number {token}")


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Duplicate("repeated key")
    return dict(pairs)


def strict_json(text: str):
    """Parse strictly; raises on NaN/Infinity tokens, repeated keys, trailing text."""
    return json.loads(text, parse_constant=_no_constants, object_pairs_hook=_no_duplicates)


def is_strict(value: bytes) -> tuple[bool, str | None]:
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return False, "invalid_utf8"
    try:
        strict_json(text)
    except (ValueError, RecursionError):
        return False, "invalid_json"
    return True, None


def lenient(text: str):
    """Parse as a stream consumer does: NaN allowed, last repeated key wins. None if not JSON."""
    try:
        return True, json.loads(text)
    except (ValueError, RecursionError):
        return False, None


def _num(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def _long(v):
    if isinstance(v, bool) or not isinstance(v, int) or abs(v) > LONG_MAX:
        return None
    return v


def decode_value(value: bytes) -> dict:
    text = value.decode("utf-8", errors="replace")
    ok, obj = lenient(text)
    out = dict.fromkeys(QUOTE_FIELDS)
    if ok and isinstance(obj, dict):
        sym = obj.get("symbol")
        out["symbol"] = sym if isinstance(sym, str) else None
        out["timestamp"] = _long(obj.get("timestamp"))
        for f in PRICES:
            out[f] = _num(obj.get(f))
    return out


def instant_ms(ms):
    if ms is None:
        return None
    return datetime.datetime(1970, 1, 1, tzinfo=UTC) + datetime.timedelta(milliseconds=ms)


def message_kind(value: bytes) -> str:
    ok, reason = is_strict(value)
    if not ok:
        return reason
    obj = strict_json(value.decode("utf-8"))
    if not isinstance(obj, dict):
        return "not_object"
    ts = obj.get("timestamp")
    if isinstance(ts, int) and not isinstance(ts, bool):
        return "current"
    if isinstance(ts, str) and WALL.fullmatch(ts):
        return "old"
    return "other_object"


def normalize_body(body: str | None):
    """Six prices of a body that is one JSON object, else None."""
    if body is None:
        return None
    ok, obj = lenient(body)
    if not ok or not isinstance(obj, dict):
        return None
    return {field: (0.0 if key not in obj else _num(obj[key])) for key, field in BODY}


def wall_clock_instant(text: str, zone: str = "America/New_York"):
    """Instant of a wall-clock text in ``zone``; None when skipped or repeated by a clock change."""
    try:
        naive = datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    tz = ZoneInfo(zone)
    candidates = set()
    for fold in (0, 1):
        aware = naive.replace(tzinfo=tz, fold=fold)
        back = aware.astimezone(UTC).astimezone(tz).replace(tzinfo=None)
        if back == naive:
            candidates.add(aware.astimezone(UTC))
    return candidates.pop() if len(candidates) == 1 else None


def decode_line(line: str, zone: str = "America/New_York"):
    ok, obj = lenient(line)
    if not ok or not isinstance(obj, dict):
        return None
    sym = obj.get("symbol")
    out = {"symbol": sym if isinstance(sym, str) else None}
    for f in PRICES:
        out[f] = _num(obj.get(f))
    ts = obj.get("timestamp")
    if _long(ts) is not None:
        out.update(timestamp=ts, event_time=instant_ms(ts), old_format=False)
    elif isinstance(ts, str) and WALL.fullmatch(ts):
        inst = wall_clock_instant(ts, zone)
        ms = None if inst is None else int((inst - datetime.datetime(1970, 1, 1, tzinfo=UTC)).total_seconds() * 1000)
        out.update(timestamp=ms, event_time=inst, old_format=True)
    else:
        out.update(timestamp=None, event_time=None, old_format=False)
    return out


def is_nan(v) -> bool:
    return isinstance(v, float) and math.isnan(v)
