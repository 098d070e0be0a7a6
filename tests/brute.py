"""Straightforward single-machine versions of the validation rules, used as test oracles."""

from __future__ import annotations

import json

from aerofeed import schemas as S

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def loads(text: str):
    """Strict JSON: one value, no NaN or Infinity; a repeated key keeps its last value."""
    return json.loads(text, parse_constant=_reject_constant)


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _is_integer(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and LONG_MIN <= v <= LONG_MAX


def judge_value(obj):
    """Outcome and typed document fields of one parsed JSON value."""
    if not isinstance(obj, dict):
        return S.MALFORMED, None
    if any(f not in obj for f in S.RECORD_FIELDS):
        return S.MISSING_FIELDS, None
    doc = {}
    for f in S.RECORD_FIELDS:
        v = obj[f]
        if v is None:
            doc[f] = None
        elif f in S.NUMBER_FIELDS:
            if not _is_number(v):
                return S.TYPE_MISMATCH, None
            doc[f] = float(v)
        elif f in S.INTEGER_FIELDS:
            if not _is_integer(v):
                return S.TYPE_MISMATCH, None
            doc[f] = int(v)
        else:
            if isinstance(v, str):
                doc[f] = v
            elif _is_number(v):
                doc[f] = json.dumps(v)
            else:
                return S.TYPE_MISMATCH, None
    return S.ACCEPTED, doc


def judge_bytes(value: bytes | None):
    if value is None or len(value) == 0:
        return S.MALFORMED, None
    try:
        text = bytes(value).decode("utf-8")
        obj = loads(text)
    except (UnicodeDecodeError, ValueError, RecursionError):
        return S.MALFORMED, None
    return judge_value(obj)


def envelope(body: str | None):
    """The response array of a snapshot body, or None for a bad envelope."""
    if body is None:
        return None
    try:
        obj = loads(body)
    except (ValueError, RecursionError):
        return None
    if not isinstance(obj, dict):
        return None
    resp = obj.get("response")
    return resp if isinstance(resp, list) else None
