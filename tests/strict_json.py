"""A plain-Python strict decoder of order payloads, used as the brute-force check."""

import datetime as dt
import json
import re

from statefold.functions.schema import ORDER_FIELDS

DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _reject(token):
    raise ValueError(token)


def parse_object(payload):
    """The payload as a dict when it is one strict JSON object, else None."""
    if payload is None:
        return None
    text = bytes(payload).decode("utf-8", errors="replace") if not isinstance(payload, str) else payload
    try:
        obj = json.loads(text, parse_constant=_reject)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def iso_date(v):
    """The day of a text that is a day, or a day, ``T`` and a time of at least hours and minutes."""
    if not isinstance(v, str):
        return None
    day, sign, time = v.partition("T")
    try:
        if not DAY.fullmatch(day) or (sign and (":" not in time or not dt.time.fromisoformat(time))):
            return None
        return dt.date.fromisoformat(day)
    except ValueError:
        return None


def field_value(name, v):
    if name == "price":
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    if name == "quantity":
        ok = isinstance(v, int) and not isinstance(v, bool) and INT_MIN <= v <= INT_MAX
        return v if ok else None
    if name in ("order_date", "delivery_date"):
        return iso_date(v)
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def decode(payload):
    obj = parse_object(payload)
    if obj is None:
        return {f: None for f in ORDER_FIELDS}
    return {f: field_value(f, obj.get(f)) for f in ORDER_FIELDS}


def is_corrupt(payload):
    """Non-empty payload that is not one object, or with a mistyped quantity, price or date."""
    obj = parse_object(payload)
    if obj is None:
        return True
    for name in ("quantity", "price", "order_date", "delivery_date"):
        v = obj.get(name)
        if v is not None and field_value(name, v) is None:
            return True
    return False
