"""Plain-Python statements of the rules, row by row, used as test oracles."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

K = math.pi * 3000.0 / 180.0


def shift(x: float, y: float) -> list[float]:
    r = math.sqrt(x * x + y * y) + 0.00002 * math.sin(y * K)
    a = math.atan2(y, x) + 0.000003 * math.cos(x * K)
    return [r * math.cos(a) + 0.0065, r * math.sin(a) + 0.006]


def number(text):
    if text is None:
        return None
    try:
        value = float(text.strip())
    except ValueError:
        return None
    if math.isnan(value) or math.isinf(value):
        return None
    return value


def polygon(text):
    if text is None or text in ("", "null"):
        return None
    out = []
    for point in re.sub(";+$", "", text).split(";"):
        parts = point.split(",")
        if len(parts) != 2:
            return None
        x, y = number(parts[0]), number(parts[1])
        if x is None or y is None:
            return None
        out.append(shift(x, y))
    return out


def routes(lngs, lats):
    if lngs is None or lngs == "":
        return None
    lat_routes = lats.split(";") if lats is not None else []
    out = []
    for i, route in enumerate(lngs.split(";")):
        if route == "":
            continue
        if i >= len(lat_routes):
            return None
        xs = re.sub(",+$", "", route).split(",")
        ys = re.sub(",+$", "", lat_routes[i]).split(",")
        if len(ys) < len(xs):
            return None
        points = []
        for x, y in zip(xs, ys):
            fx, fy = number(x), number(y)
            if fx is None or fy is None:
                return None
            points.append(shift(fx, fy))
        out.append(points)
    return out or None


def lines(text):
    if text is None:
        return None
    if text == "":
        return [""]
    stripped = re.sub("(</br>)+$", "", text)
    if stripped == "":
        return None
    return stripped.split("</br>")


WASTE = {5: 1, 6: 2, 7: 3, 8: 4, 9: 5, 10: 6}


def waste(text):
    if text is None:
        return None
    stripped = re.sub(",+$", "", text)
    if stripped == "":
        return ""
    items = stripped.split(",")
    if not all(re.fullmatch("[0-9]+", s) for s in items):
        return None
    return ",".join(str(WASTE[int(s)]) if int(s) in WASTE else "" for s in items)


def seconds(text, date_only=True):
    """yyyy-MM-dd HH:mm:ss (optional fraction), or a date alone, to a datetime."""
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):(\d{2})(?:\.\d+)?)?", text)
    if not m or (m.group(4) is None and not date_only):
        return None
    try:
        parts = [int(g) for g in m.groups() if g is not None]
        return dt.datetime(*parts)
    except ValueError:
        return None


def close(a, b, tol=1e-9) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and abs(a - b) <= tol
    return a == b


def parsed(text):
    return None if text is None else json.loads(text)
