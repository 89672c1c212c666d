"""Plain-Python statements of the message rules, used by the tests as independent expectations.

They read the stored rows with pyarrow and apply the rules one message at a time with the standard
``json`` module, so they share no code with the library.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

SEC = 1_000_000


def load(path: str) -> list[dict]:
    table = pq.read_table(path)
    cols = {}
    for name in table.column_names:
        col = table.column(name)
        if str(col.type).startswith("timestamp"):
            col = col.cast("int64")
        cols[name] = col.to_pylist()
    return [dict(zip(cols, vals)) for vals in zip(*cols.values())]


def _pairs_last_wins(pairs):
    return dict(pairs)


def parse(value: bytes):
    """(error_reason, object) for one body."""
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None
    try:
        obj = json.loads(text, object_pairs_hook=_pairs_last_wins)
    except (ValueError, RecursionError):
        return "malformed_json", None
    if not isinstance(obj, dict):
        return "malformed_json", None
    if "txn_id" not in obj or "country" not in obj:
        return "missing_required", obj
    return None, obj


def messages(rows: list[dict]) -> dict[str, dict]:
    """One entry per message id with its body, event time and earliest arrival."""
    out: dict[str, dict] = {}
    for r in rows:
        m = out.get(r["message_id"])
        if m is None or (r["received_at"], r["delivery_attempt"]) < (m["received_at"], m["delivery_attempt"]):
            out[r["message_id"]] = dict(r)
    for m in out.values():
        m["reason"], m["obj"] = parse(m["value"])
    return out


def parsed(rows):
    return {k: m for k, m in messages(rows).items() if m["obj"] is not None}


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def text(obj, key):
    v = obj.get(key)
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def number(obj, key):
    v = obj.get(key)
    if is_number(v):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v.strip()) if v.strip().replace(".", "", 1).lstrip("+-").isdigit() else None
        except ValueError:
            return None
    return None


def number_or_zero(obj, key):
    n = number(obj, key)
    return 0.0 if n is None else n


def payload_time_micros(obj):
    v = obj.get("timestamp")
    if not is_number(v):
        return None
    x = float(v) * 1e6
    if math.isnan(x) or math.isinf(x):
        return None
    return int(x) if -62_135_596_800 * SEC <= int(x) < 253_402_300_800 * SEC else None


def window_start(micros: int, size_s: int) -> int:
    size = size_s * SEC
    return (micros // size) * size


def tumbling_counts(rows_keyed, size_s=10):
    """rows_keyed: iterable of (event_micros, key) -> Counter of (window_start, key)."""
    return Counter((window_start(t, size_s), k) for t, k in rows_keyed)


def sliding_counts(rows_keyed, size_s=30, slide_s=5):
    c = Counter()
    for t, k in rows_keyed:
        last = window_start(t, slide_s)
        for i in range(size_s // slide_s):
            c[(last - i * slide_s * SEC, k)] += 1
    return c


def sessions(rows_keyed_values, gap_s=15):
    """rows: (event_micros, key, value) -> list of (key, start, end, count, sum)."""
    by_key = defaultdict(list)
    for t, k, v in rows_keyed_values:
        by_key[k].append((t, v))
    out = []
    gap = gap_s * SEC
    for k, items in by_key.items():
        items.sort()
        cur = None
        for t, v in items:
            if cur is None or t - cur[2] >= gap:
                if cur is not None:
                    out.append((k, cur[0], cur[2] + gap, cur[3], cur[4]))
                cur = [t, t, t, 0, 0.0]
            cur[2] = t
            cur[3] += 1
            cur[4] += v
        out.append((k, cur[0], cur[2] + gap, cur[3], cur[4]))
    return out


def late_drops(msgs: list[dict], size_s=10, lateness_s=10):
    """Message ids dropped by the allowed-lateness rule, in arrival order."""
    order = sorted(msgs, key=lambda m: m["received_at"])
    dropped = set()
    best = None
    i = 0
    while i < len(order):
        j = i
        while j < len(order) and order[j]["received_at"] == order[i]["received_at"]:
            j += 1
        for m in order[i:j]:
            if best is not None:
                wm = best - lateness_s * SEC
                if window_start(m["event_time"], size_s) + size_s * SEC <= wm:
                    dropped.add(m["message_id"])
        for m in order[i:j]:
            best = m["event_time"] if best is None else max(best, m["event_time"])
        i = j
    return dropped


def rows_of(df):
    """The rows of a frame as tuples, times in microseconds."""
    cols = [F.unix_micros(c).alias(c) if t.startswith("timestamp") else F.col(c) for c, t in df.dtypes]
    return [tuple(r) for r in df.select(*cols).collect()]


def normal(rows):
    """Rows in a fixed order, doubles rounded."""
    def cell(x):
        if isinstance(x, float):
            return "NaN" if math.isnan(x) else round(x, 6)
        return x
    return sorted((tuple(cell(x) for x in r) for r in rows), key=repr)
