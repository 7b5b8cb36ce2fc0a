"""Brute-force, single-process versions of the jobs, for tests only.

Each function reads the tables with pyarrow and computes the documented
result with plain Python, one row at a time, so it shares no code with the
Spark jobs it checks.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

EPOCH = dt.datetime(1970, 1, 1)


def _naive(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def load(base: str, name: str) -> list[dict]:
    rows = pq.read_table(f"{base}/{name}.parquet").to_pylist()
    return [{k: _naive(v) for k, v in r.items()} for r in rows]


def events(base: str) -> list[dict]:
    seen, out = set(), []
    for r in load(base, "message_log"):
        if r["seq"] not in seen:
            seen.add(r["seq"])
            out.append(r)
    return out


def _no_const(c):
    raise ValueError(c)


_MISSING = object()


def parse(text):
    """(ok, value) for strict JSON text."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, parse_constant=_no_const)
    except (ValueError, RecursionError):
        return False, None


def kind(text):
    if text is None:
        return "missing"
    ok, v = parse(text)
    if not ok:
        return "invalid"
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


def obj(text):
    ok, v = parse(text)
    return v if ok and isinstance(v, dict) else None


def is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def f_string(o, key):
    x = o.get(key, _MISSING) if o is not None else _MISSING
    return x if isinstance(x, str) else None


def f_number(o, key):
    x = o.get(key, _MISSING) if o is not None else _MISSING
    return float(x) if is_num(x) else None


def f_int(o, key):
    x = o.get(key, _MISSING) if o is not None else _MISSING
    return x if is_int(x) else None


def ms(t: dt.datetime) -> int:
    return (t - EPOCH) // dt.timedelta(milliseconds=1)


def from_ms(m: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=m)


def watermarks(evs: list[dict], delay_ms: int) -> dict[int, dt.datetime | None]:
    """seq -> watermark (largest sent_at of smaller seqs minus the delay)."""
    out, running = {}, None
    for e in sorted(evs, key=lambda e: e["seq"]):
        out[e["seq"]] = None if running is None else running - dt.timedelta(milliseconds=delay_ms)
        running = e["sent_at"] if running is None else max(running, e["sent_at"])
    return out


def late(e, wm, window_ms) -> bool:
    end = from_ms(ms(e["sent_at"]) - ms(e["sent_at"]) % window_ms + window_ms)
    return wm is not None and end <= wm


def batches(evs, streams, keep, window_ms, delay_ms=300_000):
    wms = watermarks(evs, delay_ms)
    groups = defaultdict(list)
    for e in evs:
        if e["stream"] not in streams or late(e, wms[e["seq"]], window_ms):
            continue
        start = ms(e["sent_at"]) - ms(e["sent_at"]) % window_ms
        groups[(e["stream"], start)].append((e["sent_at"], e["seq"], keep(e)))
    out = {}
    for (s, start), items in groups.items():
        seqs = [q for t, q, k in sorted(items) if k]
        if seqs:
            out[(s, from_ms(start))] = (from_ms(start + window_ms), seqs, len(seqs))
    return out


def flagship(base, window_ms=15_000):
    return batches(events(base), {"orders", "payments"},
                   lambda e: f_string(obj(e["payload"]), "state") == "NY", window_ms)


def null_safe(base, window_ms=3_600_000):
    return batches(events(base), {"orders", "payments"},
                   lambda e: f_string(obj(e["payload"]), "state") != "NY", window_ms)


UNITS = {"SECONDS": 1000, "MINUTES": 60_000, "HOURS": 3_600_000, "DAYS": 86_400_000}
F_STR = re.compile(r'^\s*payload\.([A-Za-z_][A-Za-z0-9_]*)\s*(==|!=)\s*"([^"]*)"\s*$')
F_NUM = re.compile(r'^\s*payload\.([A-Za-z_][A-Za-z0-9_]*)\s*>\s*(-?[0-9]+(?:\.[0-9]+)?)\s*$')


def names(streams):
    return [n.strip(" ") for n in streams.split(",") if n.strip(" ") != ""]


def validate(sub):
    n = names(sub["streams"])
    iv, unit, k = sub["interval"], sub["time_unit"], sub["kind"]
    f = sub["filter_expression"]
    if k not in ("listen", "query"):
        reason = "unknown_kind"
    elif not n:
        reason = "no_streams"
    elif iv is not None and unit is None:
        reason = "interval_without_unit"
    elif iv is None and unit is not None:
        reason = "unit_without_interval"
    elif unit is not None and unit not in UNITS:
        reason = "unknown_unit"
    elif iv is not None and iv <= 0:
        reason = "bad_interval"
    elif k == "query" and (sub["query_text"] is None or not sub["query_text"].strip()):
        reason = "missing_query"
    elif k == "listen" and f is not None and not (F_STR.match(f) or F_NUM.match(f)):
        reason = "bad_filter"
    else:
        reason = None
    if k == "query":
        mode = "query"
    elif k == "listen" and iv is not None and unit is not None:
        mode = "window"
    elif k == "listen" and iv is None and unit is None:
        mode = "flush"
    else:
        mode = None
    wms = iv * UNITS[unit] if iv is not None and unit in UNITS else None
    return {"subscription_id": sub["subscription_id"], "valid": reason is None, "reason": reason,
            "mode": mode, "names": n, "window_ms": wms}


def passes(sub, e):
    f = sub["filter_expression"]
    if f is None:
        return True
    o = obj(e["payload"])
    if o is None:
        return False
    m = F_STR.match(f)
    if m:
        x = o.get(m.group(1), _MISSING)
        if not isinstance(x, str):
            return False
        return x == m.group(3) if m.group(2) == "==" else x != m.group(3)
    m = F_NUM.match(f)
    x = o.get(m.group(1), _MISSING)
    return is_num(x) and x > float(m.group(2))


def sub_streams(sub, all_streams):
    ns = names(sub["streams"])
    return set(all_streams) if "*" in ns else {s for s in ns if s in all_streams}


def listen_windows(base):
    evs = events(base)
    all_streams = {e["stream"] for e in evs}
    out = {}
    for sub in load(base, "subscriptions"):
        v = validate(sub)
        if not v["valid"] or v["mode"] != "window":
            continue
        got = batches(evs, sub_streams(sub, all_streams), lambda e, s=sub: passes(s, e), v["window_ms"])
        for (s, start), val in got.items():
            out[(sub["subscription_id"], s, start)] = val
    return out


def flush_kept(base, mode="flush"):
    evs = events(base)
    all_streams = {e["stream"] for e in evs}
    out = set()
    for sub in load(base, "subscriptions"):
        v = validate(sub)
        if not v["valid"] or v["mode"] != mode:
            continue
        ss = sub_streams(sub, all_streams)
        for e in evs:
            if e["stream"] in ss and passes(sub, e):
                out.add((sub["subscription_id"], e["seq"], e["stream"]))
    return out


def fan_out(base):
    evs = events(base)
    all_streams = {e["stream"] for e in evs}
    out = set()
    for sub in load(base, "subscriptions"):
        if not validate(sub)["valid"]:
            continue
        ss = sub_streams(sub, all_streams)
        out |= {(sub["subscription_id"], e["seq"], e["stream"]) for e in evs if e["stream"] in ss}
    return out


def late_arrivals(base, window_ms=15_000, delay_ms=300_000):
    evs = events(base)
    wms = watermarks(evs, delay_ms)
    out = {}
    for e in evs:
        if late(e, wms[e["seq"]], window_ms):
            end = from_ms(ms(e["sent_at"]) - ms(e["sent_at"]) % window_ms + window_ms)
            out[e["seq"]] = (e["stream"], e["sent_at"], end, wms[e["seq"]])
    return out


def stream_window_counts(base, window_ms=900_000, delay_ms=300_000):
    evs = events(base)
    wms = watermarks(evs, delay_ms)
    n, lt = Counter(), Counter()
    for e in evs:
        key = (e["stream"], from_ms(ms(e["sent_at"]) - ms(e["sent_at"]) % window_ms))
        (lt if late(e, wms[e["seq"]], window_ms) else n)[key] += 1
    return {k: (n[k], lt[k]) for k in n}


def payload_field(base):
    out = {}
    for e in events(base):
        o = obj(e["payload"])
        k = kind(e["payload"])
        out[e["seq"]] = (None if k == "missing" else k, f_string(o, "state"), f_number(o, "amount"),
                         f_int(o, "k"), f_string(o, "currency"))
    return out


def payload_nested(base):
    out = {}
    for e in events(base):
        o = obj(e["payload"])
        c = o.get("customer") if o else None
        c = c if isinstance(c, dict) else None
        items = o.get("items", _MISSING) if o else _MISSING
        item_count = len(items) if isinstance(items, list) else None
        first = items[0] if isinstance(items, list) and items and isinstance(items[0], dict) else None
        rd = o.get("readings", _MISSING) if o else _MISSING
        r2 = rd[1] if isinstance(rd, list) and len(rd) > 1 and is_num(rd[1]) else None
        out[e["seq"]] = (f_int(c, "id"), f_string(c, "tier"), item_count, f_string(first, "sku"),
                         float(r2) if r2 is not None else None)
    return out


def header(props, key):
    if props is None:
        return None
    for p in props:
        if p is not None and p["key"] == key:
            return p["value"]
    return None


def header_lookup(base):
    return {e["seq"]: (header(e["inbound_properties"], "foo"), header(e["outbound_properties"], "foo"),
                       header(e["inbound_properties"], "region"),
                       None if e["inbound_properties"] is None else len(e["inbound_properties"]))
            for e in events(base)}


def mel_text(x):
    if x is _MISSING or x is None or isinstance(x, (dict, list)):
        return None
    if isinstance(x, bool):
        return "true" if x else "false"
    return str(x)


def sql_message_udf(base):
    out = {}
    for e in events(base):
        o = obj(e["payload"])
        state = o.get("state", _MISSING) if o else _MISSING
        c = o.get("customer") if o else None
        cid = c.get("id", _MISSING) if isinstance(c, dict) else _MISSING
        out[e["seq"]] = (mel_text(state), mel_text(cid), header(e["inbound_properties"], "foo"))
    return out


def decode(body):
    if body is None:
        return None, None, 0, False
    text = body.decode("utf-8", "replace")
    try:
        body.decode("utf-8")
        valid = True
    except UnicodeDecodeError:
        valid = False
    replaced = text.count("�") - body.count(b"\xef\xbf\xbd")
    ok, _ = parse(text)
    return text, valid, replaced, ok


def requests(base):
    seen, out = set(), []
    for r in load(base, "inbound_requests"):
        if r["request_id"] not in seen:
            seen.add(r["request_id"])
            out.append(r)
    return out


def decode_request_bodies(base):
    return {r["request_id"]: decode(r["body"]) for r in requests(base)}


def json_content_mismatch(base):
    out = {}
    for r in requests(base):
        ct = r["content_type"]
        if ct is None or ct.split(";", 1)[0].strip(" ").lower() != "application/json":
            continue
        b = r["body"]
        if b is None:
            reason = "null_body"
        elif len(b) == 0:
            reason = "empty_body"
        else:
            text, valid, _, ok = decode(b)
            reason = None if (valid and ok) else ("invalid_utf8" if not valid else "not_json")
        if reason:
            out[r["request_id"]] = (r["path"], ct, reason)
    return out


def client_address(base):
    out = {}
    for r in requests(base):
        h = next((h for h in r["headers"] if h["name"] is not None and h["name"].lower() == "x-forwarded-for"), None)
        if h is None:
            out[r["request_id"]] = (None, None)
            continue
        v = h["value"]
        client = v.split(",", 1)[0].strip(" ") if v is not None else None
        out[r["request_id"]] = (client or None, None if v is None else len(v.split(",")))
    return out


def stream_catalog(base):
    rows = load(base, "message_log")
    per = defaultdict(lambda: {"seqs": set(), "rows": 0, "times": [], "roots": set()})
    for r in rows:
        p = per[r["stream"]]
        p["seqs"].add(r["seq"])
        p["rows"] += 1
        p["times"].append(r["sent_at"])
        p["roots"].add(r["root_id"])
    return {s: (len(p["seqs"]), p["rows"], min(p["times"]), max(p["times"]), len(p["roots"])) for s, p in per.items()}


def idle_stream_gaps(base):
    by = defaultdict(list)
    for e in events(base):
        by[e["stream"]].append((e["sent_at"], e["seq"]))
    out = {}
    for s, items in by.items():
        items.sort()
        if len(items) < 2:
            continue
        best = None
        for (a, _), (b, _) in zip(items, items[1:]):
            g = ms(b) - ms(a)
            if best is None or g > best[0]:
                best = (g, a)
        out[s] = (best[0], best[1], len(items))
    return out


def header_changes(base):
    out = {}
    for e in events(base):
        ins, outs = e["inbound_properties"] or [], e["outbound_properties"] or []
        seen = set()
        for p in ins:
            if p is None or p["key"] in seen:
                continue
            seen.add(p["key"])
            hit = [o for o in outs if o is not None and o["key"] == p["key"]]
            if hit and hit[0]["value"] != p["value"]:
                out[(e["seq"], p["key"])] = (p["value"], hit[0]["value"])
    return out


def export_rows(base):
    out = {}
    for e in events(base):
        for direction, lst in (("inbound", e["inbound_attachments"]), ("outbound", e["outbound_attachments"])):
            for a in lst or []:
                if a is None:
                    continue
                data = a["data"] or b""
                out[(e["seq"], direction, a["name"])] = (e["stream"], a["content_type"], len(data),
                                                         hashlib.sha256(data).hexdigest())
    return out
