"""More brute-force versions of the jobs (profiles, intake, SQL surface), for tests only."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import brute_force as R


def hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def state_counts_per_window(base):
    c = Counter()
    for e in R.events(base):
        c[(e["stream"], hour(e["sent_at"]), R.f_string(R.obj(e["payload"]), "state"))] += 1
    return dict(c)


def amount_rollup_daily(base):
    g = defaultdict(list)
    for e in R.events(base):
        a = R.f_number(R.obj(e["payload"]), "amount")
        if a is not None:
            g[(e["stream"], e["sent_at"].date())].append(a)
    return {k: (len(v), math.fsum(v), math.fsum(v) / len(v), min(v), max(v)) for k, v in g.items()}


def top_streams(base, k=5):
    c = Counter(e["stream"] for e in R.events(base))
    total = sum(c.values())
    ranked = sorted(c.items(), key=lambda x: (-x[1], x[0].encode("utf-8")))[:k]
    return [(i + 1, s, n, n / total) for i, (s, n) in enumerate(ranked)]


def top_customers(base, k=10):
    tot, n = defaultdict(list), Counter()
    for e in R.events(base):
        o = R.obj(e["payload"])
        c = o.get("customer") if o else None
        cid = R.f_int(c if isinstance(c, dict) else None, "id")
        a = R.f_number(o, "amount")
        if cid is not None and a is not None:
            tot[cid].append(a)
            n[cid] += 1
    ranked = sorted(((c, math.fsum(v)) for c, v in tot.items()), key=lambda x: (-x[1], x[0]))[:k]
    return [(i + 1, c, t, n[c]) for i, (c, t) in enumerate(ranked)]


def sensor_temp_hourly(base):
    g = defaultdict(list)
    for e in R.events(base):
        o = R.obj(e["payload"])
        d, t = R.f_string(o, "device"), R.f_number(o, "temp_c")
        if d is not None and t is not None:
            g[(d, hour(e["sent_at"]))].append(t)
    return {k: (len(v), math.fsum(v) / len(v), min(v), max(v)) for k, v in g.items()}


def batch_size_profile(base, window_ms=15_000):
    sizes = defaultdict(Counter)
    for e in R.events(base):
        m = R.ms(e["sent_at"])
        sizes[e["stream"]][m - m % window_ms] += 1
    out = {}
    for s, c in sizes.items():
        vals = list(c.values())
        big = max(vals)
        busiest = min(w for w, n in c.items() if n == big)
        out[s] = (len(c), min(vals), big, sum(vals) / len(c), R.from_ms(busiest))
    return out


def subscription_coverage(base):
    evs = R.events(base)
    per = Counter(e["stream"] for e in evs)
    out = {}
    for sub in R.load(base, "subscriptions"):
        v = R.validate(sub)
        if not v["valid"]:
            continue
        ss = R.sub_streams(sub, set(per))
        unknown = sorted({n for n in v["names"] if n != "*" and n not in per}, key=lambda x: x.encode())
        out[sub["subscription_id"]] = (len(ss), sum(per[s] for s in ss), unknown)
    return out


def unlistened_streams(base):
    evs = R.events(base)
    named = set()
    for sub in R.load(base, "subscriptions"):
        v = R.validate(sub)
        if v["valid"]:
            named |= {n for n in v["names"] if n != "*"}
    per, last = Counter(), {}
    for e in evs:
        per[e["stream"]] += 1
        last[e["stream"]] = max(last.get(e["stream"], e["sent_at"]), e["sent_at"])
    return {s: (n, last[s]) for s, n in per.items() if s not in named}


def distinct_roots(base):
    g = defaultdict(set)
    for r in R.load(base, "message_log"):
        g[(r["stream"], r["sent_at"].date())].add(r["root_id"])
    return {k: len(v) for k, v in g.items()}


def amounts_by_stream(base):
    g = defaultdict(list)
    for e in R.events(base):
        a = R.f_number(R.obj(e["payload"]), "amount")
        if a is not None:
            g[e["stream"]].append(a)
    return {k: sorted(v) for k, v in g.items()}


def customer_shares(base):
    c = Counter()
    for e in R.events(base):
        o = R.obj(e["payload"])
        cu = o.get("customer") if o else None
        cid = R.f_int(cu if isinstance(cu, dict) else None, "id")
        if cid is not None:
            c[cid] += 1
    total = sum(c.values())
    return {k: v / total for k, v in c.items()}


def duplicate_appends(base):
    c, s = Counter(), {}
    for r in R.load(base, "message_log"):
        c[r["seq"]] += 1
        s[r["seq"]] = r["stream"]
    return {q: (s[q], n) for q, n in c.items() if n >= 2}


def payload_shape_profile(base):
    return dict(Counter((e["stream"], R.kind(e["payload"])) for e in R.events(base)))


def payload_key_profile(base):
    objects, keys, nulls = Counter(), Counter(), Counter()
    for e in R.events(base):
        o = R.obj(e["payload"])
        if o is None:
            continue
        objects[e["stream"]] += 1
        for k, v in o.items():
            keys[(e["stream"], k)] += 1
            nulls[(e["stream"], k)] += v is None
    return {k: (n, nulls[k], n / objects[k[0]]) for k, n in keys.items()}


def header_key_case_clashes(base):
    spell, evs = defaultdict(set), defaultdict(set)
    for e in R.events(base):
        for p in e["inbound_properties"] or []:
            if p is None or p["key"] is None:
                continue
            kl = p["key"].lower()
            spell[(e["stream"], kl)].add(p["key"])
            evs[(e["stream"], kl)].add(e["seq"])
    return {k: (sorted(v, key=lambda x: x.encode()), len(evs[k])) for k, v in spell.items() if len(v) >= 2}


def stream_name_clashes(base):
    c = Counter(e["stream"] for e in R.events(base))
    g = defaultdict(list)
    for s in c:
        g[s.strip(" ").lower()].append(s)
    return {k: (sorted(v, key=lambda x: x.encode()), sum(c[s] for s in v)) for k, v in g.items() if len(v) >= 2}


def message_trace(base):
    g = defaultdict(list)
    for e in R.events(base):
        g[e["root_id"]].append(e)
    out = {}
    for r, es in g.items():
        streams = sorted({e["stream"] for e in es}, key=lambda x: x.encode())
        if len(streams) >= 2:
            out[r] = (streams, len(es), min(e["sent_at"] for e in es), max(e["sent_at"] for e in es))
    return out


def attachment_inventory(base):
    g = defaultdict(lambda: [0, 0, 0])
    for (seq, direction, name), (stream, ct, size, _) in R.export_rows(base).items():
        x = g[(stream, direction, ct)]
        x[0] += 1
        x[1] += size
        x[2] += size == 0
    return {k: tuple(v) for k, v in g.items()}


def message_size_by_stream(base):
    g = defaultdict(lambda: [0, 0, 0, 0, 0])
    for e in R.events(base):
        pb = len(e["payload"].encode("utf-8")) if e["payload"] is not None else 0
        ab = sum(len(a["data"] or b"") for lst in (e["inbound_attachments"], e["outbound_attachments"])
                 for a in (lst or []) if a is not None)
        x = g[e["stream"]]
        x[0] += 1
        x[1] += pb
        x[2] = max(x[2], pb)
        x[3] += ab
        x[4] += pb > 4096
    return {k: tuple(v) for k, v in g.items()}


def unrouted_requests(base):
    routes = [r["path"] for r in R.load(base, "flow_routes")]
    g = defaultdict(list)
    for r in R.requests(base):
        if r["path"] not in routes:
            g[r["path"]].append(r["received_at"])
    out = {}
    for p, ts in g.items():
        norm = p.strip(" ")
        norm = norm[:-1] if norm.endswith("/") else norm
        near = [x for x in routes if x.lower() == norm.lower()]
        out[p] = (len(ts), min(ts), max(ts), near[0] if len(near) == 1 else None)
    return out


def repeated_deliveries(base):
    c, p = Counter(), {}
    for r in R.load(base, "inbound_requests"):
        c[r["request_id"]] += 1
        p[r["request_id"]] = r["path"]
    return {k: (p[k], n) for k, n in c.items() if n >= 2}


def requests_per_route_hourly(base):
    routes = {r["path"]: r["route_id"] for r in R.load(base, "flow_routes")}
    g = defaultdict(lambda: [0, 0, 0])
    for r in R.requests(base):
        if r["path"] not in routes:
            continue
        x = g[(routes[r["path"]], hour(r["received_at"]))]
        x[0] += 1
        b = r["body"]
        if b is not None:
            try:
                b.decode("utf-8")
            except UnicodeDecodeError:
                x[1] += 1
        x[2] += b is None or len(b) == 0
    return {k: tuple(v) for k, v in g.items()}


def _ascii_lower(s):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in s)


def repeated_request_headers(base):
    out = {}
    for r in R.requests(base):
        g = defaultdict(list)
        for h in r["headers"]:
            if h["name"] is not None:
                g[_ascii_lower(h["name"])].append(h)
        for n, hs in g.items():
            if len(hs) >= 2:
                out[(r["request_id"], n)] = ([h["value"] for h in hs], [h["name"] for h in hs])
    return out


def publish_requests(base):
    routes = {r["path"]: r for r in R.load(base, "flow_routes")}
    out = {}
    for r in R.requests(base):
        route = routes.get(r["path"])
        if route is None:
            continue
        text, valid, _, ok = R.decode(r["body"])
        if text is None:
            kind = None
        elif route["payload_format"] == "text":
            kind = "text"
        else:
            kind = "json" if ok else "text"
        t = r["received_at"]
        out[r["request_id"]] = (route["stream"], t.replace(microsecond=t.microsecond // 1000 * 1000), text, kind,
                                len(r["headers"]), len(r["attachments"] or []))
    return out


def header_query_rows(base):
    return {e["seq"]: R.header(e["inbound_properties"], "foo") for e in R.events(base) if e["stream"] == "orders"}


def header_filter_query(base):
    return {e["seq"]: (e["sent_at"], e["root_id"]) for e in R.events(base)
            if e["stream"] == "orders" and R.header(e["inbound_properties"], "foo") == "7781"}


def sql_union_all(base):
    return {e["seq"]: (e["stream"], e["root_id"], R.f_number(R.obj(e["payload"]), "amount"))
            for e in R.events(base) if e["stream"] in ("payments", "refunds")}


def sql_string_fns(base):
    out = {}
    for e in R.events(base):
        s = e["stream"]
        out[e["seq"]] = (s.upper(), len(s), s.strip(" "), s[:3], s.find(".") + 1, f"{s}#{e['seq']}")
    return out


def sql_math_fns(base):
    out = {}
    for e in R.events(base):
        o = R.obj(e["payload"])
        a, k = R.f_number(o, "amount"), R.f_int(o, "k")
        out[e["seq"]] = (a, None if a is None else math.floor(a), None if a is None else abs(a),
                         None if a is None else a * a, k,
                         None if k is None else int(math.fmod(k, 7)), None if k is None else k / 2)
    return out


def sql_time_fns(base):
    ref = dt.datetime(2024, 3, 16)
    out = {}
    for e in R.events(base):
        t = e["sent_at"]
        out[e["seq"]] = (t.hour, t.isoweekday(), t.replace(second=0, microsecond=0), t.date() + dt.timedelta(days=1),
                         R.ms(t), math.floor((ref - t).total_seconds()))
    return out


def sql_conditional_fns(base):
    import re

    out = {}
    for e in R.events(base):
        o = R.obj(e["payload"])
        a, k = R.f_number(o, "amount"), R.f_int(o, "k")
        band = "none" if a is None else ("hi" if a > 50 else "lo")
        st = R.f_string(o, "state")
        at = R.f_string(o, "amount")
        num = float(at) if at is not None and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", at) else None
        out[e["seq"]] = (band, -1 if k in (None, 0) else k, "unknown" if st is None else st, num)
    return out


def format_message(base):
    return {e["seq"]: f"got {e['stream']} #{e['seq']}: {'null' if e['payload'] is None else e['payload']}"
            for e in R.events(base)}


def latest_message(base):
    best = {}
    for e in R.events(base):
        cur = best.get(e["stream"])
        if cur is None or (e["sent_at"], e["seq"]) > (cur["sent_at"], cur["seq"]):
            best[e["stream"]] = e
    return {s: (e["seq"], e["root_id"], e["sent_at"], e["payload"]) for s, e in best.items()}


def filter_unwindowed(base):
    out = {}
    for e in R.events(base):
        if e["stream"] in ("orders", "refunds"):
            a = R.f_number(R.obj(e["payload"]), "amount")
            if a is not None and a > 50:
                out[e["seq"]] = (e["stream"], e["sent_at"], a)
    return out


def glob_match(pattern, name):
    import re

    rx = "".join(".*" if c == "*" else "." if c == "?" else re.escape(c) for c in pattern)
    return re.fullmatch(rx, name, flags=re.S) is not None


def subscribe_pattern(base, patterns=("telemetry.*", "orders?", "audit%*")):
    return {(p, e["seq"], e["stream"]) for e in R.events(base) for p in patterns if glob_match(p, e["stream"])}


def split_batch(base):
    roots = {e["seq"]: e["root_id"] for e in R.events(base)}
    out = {}
    for (stream, start), (_, seqs, _) in R.flagship(base).items():
        for i, q in enumerate(seqs):
            out[q] = (stream, start, i, roots[q])
    return out
