"""Plain-Python versions of the rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import decimal
import json
import re

D = decimal.Decimal
PLAIN = re.compile(r"^-?[0-9]+(\.[0-9]+)?\Z")


def _reject_constant(_name):
    raise ValueError("not JSON")


def parse_payload(text):
    """(reason, {key: Decimal}) following the order-document rule."""
    if text is None:
        return "null_payload", None
    try:
        doc = json.loads(text, parse_float=D, parse_int=D, parse_constant=_reject_constant)
    except ValueError:
        return "not_json", None
    if not isinstance(doc, dict):
        return "not_object", None
    out = {}
    for key, value in doc.items():
        if isinstance(value, bool) or value is None or isinstance(value, (list, dict)):
            return "bad_amount", None
        if isinstance(value, str):
            if not PLAIN.match(value):
                return "bad_amount", None
            value = D(value)
        out[key] = value.quantize(D("0.01"), rounding=decimal.ROUND_HALF_UP)
    return None, out


HEADER = re.compile(r"^\[([^\]\n]*)\] \{\{?([^\n{}]*):(\d+)\}\}? (\S+) - (.*)$")


def log_records(text):
    """[(level, message, file, line)] of a log file."""
    lines = text.split("\n")
    if lines and lines[-1] == "":
        lines = lines[:-1]
    records = []
    for line in lines:
        m = HEADER.match(line)
        doc = None
        if not m and line.startswith("{"):
            try:
                doc = json.loads(line)
            except ValueError:
                doc = None
            if not (isinstance(doc, dict) and {"asctime", "filename", "lineno", "levelname", "message"} <= set(doc)):
                doc = None
        if m:
            records.append([m.group(4), m.group(5), m.group(2), int(m.group(3))])
        elif doc:
            records.append([doc["levelname"], doc["message"], doc["filename"], int(doc["lineno"])])
        elif records:
            records[-1][1] += "\n" + line
    return [tuple(r) for r in records]


def closure(edges):
    """{(ancestor, descendant): fewest edges} by breadth-first search from every node."""
    adj = {}
    for s, d in set(edges):
        adj.setdefault(s, set()).add(d)
    out = {}
    for start in adj:
        seen, frontier, depth = {}, [start], 0
        while frontier:
            depth += 1
            nxt = []
            for u in frontier:
                for v in adj.get(u, ()):
                    if v not in seen:
                        seen[v] = depth
                        nxt.append(v)
            frontier = nxt
        for v, k in seen.items():
            out[(start, v)] = k
    return out


def components(edges):
    """{node: (smallest node of its component, component size)} with union-find."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}
