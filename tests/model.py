"""A brute-force, pure-Python model of the event pipeline, used as a test oracle.

It works row by row on collected data with Python's json module, sharing
no code with the Spark operators beyond the declared field list.
"""

from __future__ import annotations

import json
from collections import defaultdict

from boxstream.schema import EVENT_FIELD_NAMES, FIELD_TYPES, KEY_FIELDS, STORED_FIELDS

LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1


def decode(b: bytes | None) -> str | None:
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def records(rows) -> list[dict]:
    """Distinct non-null records by (topic, partition, offset), payload decoded."""
    seen = {}
    for r in rows:
        if r["value"] is None:
            continue
        key = (r["topic"], r["partition"], r["offset"])
        seen.setdefault(key, {"topic": r["topic"], "partition": r["partition"], "offset": r["offset"],
                              "timestamp": r["timestamp"], "value": decode(r["value"])})
    return list(seen.values())


def _load(text: str):
    return json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))


def split(text: str) -> list[tuple[int, object, str]]:
    """(element, parsed-or-marker, event text) for a payload."""
    if text.strip().startswith("["):
        try:
            doc = _load(text)
        except ValueError:
            doc = None
        if isinstance(doc, list):
            return [(i, e, json.dumps(e, ensure_ascii=False)) for i, e in enumerate(doc)]
    return [(0, _UNPARSED, text)]


_UNPARSED = object()


def _type_ok(name: str, v) -> bool:
    kind = FIELD_TYPES[name]
    if v is None:
        return True
    if kind == "bigint":
        return isinstance(v, int) and not isinstance(v, bool) and LONG_MIN <= v <= LONG_MAX
    if kind == "boolean":
        return isinstance(v, bool)
    return True


def as_text(name: str, v):
    """Value as the Spark string form: strings unchanged, others their JSON text."""
    if v is None:
        return None
    if FIELD_TYPES[name] == "string":
        return v if isinstance(v, str) else json.dumps(v, ensure_ascii=False, separators=(",", ":"))
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def classify(parsed, text: str, required=STORED_FIELDS) -> tuple[str, dict]:
    if parsed is _UNPARSED:
        if text.strip() == "":
            return "blank", {}
        try:
            parsed = _load(text)
        except ValueError:
            return "malformed", {}
    if not isinstance(parsed, dict):
        return "malformed", {}
    fields = {n: parsed.get(n) for n in EVENT_FIELD_NAMES}
    bad = [n for n in EVENT_FIELD_NAMES if not _type_ok(n, fields[n])]
    if bad:
        return "type_mismatch", {n: (None if n in bad else fields[n]) for n in EVENT_FIELD_NAMES}
    if any(fields[k] is None for k in KEY_FIELDS):
        return "missing_key", fields
    if any(fields[n] is None for n in required if n not in KEY_FIELDS):
        return "missing_field", fields
    return "ok", fields


def events(rows, required=STORED_FIELDS) -> list[dict]:
    out = []
    for r in records(rows):
        for element, parsed, text in split(r["value"]):
            status, fields = classify(parsed, text, required)
            out.append({**{k: r[k] for k in ("topic", "partition", "offset", "timestamp")},
                        "element": element, "event": text, "status": status, "fields": fields})
    return out


def row_key(fields: dict) -> str | None:
    u, a = fields.get("uuid"), fields.get("androidId")
    return None if u is None or a is None else f"{u}_{a}"


def arrival(e: dict) -> tuple:
    return (e["timestamp"], e["partition"], e["offset"], e["element"])


def winners(accepted: list[dict], key=lambda e: row_key(e["fields"]), order=arrival) -> dict:
    best: dict = {}
    for e in accepted:
        k = key(e)
        if k not in best or order(e) > order(best[k]):
            best[k] = e
    return best


def field_rows(key: str, fields: dict, extra: tuple = ()) -> list[tuple]:
    return [(key, n, as_text(n, fields.get(n)), *extra) for n in STORED_FIELDS]


def state_fields(row) -> dict:
    return {n: row[n] for n in STORED_FIELDS}


def merged_table(state_rows, accepted: list[dict]) -> dict:
    """row_key -> (fields, (timestamp, partition, offset)); events newer than every state row."""
    table = {r["row_key"]: (state_fields(r), (r["timestamp"], r["partition"], r["offset"])) for r in state_rows}
    for k, e in winners(accepted).items():
        table[k] = (e["fields"], (e["timestamp"], e["partition"], e["offset"]))
    return table


def counts_by_status(evs: list[dict]) -> dict:
    c = defaultdict(int)
    for e in evs:
        c[e["status"]] += 1
    return c
