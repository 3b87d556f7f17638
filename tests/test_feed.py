"""Feed parsing against an independent character-by-character parser in plain Python."""

import os
import re

import pyarrow.parquet as pq
import pytest

from cadence.plans import feed as P
from cadence.sources import feed as FD
from cadence.sources.tables import feed

COLS = [n for n, _ in FD.FEED_FIELDS]
KINDS = [type(t).__name__ for _, t in FD.FEED_FIELDS]


def split_fields(text):
    fields, cur, in_q = [], [], False
    for ch in text:
        if ch == '"':
            in_q = not in_q
        if ch == "," and not in_q:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def type_field(raw, kind):
    if kind == "IntegerType":
        ok = re.fullmatch(r"[+-]?[0-9]+", raw) is not None and -2**31 <= int(raw) < 2**31
        return (int(raw) if ok else None), ok
    if kind == "FloatType":
        ok = re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", raw) is not None
        return (float(raw) if ok else None), ok
    if kind == "BooleanType":
        ok = raw.lower() in ("true", "false")
        return (raw.lower() == "true" if ok else None), ok
    return raw, True


def independent_parse(data_dir):
    rows = pq.read_table(os.path.join(data_dir, "listing_feed.parquet")).to_pylist()
    out = {}
    header = ",".join(COLS).lower()
    for r in rows:
        text = r["record"][:-1] if r["record"].endswith("\r") else r["record"]
        unmarked = text[1:] if text.startswith("\ufeff") else text
        if unmarked.lower() == header:
            continue
        if text == "":
            continue
        fields = split_fields(text)
        reason = None if len(fields) == len(COLS) else "field_count"
        typed = {}
        for i, (c, k) in enumerate(zip(COLS, KINDS)):
            raw = fields[i] if i < len(fields) else None
            if raw is None or raw == "":
                typed[c] = None
                continue
            v, ok = type_field(raw, k)
            typed[c] = v
            if not ok and reason is None:
                reason = f"bad_{c}"
        out[r["record_id"]] = (typed, reason)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_independent_parser(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    want = independent_parse(d)
    got = FD.parse_records(feed(spark, d)).collect()
    assert len(got) == len(want)
    for r in got:
        typed, reason = want[r["record_id"]]
        assert r["reason"] == reason, (r["record_id"], r["record"])
        assert r["malformed"] == (reason is not None)
        for c in COLS:
            g, w = r[c], typed[c]
            if isinstance(w, float):
                assert g is not None and abs(g - w) <= 1e-6 * max(1.0, abs(w)), (c, r["record"])
            else:
                assert g == w, (c, r["record_id"], g, w)


def test_typed_load_writes_tables(spark, sf001):
    out = P.feed_typed_load(spark, sf001)
    assert out.columns == P.TYPED_COLUMNS
    assert out.count() == len(independent_parse(sf001))


def test_validation_counts_add_up(spark, data_root):
    d = os.path.join(data_root, "odd")
    m = {r["metric"]: r["value"] for r in P.feed_load_validation(spark, d).collect()}
    assert m["records"] == m["header_records"] + m["blank_records"] + m["data_records"]
    want = independent_parse(d)
    assert m["data_records"] == len(want)
    assert m["malformed_records"] == sum(1 for _, reason in want.values() if reason)
    audit = P.feed_file_audit(spark, d).collect()
    assert sum(r["records"] for r in audit) == m["records"]
    assert sum(r["malformed_records"] for r in audit) == m["malformed_records"]
