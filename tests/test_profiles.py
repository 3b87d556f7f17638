"""Quartile rank error and the per-column profile documents."""

import glob
import json
import os

import pyarrow.parquet as pq

from cadence.operators import profile
from cadence.plans import analyses as A
from cadence.schema import BOOLEAN_COLUMNS, NUMERIC_COLUMNS, STRING_COLUMNS
from cadence.sources.tables import listings


def test_quartiles_within_rank_error(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "track_listings.parquet"), columns=NUMERIC_COLUMNS).to_pylist()
    got = {r["column"]: r for r in A.column_quartiles(spark, sf001).collect()}
    for c in NUMERIC_COLUMNS:
        xs = sorted(float(r[c]) for r in table if r[c] is not None)
        n = len(xs)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            q = got[c][name]
            positions = [i + 1 for i, x in enumerate(xs) if x == q]
            assert positions, (c, name, q)
            assert min(abs(r - p * n) for r in positions) <= 0.01 * n, (c, name)
        assert got[c]["iqr"] == got[c]["q3"] - got[c]["q1"]


def test_profile_documents(spark, data_root):
    d = os.path.join(data_root, "odd")
    report = A.column_profile_report(spark, d)
    rows = {r["column"]: r for r in report.collect()}
    assert set(rows) == set(NUMERIC_COLUMNS + STRING_COLUMNS + BOOLEAN_COLUMNS)
    df = listings(spark, d)
    stats = {r["column"]: r for r in profile.numeric_summary(df).collect()}
    for c in NUMERIC_COLUMNS:
        assert rows[c]["kind"] == "numeric" and rows[c]["count"] == stats[c]["count"]
        assert rows[c]["null_count"] == stats[c]["null_count"] and rows[c]["frequencies"] is None
    tops = {}
    for r in profile.top_values(df).collect():
        tops.setdefault(r["column"], []).append(r)
    for c in STRING_COLUMNS:
        want = [(r["value"], r["count"]) for r in sorted(tops[c], key=lambda r: r["rank"])]
        assert [(f["value"], f["count"]) for f in rows[c]["frequencies"]] == want
        assert rows[c]["distinct_count"] == tops[c][0]["distinct_count"] and rows[c]["mean"] is None
    freqs = [(f["value"], f["count"]) for f in rows["explicit"]["frequencies"]]
    assert sum(n for _, n in freqs) == df.count() and rows["explicit"]["kind"] == "boolean"


def test_one_document_per_column(spark, sf001, tmp_path):
    from cadence.sources.sinks import write_profiles

    out = str(tmp_path / "profiles")
    write_profiles(profile.profile_table(listings(spark, sf001)), out)
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "column=*")))
    assert len(folders) == 20
    for folder in folders:
        lines = [line for f in glob.glob(os.path.join(out, folder, "*.json")) for line in open(f, encoding="utf-8")]
        assert len(lines) == 1
        doc = json.loads(lines[0])
        assert "null_count" in doc and "frequencies" in doc  # NULL fields are kept
