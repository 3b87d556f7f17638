"""The current catalog of delivered files: the order of processing and repeats don't matter."""

import os
import tempfile

from pyspark.sql import functions as F

from cadence.operators.cleaning import clean_listings
from cadence.operators.catalog import listing_quality_rules
from cadence.operators.deliveries import update_current_catalog
from cadence.sources.sinks import committed_tables
from cadence.sources.tables import feed, listings


def rows(df):
    return sorted(map(str, df.collect()))


def test_any_order_and_repeats_give_the_same_catalog(spark, sf001):
    raw = feed(spark, sf001)
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    assert len(files) > 1
    whole = update_current_catalog(raw, os.path.join(tempfile.mkdtemp(), "all"))
    folder = os.path.join(tempfile.mkdtemp(), "late-first")
    late = raw.where(F.col("source_file").isin(files[len(files) // 2 :]))
    update_current_catalog(late, folder)
    assert rows(update_current_catalog(raw.where(F.col("source_file").isin(files[: len(files) // 2 + 1])), folder)) == rows(whole)
    versions = len(os.listdir(folder))
    assert rows(update_current_catalog(raw, folder)) == rows(whole) and len(os.listdir(folder)) == versions
    rejected = committed_tables(spark, folder, ["rejected"])["rejected"]
    assert rejected.count() == rejected.select("record_id").distinct().count() > 0


def test_a_changed_file_is_taken_afresh(spark, sf0001):
    raw, folder = feed(spark, sf0001), os.path.join(tempfile.mkdtemp(), "changed")
    update_current_catalog(raw, folder)
    fewer = raw.where("line_no <= 10")
    assert rows(update_current_catalog(fewer, folder)) == rows(update_current_catalog(fewer, os.path.join(tempfile.mkdtemp(), "new")))


def test_cleaning_is_final(spark, data_root):
    tracks = listings(spark, os.path.join(data_root, "odd"))
    clean, rejected = clean_listings(tracks)
    again, none = clean_listings(clean)
    assert rows(again) == rows(clean) and none.count() == 0
    assert {r["violations"] for r in listing_quality_rules(clean).collect()} == {0}
    assert rejected.where("rule IS NULL").count() == 0 < rejected.count()
