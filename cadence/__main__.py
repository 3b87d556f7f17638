"""Command line: profile a catalog and write the eight analysis reports.

    python -m cadence <data_dir> <out_dir>
    spark-submit --py-files cadence.zip --conf spark.checkpoint.dir=<shared folder> \
        cadence/__main__.py <data_dir> <out_dir>

``data_dir`` holds the tables as ``<name>.parquet``; ``out_dir`` receives one
folder per output.  A rerun after a stop skips the outputs already finished.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cadence.plans.suite import run_suite
from cadence.sources.tables import listings


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cadence", description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder holding track_listings.parquet and the other tables")
    parser.add_argument("out_dir", help="results folder (resumable)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("cadence-suite").getOrCreate()
    manifest = run_suite(spark, listings(spark, args.data_dir), args.out_dir)
    for row in manifest.orderBy("output").collect():  # one row per output folder
        print(f"{row['output']:28s} {row['rows']:>10d}  {row['path']}")
    spark.stop()


if __name__ == "__main__":
    main()
