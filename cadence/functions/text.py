"""Text normalisation for matching names and titles.

Spark has no Unicode normalisation function, so this one per-value step runs
as an Arrow-batched pandas UDF: NFKC, full case folding, then white space
trimmed and every run of it collapsed to one space.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship these helpers to Python workers by value, so executors need no copy of
# this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_value(value: str) -> str:
    """NFKC, case fold, trim, collapse white space (the same rule as the column form)."""
    return " ".join(unicodedata.normalize("NFKC", value).casefold().split())


@F.pandas_udf(T.StringType())
def _normalize(values: pd.Series) -> pd.Series:
    return values.map(normalize_value, na_action="ignore")


def normalize_text(col: str | Column) -> Column:
    """Column form of :func:`normalize_value`; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return _normalize(c)


def normalize_credit_value(credit: str, sep: str = ";") -> str:
    """Names of a credit normalised, empty names and repeats dropped, sorted, joined."""
    names = {normalize_value(x) for x in credit.split(sep)}
    names.discard("")
    return sep.join(sorted(names))


@F.pandas_udf(T.StringType())
def _normalize_credit(credits: pd.Series) -> pd.Series:
    return credits.map(normalize_credit_value, na_action="ignore")


def normalize_credit(col: str | Column) -> Column:
    """Column form of :func:`normalize_credit_value`; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return _normalize_credit(c)
