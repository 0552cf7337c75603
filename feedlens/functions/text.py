"""Text keys for grouping spelling variants of the same name.

Spark has no Unicode normalization function, so the canonical key is a
vectorised pandas UDF. Callers apply it to distinct names (after grouping),
never to every row, so the Python step stays small.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.session import ship_package


def canonical_name(text: str | None) -> str | None:
    """NFC-normalize, strip surrounding white space and lower-case; '' -> None."""
    if text is None:
        return None
    key = unicodedata.normalize("NFC", text).strip().lower()
    return key or None


@F.pandas_udf(T.StringType())
def _canonical_name_udf(names: pd.Series) -> pd.Series:
    return names.map(canonical_name, na_action="ignore")


def name_key(c: str | Column, spark: SparkSession | None = None) -> Column:
    """Column of canonical keys (see ``canonical_name``)."""
    ship_package(spark or SparkSession.active())
    return _canonical_name_udf(F.col(c) if isinstance(c, str) else c)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _distinct_words_udf(one: pd.Series, other: pd.Series) -> pd.Series:
    words = lambda text: unicodedata.normalize("NFC", text).lower().split() if text else ()
    return pd.Series([list({*words(a), *words(b)}) for a, b in zip(one, other)])


def distinct_words(one: str, other: str, spark: SparkSession | None = None) -> Column:
    """Words of two text columns, once each: composed, lower-cased, cut at Unicode white space."""
    ship_package(spark or SparkSession.active())
    return _distinct_words_udf(F.col(one), F.col(other))
