"""Product names as people would match them: without regard to accents, case or padding."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscan.settings import ship_package

# White space in the Unicode sense.
_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def folded_name(name: str) -> str:
    """Decomposed, without nonspacing marks, in lower case, each run of white space one space."""
    if not name.isascii():
        name = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
    return _SPACES.sub(" ", name.lower()).strip(" ")


def _fold_batch(names: pd.Series) -> pd.Series:
    codes, different = pd.factorize(names)
    folded = pd.Series([*map(folded_name, different), None], dtype=object)
    return folded.take(codes).reset_index(drop=True)  # code -1, a NULL, takes the last one


# Marked non-deterministic so that a filter on the folded name never folds it again.
_fold = F.pandas_udf(_fold_batch, T.StringType()).asNondeterministic()


def fold_name(name: Column) -> Column:
    """``folded_name`` of a column; NULL stays NULL.

    Spark has no function that decomposes characters, so names pass through Python. Call it on
    different names, not on every row that carries one.
    """
    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)
    return _fold(name)
