"""Name folding for case- and accent-insensitive grouping."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_text(value: str | None) -> str | None:
    """Unicode NFD, combining marks removed, then lower-cased; blanks kept."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Vectorised ``fold_text``.  Spark has no NFD normaliser, so this runs in
    Python; apply it to a lookup's names, never to fact-sized columns."""
    return names.map(fold_text, na_action="ignore")
