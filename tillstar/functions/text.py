"""Text folding that compares names the way a case- and accent-insensitive collation does."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _fold_names_udf():
    """Build the vectorised folding UDF; defined in a closure so it ships by value to workers."""
    import unicodedata

    def fold(name: str) -> str:
        decomposed = unicodedata.normalize("NFD", name)
        return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()

    def fold_series(names: pd.Series) -> pd.Series:
        return names.map(fold, na_action="ignore")

    return F.pandas_udf(fold_series, StringType())


def fold_name(name: Column) -> Column:
    """Canonical decomposition, combining marks removed, lower-cased; white space kept.

    Spark has no Unicode normalisation function, so this is a vectorised pandas
    UDF. Callers apply it to distinct names (a small set), never to fact rows.
    """
    return _fold_names_udf()(name)
