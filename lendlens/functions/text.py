"""Text keys for comparing free-form values such as city names.

Spark has no Unicode normalisation or full case folding, so the key is a
small vectorised pandas UDF. Callers apply it to the distinct raw values
only (a few thousand spellings) and join the keys back, never row by row
over a large table.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

_SPACES = re.compile(r"\s+")


def comparison_key(text: str | None) -> str | None:
    """NFC form, trimmed, inner white space collapsed, fully case-folded."""
    if text is None:
        return None
    s = unicodedata.normalize("NFC", text).strip()
    return _SPACES.sub(" ", s).casefold()


@pandas_udf(T.StringType())
def comparison_key_udf(texts: pd.Series) -> pd.Series:
    return texts.map(comparison_key, na_action="ignore")


def with_city_key(df: DataFrame, city: str = "city", key: str = "city_key") -> DataFrame:
    """Add the comparison key of ``city``, computed once per distinct spelling."""
    spellings = df.select(city).where(F.col(city).isNotNull()).distinct()
    keys = spellings.withColumn(key, comparison_key_udf(F.col(city)))
    return df.join(keys, city, "left")
