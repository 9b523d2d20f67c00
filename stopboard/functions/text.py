"""Free-text normalization."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC.

    Spark has no built-in for this. Text with all code points below U+0300 is already NFC and is not sent to the UDF.
    """

    def to_nfc(values: pd.Series) -> pd.Series:
        return values.astype("string").str.normalize("NFC")

    text_to_normalize = F.when(text.rlike(r"[^\u0000-˿]"), text)
    return F.coalesce(F.pandas_udf(to_nfc, "string")(text_to_normalize), text)
