"""Text normalisation that Spark has no built-in for.

Spark SQL has no Unicode normalisation function, so NFC and NFKC run in a
vectorised pandas UDF. Callers apply them to *distinct* texts (station names,
postal codes) rather than to every ride, so the Python work grows with the
number of distinct values, not with the number of rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _normalizer(form: str):
    def apply(s: pd.Series) -> pd.Series:
        return s.map(lambda v: None if v is None else unicodedata.normalize(form, v).strip())

    return apply


_nfc_strip = F.pandas_udf(_normalizer("NFC"), T.StringType())
_nfkc_strip = F.pandas_udf(_normalizer("NFKC"), T.StringType())


def nfc_trim(text: Column) -> Column:
    """Unicode NFC with outer white space removed."""
    return _nfc_strip(text)


def nfkc_trim(text: Column) -> Column:
    """Unicode NFKC (full-width digits become ASCII) with outer white space removed."""
    return _nfkc_strip(text)


def compare_key(text: Column) -> Column:
    """Key for comparing labels: NFC, trimmed, case folded to lower case."""
    return F.lower(nfc_trim(text))
