"""Text helpers for the landing-file readers: CSV field splitting, strict numbers, labels.

Splitting and number checks are regular expressions evaluated by Spark, so parsing a
landing file is an ordinary narrow projection with no Python per row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal or exponent number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. 'NaN', 'Infinity' and hex forms do not match.
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_carriage_return(line: Column | str) -> Column:
    return F.regexp_replace(_col(line), r"\r$", "")


def split_csv(line: Column | str, sep: str = ",") -> Column:
    """Split a CSV line into trimmed fields, honouring double-quote quoting.

    A separator inside double quotes does not split. Each field is trimmed of spaces,
    then surrounding quotes are removed and doubled quotes unescaped. A trailing
    carriage return is dropped first.
    """
    s = "\\" + sep if sep in r".^$|?*+()[]{}\\" else sep
    pattern = s + r'(?=(?:[^"]*"[^"]*")*[^"]*$)'
    fields = F.split(strip_carriage_return(line), pattern, -1)
    return F.transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    t = F.trim(field)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    inner = F.regexp_replace(F.substr(t, F.lit(2)), r'"$', "")
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(t)


def strict_double(s: Column | str) -> Column:
    """The double a trimmed decimal or exponent literal denotes, else null.

    'NaN', infinities, hex and suffixed forms, empty strings and other text give null,
    as do literals whose value overflows to infinity. Only digits, signs, '.', 'e' and
    'E' may appear (checked with ``translate``, no regular expression); Spark's cast
    then rejects malformed arrangements of them.
    """
    t = F.trim(_col(s))
    v = F.when(F.translate(t, "0123456789+-.eE", "") == "", t.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def normalize_label(label: Column | str, empty_as: str | None = "unknown") -> Column:
    """Category key of a free-typed label: outer white space removed, Unicode NFC,
    lower case; null or empty becomes ``empty_as``.

    Spark has no built-in Unicode normalisation, so NFC runs in an Arrow-batched pandas
    UDF; everything else stays a JVM expression.
    """
    t = F.lower(_nfc(F.regexp_replace(_col(label), r"^\s+|\s+$", "")))
    return F.when(t.isNull() | (t == ""), F.lit(empty_as)).otherwise(t)
