"""Guarded conversions of sensor text to numbers.

Sensor fields arrive as text that may be empty, truncated or fused with a
neighbour.  ``try_cast`` alone accepts forms such as ``1.7F`` or ``NaN``, so a
number is only read after the text matches a plain decimal pattern.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Optional sign, digits, optional fraction of at least one digit.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Unsigned whole number.
PLAIN_DIGITS = r"^[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_double(text: Column | str) -> Column:
    """The text as a DOUBLE when it is a plain decimal number, else NULL."""
    t = _col(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def plain_int(text: Column | str) -> Column:
    """The text as an INT when it is digits only, else NULL."""
    t = _col(text)
    return F.when(t.rlike(PLAIN_DIGITS), t.try_cast("int"))


def strip_ws(text: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


@pandas_udf(T.IntegerType())
def xor_of_chars(text: pd.Series) -> pd.Series:
    """XOR of the code points of each text (the NMEA checksum of a sentence body).

    Spark evaluates a lambda inside ``aggregate``/``transform`` without code
    generation, once per character; this Arrow-batched version XORs a whole
    batch with one NumPy ``reduceat`` and is several times faster.  NULL text
    gives NULL, empty text 0.
    """
    s = text.fillna("")
    lengths = s.str.len().to_numpy()
    codes = np.frombuffer("".join(s.tolist()).encode("utf-32-le"), dtype=np.uint32)
    out = np.zeros(len(s), dtype=np.int64)
    filled = lengths > 0
    if filled.any():
        starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))[filled]
        out[filled] = np.bitwise_xor.reduceat(codes, starts)
    return pd.Series(out, dtype="Int32").mask(text.isna())
