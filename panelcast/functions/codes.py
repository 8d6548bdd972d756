"""Stable numeric series codes.

A series key is hashed with MD5 over its UTF-8 bytes; the first eight hex
digits, read as an unsigned integer, are reduced modulo ``buckets``. The code
depends only on the key, so it is the same on every run and every engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def series_code(key: Column, buckets: int = 100) -> Column:
    """MD5-prefix code of a string key in ``0 .. buckets-1``."""
    digits = F.substring(F.md5(key.cast("string")), 1, 8)
    return F.pmod(F.conv(digits, 16, 10).cast("long"), F.lit(buckets)).cast("int")
