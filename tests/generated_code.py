"""The size of the code that Spark generates for a plan."""

import contextlib
import io
import re


def longest_method(df) -> int:
    """Bytes of the longest method. The JVM only interprets methods above 8000 bytes, which is many times slower."""
    spark, key, shown = df.sparkSession, "spark.sql.adaptive.enabled", io.StringIO()
    before = spark.conf.get(key)
    spark.conf.set(key, "false")  # an adaptive plan has no code before it runs
    try:
        with contextlib.redirect_stdout(shown):
            df.select("*").explain("codegen")
    finally:
        spark.conf.set(key, before)
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", shown.getvalue())))
