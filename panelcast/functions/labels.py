"""Normalisation of category labels and of missing numeric values.

Category labels arrive typed by hand at the till: the same category shows up
in upper or lower case, with stray white space, and with accents either
composed or decomposed. The series key is the label in Unicode NFC, trimmed
and lower-cased, so all of those spellings land in one series.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end (Java regex, Unicode classes on).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def nfc(col: Column) -> Column:
    """Unicode NFC composition of a string column, computed in the JVM.

    Spark has no SQL function for Unicode normalisation, so the static
    ``com.ibm.icu.text.Normalizer.compose(String, boolean)`` of the ICU
    library bundled with Spark is called through the built-in ``reflect``
    expression (``false`` selects canonical, not compatibility, composition).
    """
    return F.when(col.isNotNull(),
                  F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"),
                                  F.lit("compose"), col, F.lit(False)))


def strip_edges(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def category_key(col: Column) -> Column:
    """Series key of a raw label: NFC, trimmed, lower case; null when empty."""
    key = F.lower(strip_edges(nfc(col)))
    return F.when(key != "", key)


def clean_form(col: Column) -> Column:
    """NFC and trimmed, case kept: the form a well-typed label should have."""
    return strip_edges(nfc(col))


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL so that sums and means skip it like a missing value."""
    return F.when(~F.isnan(col), col)
