"""Text normalization for name matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_case_and_accents(name: Column) -> Column:
    """Apply canonical decomposition (NFD), strip combining marks and lowercase. Whitespace is preserved.

    The ``UNICODE_CI_AI`` collation goes further, equating ``ø`` with ``o`` and ``ß`` with ``ss``. Spark
    has no function for the decomposition alone, so this calls its bundled ICU library.
    """
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    decomposed = F.reflect(normalizer, F.lit("decompose"), name, F.lit(False))
    has_non_ascii = F.octet_length(name) > F.length(name)
    return F.lower(
        F.when(has_non_ascii, F.regexp_replace(decomposed, r"\p{M}+", "")).otherwise(
            name
        )
    )
