"""Label normalisation for spotting spelling variants of region and segment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normal_form(c) -> Column:
    """Trim leading and trailing (Unicode) white space and lower-case."""
    c = c if isinstance(c, Column) else F.col(c)
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
