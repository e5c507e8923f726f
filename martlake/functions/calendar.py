"""Calendar parts of a date, as the warehouse stores them.

The week is the ISO week number paired with the *calendar* year, so
2021-01-01 is year 2021, week 53, and the weekday counts Monday as 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_parts(date_col, prefix: str = "") -> dict[str, Column]:
    """year, month, quarter, week, day_of_week of ``date_col``, named with ``prefix``."""
    d = date_col if isinstance(date_col, Column) else F.col(date_col)
    return {
        f"{prefix}year": F.year(d),
        f"{prefix}month": F.month(d),
        f"{prefix}quarter": F.quarter(d),
        f"{prefix}week": F.weekofyear(d),
        f"{prefix}day_of_week": F.weekday(d),
    }


def month_label(date_col) -> Column:
    """'yyyy-MM' text of a date; NULL stays NULL."""
    d = date_col if isinstance(date_col, Column) else F.col(date_col)
    return F.date_format(d, "yyyy-MM")


# Calendar parts in SQL text (DuckDB dialect) for the reference queries.
def calendar_parts_sql(d: str, prefix: str = "") -> str:
    return (
        f"CAST(year({d}) AS INTEGER) AS {prefix}year, "
        f"CAST(month({d}) AS INTEGER) AS {prefix}month, "
        f"CAST(quarter({d}) AS INTEGER) AS {prefix}quarter, "
        f"CAST(weekofyear({d}) AS INTEGER) AS {prefix}week, "
        f"CAST(isodow({d}) - 1 AS INTEGER) AS {prefix}day_of_week"
    )
