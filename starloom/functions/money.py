"""Expressions for monetary amounts, which are stored as doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr


def to_cents(column: str) -> Column:
    """Convert an amount to integer cents so that sums are exact.

    Rounds half away from zero and treats null as 0. Only amounts near a half cent need the slower
    decimal arithmetic to avoid floating-point rounding errors.
    """
    scaled = f"{column} * 100"
    return expr(
        f"""coalesce(if(abs({scaled} - rint({scaled})) < 0.25, bigint(rint({scaled})),
                        bigint(CAST({column} AS DECIMAL(18, 2)) * 100)), 0)"""
    )


def revenue_sort_order(tiebreak_col: str) -> list[Column]:
    """Return sort keys for revenue descending, then ``tiebreak_col``, with nulls last in both.

    Revenue is rounded to cents because floating-point error in a sum depends on the order of
    addition, and must not break a tie.
    """
    return [F.round("revenue", 2).desc_nulls_last(), asc_nulls_last(tiebreak_col)]
