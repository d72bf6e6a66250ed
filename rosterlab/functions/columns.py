"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnLike) -> Column:
    """NaN becomes NULL, so that sorts and null tests treat it as missing."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def first_int(label: ColumnLike) -> Column:
    """The first run of ASCII digits in a text as an INT.

    ``WR12``, ``wr 12`` and ``WR12-T`` give 12, ``RB007`` gives 7, ``T3-14``
    gives 3. NULL when the text is NULL, has no digit, or the digits do not
    fit in an INT.
    """
    return F.regexp_extract(col(label), r"([0-9]+)", 1).try_cast("int")


def lenient_bigint(text: ColumnLike) -> Column:
    """A numeric text read as a number and truncated toward zero.

    ``12345.0`` gives 12345 and ``12.7`` gives 12, with every digit of long ids
    kept. Text that is not a plain number gives NULL instead of an error.
    """
    return col(text).try_cast("decimal(38,10)").try_cast("bigint")


def sum_or_zero(v: ColumnLike) -> Column:
    """Sum skipping NULLs; 0 when every value is NULL."""
    return F.coalesce(F.sum(col(v)), F.lit(0.0))


def sum_or_null(v: ColumnLike) -> Column:
    """Sum that is NULL as soon as one value in the group is NULL."""
    v = col(v)
    return F.when(F.count(F.lit(1)) == F.count(v), F.sum(v))


def max_or_null(v: ColumnLike) -> Column:
    """Maximum that is NULL as soon as one value in the group is NULL."""
    v = col(v)
    return F.when(F.count(F.lit(1)) == F.count(v), F.max(v))


def value_rank(
    value: ColumnLike,
    partition_by: Sequence[ColumnLike],
    unvalued_order: Sequence[ColumnLike],
) -> Column:
    """Rank by value, higher first, with unvalued rows numbered after them.

    A row with a value gets 1 + the number of rows in its group with a
    strictly larger value, so ties share the lowest rank. Rows without a
    value follow, numbered one by one by ``unvalued_order`` (ascending,
    NULL first): values 9, 5, 5, NULL, NULL rank 1, 2, 2, 4, 5. A plain
    ``rank()`` would give both NULL rows rank 4 and could make too many
    unvalued players starters.
    """
    value = col(value)
    # The tie-break keys are NULL for valued rows, so those tie on equal
    # values alone.
    tie_breaks = [when_null(value, key).asc_nulls_first() for key in unvalued_order]
    window = Window.partitionBy(*[col(c) for c in partition_by]).orderBy(
        F.desc_nulls_last(value), *tie_breaks
    )
    return F.when(value.isNull(), F.row_number().over(window)).otherwise(
        F.rank().over(window)
    )


def when_null(value: ColumnLike, key: ColumnLike) -> Column:
    """``key`` for rows whose ``value`` is NULL, else NULL."""
    return F.when(col(value).isNull(), col(key))


def top_per_group(
    df: DataFrame,
    partition_by: Sequence[ColumnLike],
    order_by: Sequence[Column],
    k: int | None,
    rank_col: str = "list_rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order_by``, numbered from 1.

    ``k=None`` numbers every row. A literal ``k`` lets Spark cut each group
    before the full window sort (``WindowGroupLimit``).
    """
    window = Window.partitionBy(*[col(c) for c in partition_by]).orderBy(*order_by)
    ranked = df.withColumn(rank_col, F.row_number().over(window))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= F.lit(k))
    return ranked


def require_not_null(df: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """Fail the job, naming the column, when a key column holds a NULL.

    The check is part of the plan, so it runs with the job rather than as a
    separate pass over the data.
    """
    checked = {
        c: F.when(
            F.col(c).isNull(),
            F.raise_error(F.lit(f"{table}.{c} must not be NULL")),
        ).otherwise(F.col(c))
        for c in columns
    }
    return df.withColumns(checked)
