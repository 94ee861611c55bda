"""IEEE-754 arithmetic as Spark column expressions.

Price series carry zeros, NULLs and NaNs.  Spark's ANSI mode raises on a
division by zero and ``ln`` returns NULL for non-positive input, whereas the
metrics are defined with IEEE results (``x/0`` is an infinity or NaN, ``ln 0``
is ``-inf``).  These helpers give the IEEE answer without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan() -> Column:
    return F.lit(float("nan"))


def pos_inf() -> Column:
    return F.lit(float("inf"))


def neg_inf() -> Column:
    return F.lit(float("-inf"))


def nan_if_null(c: Column) -> Column:
    """Read a missing value as NaN, as an array library would."""
    return F.coalesce(c.cast("double"), nan())


def ieee_div(num: Column, den: Column) -> Column:
    """``num / den`` with IEEE results; NULL only when an input is NULL.

    Pass column references or cheap expressions: ``num`` is used four times.
    """
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den == 0, F.when(F.isnan(num), nan()).when(num > 0, pos_inf())
              .when(num < 0, neg_inf()).otherwise(nan()))
        .otherwise(num / den))


def ieee_ln(c: Column) -> Column:
    """Natural log with ``ln 0 = -inf`` and ``ln x = NaN`` for negative x."""
    return F.when(c == 0, neg_inf()).when(c < 0, nan()).otherwise(F.ln(c))


def is_finite(c: Column) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != pos_inf())


def finite_or_zero(c: Column) -> Column:
    """NaN, infinities and NULL become 0.0."""
    return F.when(is_finite(c), c).otherwise(F.lit(0.0))


def clean_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and +-infinity by 0.0 in every double or float column.

    Finite values and NULL stay as they are; other columns are untouched.
    """
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.col(field.name)
            cols.append(
                F.when(F.isnan(c) | (F.abs(c) == pos_inf()), F.lit(0.0).cast(field.dataType))
                .otherwise(c).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


# SQL-text forms of the helpers above.  A job that builds many expressions
# passes them to ``F.expr`` one string each, which keeps plan construction to
# a few calls per expression.  Arguments are SQL expressions.
NAN_SQL = "double('NaN')"
POS_INF_SQL = "double('Infinity')"
NEG_INF_SQL = "double('-Infinity')"


def ieee_div_sql(num: str, den: str) -> str:
    """SQL form of :func:`ieee_div`."""
    return (f"CASE WHEN ({num}) IS NULL OR ({den}) IS NULL THEN CAST(NULL AS DOUBLE) "
            f"WHEN ({den}) = 0 THEN CASE WHEN isnan({num}) THEN {NAN_SQL} "
            f"WHEN ({num}) > 0 THEN {POS_INF_SQL} WHEN ({num}) < 0 THEN {NEG_INF_SQL} "
            f"ELSE {NAN_SQL} END ELSE ({num}) / ({den}) END")


def ieee_ln_sql(x: str) -> str:
    """SQL form of :func:`ieee_ln`."""
    return (f"CASE WHEN ({x}) = 0 THEN {NEG_INF_SQL} WHEN ({x}) < 0 THEN {NAN_SQL} "
            f"ELSE ln({x}) END")


def nan_if_null_sql(x: str) -> str:
    """SQL form of :func:`nan_if_null`."""
    return f"coalesce(CAST(({x}) AS DOUBLE), {NAN_SQL})"


def is_finite_sql(x: str) -> str:
    """SQL form of :func:`is_finite`."""
    return f"(({x}) IS NOT NULL AND NOT isnan({x}) AND abs({x}) != {POS_INF_SQL})"


def finite_or_zero_sql(x: str) -> str:
    """SQL form of :func:`finite_or_zero`."""
    return f"CASE WHEN {is_finite_sql(x)} THEN ({x}) ELSE 0.0D END"
