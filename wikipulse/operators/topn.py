"""Top-N helpers with deterministic tie-breaking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of every group, numbered 1..n without gaps.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so even a group holding most rows sends at most ``n`` rows per
    map task to the task that ranks it.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_n(df: DataFrame, order_cols: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Global top ``n`` numbered 1..n.

    The limit is taken first (a per-partition top-k and a final merge of at
    most ``n`` rows per partition); only those rows are then numbered.
    """
    limited = df.orderBy(*order_cols).limit(n)
    w = Window.orderBy(*order_cols)
    return limited.withColumn(rank_col, F.row_number().over(w))
