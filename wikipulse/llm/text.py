"""Shared text columns: words, and expressions that are evaluated once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of anything but ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def with_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``withColumn`` for a costly value that later columns read several times.

    Spark inlines a projected expression into every place that reads it.  A
    one-element ``explode`` is a border that it does not move expressions over.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))
