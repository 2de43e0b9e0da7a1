"""Writer for the ``view_date``-partitioned pageview fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame

FACT_COLUMNS = ["project", "page_title", "view_counts", "view_date"]

#: Parquet settings: a Bloom filter of fitting size on the titles of every row group.
TITLE_FILTERS = {"parquet.bloom.filter.enabled#page_title": "true", "parquet.bloom.filter.adaptive.enabled": "true"}

DYNAMIC = "dynamic"
STATIC = "static"


def write_fact_rows(rows: DataFrame, path: str, mode: str = DYNAMIC, max_records_per_file: int = 5_000_000,
                    by_date: bool = False, title_lookup: bool = False) -> None:
    """Write fact rows partitioned by ``view_date``.

    ``dynamic`` replaces only the dates that receive rows and keeps every
    other date; ``static`` replaces the whole table.  With
    ``by_date`` rows are first gathered by date (a large date is still split),
    so that a load of many days writes few files; otherwise each read task
    writes its own file per date it holds.  Rows are sorted
    within each task by date, project and title (the writer sorts by date
    anyway), so Parquet row-group statistics let project and title filters
    skip most of a file.  Titles recur in every project, so statistics say little
    about where one is; ``title_lookup`` stores Bloom filters for them as well.
    """
    if mode not in (DYNAMIC, STATIC):
        raise ValueError(f"unknown overwrite mode {mode!r}")
    if by_date:
        rows = rows.hint("rebalance", "view_date")
    filters = TITLE_FILTERS if title_lookup else {}
    (rows.select(*FACT_COLUMNS).sortWithinPartitions("view_date", "project", "page_title")
     .write.mode("overwrite").options(**filters)
     .option("partitionOverwriteMode", mode)
     .option("maxRecordsPerFile", str(max_records_per_file))
     .partitionBy("view_date").parquet(path))
