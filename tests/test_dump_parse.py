"""Dump lines: the lenient field rules and file-name dating."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.brute_force import parse_line
from wikipulse.functions import dumps as fd

# Made-up dump lines covering every reading rule.
EDGE_LINES = [
    "en Main_Page 100 0",
    'en "Heroes"_(song) 7 0',
    'en "Quoted" 6 0',
    'en "Open 5 0',
    '"" Blank 4 0',
    "de Kaputt x 0",
    "fr Court",
    "es Extra 3 0 9",
    "en  2 0",
    "",
    " ",
    'en "abc def"x 1 0',
    'en "a b" 3 0',
    'en ""x 2 0',
    "en Big 9223372036854775808 0",
    "en Neg -5 +6",
    "EN Ünïcödé_標題 12 345",
    'en "',
    "en Trailing 1 0 ",
    "ja %E6%97%A5%E6%9C%AC 1 0",
]


def test_edge_lines_follow_rules(spark):
    df = spark.createDataFrame([("/x/pageviews-20240301-000000.gz", line) for line in EDGE_LINES], "path string, line string")
    got = {r.line: (r.p.project, r.p.page_title, r.p.view_counts, r.p.response_size, r.x) for r in
           df.select("line", fd.parse_dump_line(F.col("line")).alias("p"),
                     fd.has_extra_tokens(F.col("line")).alias("x")).collect()}
    for line in EDGE_LINES:
        assert got[line] == parse_line(line), line


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_table_lines_match_rules(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    df = spark.read.parquet(f"{tables_dir}/dump_lines.parquet").where(F.col("line") != "")
    rows = df.select("line", fd.parse_dump_line(F.col("line")).alias("p"),
                     fd.has_extra_tokens(F.col("line")).alias("x")).collect()
    bad = [r.line for r in rows
           if (r.p.project, r.p.page_title, r.p.view_counts, r.p.response_size, r.x) != parse_line(r.line)]
    assert not bad, bad[:5]


@pytest.mark.parametrize("path,expected", [
    ("/landing/pageviews/shard-0001/2024/03/01/pageviews-20240301-050000.gz", (dt.date(2024, 3, 1), 5)),
    ("/landing/restore_20240229/shard-0001/2024/03/01/pageviews-20240301-230000.gz", (dt.date(2024, 3, 1), 23)),
    ("/landing/restore_20240229/shard-0001/2024/03/01/readme.txt", (None, None)),
    ("/x/pageviews-20240230-010000.gz", (None, 1)),
    ("/x/pageviews-20240301-240000.gz", (dt.date(2024, 3, 1), None)),
    ("/x/pageviews-20240301.gz", (dt.date(2024, 3, 1), None)),
])
def test_date_and_hour_come_from_base_name(spark, path, expected):
    name = fd.base_name(F.lit(path))
    row = spark.range(1).select(fd.date_from_file_name(name).alias("d"), fd.hour_from_file_name(name).alias("h")).first()
    assert (row.d, row.h) == expected
