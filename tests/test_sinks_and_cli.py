"""CSV extracts, topic options and the command-line jobs."""

import csv
import glob
import gzip
import io
import json
from collections import Counter
import os

from wikipulse.__main__ import parser


def test_cli_load_check_and_report(spark, workdir, capsys):
    folder = f"{workdir}/landing/pageviews/shard-0001/2024/03/02"
    os.makedirs(folder)
    with gzip.open(f"{folder}/pageviews-20240302-100000.gz", "wt") as f:
        f.write("en A 1 0\nen B 2 0\n")
    args = parser().parse_args(["load", "--date", "2024-03-02", "--landing-roots", f"{workdir}/landing/*/*",
                                "--table", f"{workdir}/facts"])
    assert args.run(spark, args) == 0
    check = parser().parse_args(["check", "--table", f"{workdir}/facts", "--date", "2024-03-02"])
    assert check.run(spark, check) == 0
    out = capsys.readouterr().out
    assert "page_title" in out and "null_project_count" in out
    os.makedirs(f"{workdir}/log/batch_id=000000000000")
    with open(f"{workdir}/log/batch_id=000000000000/part-0.txt", "w") as f:
        f.write('{"type":"edit","title":"A"}\n{"type":"edit","title":"A"}\n{bad\n')
    rep = parser().parse_args(["report", "--log", f"{workdir}/log"])
    assert rep.run(spark, rep) == 0
    assert capsys.readouterr().out.splitlines() == [f"{1:2}. {'A':<60} | Edits: 2"]
