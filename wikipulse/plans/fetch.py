"""Fetch landing: download pending dump files in parallel on the executors.

The manifest of pending files (``operators.landing.pending_dump_files``) is
spread over a fixed number of tasks, which caps the load put on the origin
server.  Each file is streamed to a temporary name beside its target and
renamed when complete, so a failed or cut transfer never leaves a file that
looks landed.  A failure is recorded in the file's result row and the other
files continue.  A task that is retried skips files that already exist.

Targets are opened with pyarrow's file systems from the executors: on a
cluster, give them as URIs of shared storage (``hdfs://``, ``s3://``,
``gs://``); a plain path names the executor's local disk.
"""

from __future__ import annotations

import contextlib
import gzip
import os
import sys
import urllib.request
import uuid
from typing import Iterator

import pandas as pd
from pyarrow import fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_RESULT_SCHEMA = "path string, url string, status string, lines bigint, bytes bigint, error string"
CHUNK_BYTES = 1 << 20


def filesystem_of(path: str) -> tuple[pafs.FileSystem, str]:
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    if path.startswith("file:"):
        path = path[len("file:"):]
    return pafs.LocalFileSystem(), os.path.abspath(path)


def count_lines(fs: pafs.FileSystem, path: str) -> int:
    """Text lines in a file, unpacked if it is gzip; a gzip file that was cut short raises ``EOFError``."""
    lines, last = 0, b"\n"
    with fs.open_input_file(path) as file:
        packed = file.read(2) == b"\x1f\x8b"
        file.seek(0)
        text = gzip.GzipFile(fileobj=file) if packed else file
        while chunk := text.read(CHUNK_BYTES):
            lines, last = lines + chunk.count(b"\n"), chunk[-1:]
    return lines + (last != b"\n")


def fetch_one(url: str, path: str, timeout: float, replace: bool = False) -> tuple[str, int | None, int | None, str | None]:
    """Download ``url`` to ``path`` atomically; returns (status, lines, bytes, error).

    A file that is there already counts as landed, unless ``replace`` is set.
    """
    tmp = fs = None
    try:
        fs, target = filesystem_of(path)
        if replace or fs.get_file_info(target).type == pafs.FileType.NotFound:
            fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
            tmp, size = f"{target}.part-{uuid.uuid4().hex}", 0
            with urllib.request.urlopen(url, timeout=timeout) as resp, fs.open_output_stream(tmp) as out:
                expected = resp.headers.get("Content-Length") if resp.headers else None
                while chunk := resp.read(CHUNK_BYTES):
                    out.write(chunk)
                    size += len(chunk)
            # A connection that drops early ends like a complete one.
            if expected is not None and size != int(expected):
                raise OSError(f"transfer ended after {size} of {expected} bytes")
            lines = count_lines(fs, tmp)
            fs.move(tmp, target)
            return "landed", lines, size, None
        return "landed", count_lines(fs, target), fs.get_file_info(target).size, None
    except Exception as exc:
        if tmp:
            with contextlib.suppress(Exception):  # the file system itself may be what failed
                fs.delete_file(tmp)
        return "failed", None, None, f"{type(exc).__name__}: {exc}"


def _fetch_partition(timeout: float, root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(path, url, *fetch_one(url, root + path, timeout, replace))
                    for url, path, replace in zip(batch["url"], batch["path"], batch["replace"])]
            found = pd.DataFrame(rows, columns=["path", "url", "status", "lines", "bytes", "error"])
            yield found.astype({"lines": "Int64", "bytes": "Int64"})
    return run


def fetch_files(manifest: DataFrame, parallelism: int = 8, timeout: float = 30.0, root: str = "") -> DataFrame:
    """One result row per manifest row: ``(path, url, status, lines, bytes, error)``.

    ``status`` is ``landed`` or ``failed``.  ``root`` is put before every path, for a
    landing zone mounted elsewhere.  Rows whose ``replace`` column is true are
    fetched even where a file is there.  The result is lazy; write or collect it
    once, since every evaluation downloads what has not landed.
    """
    replace = F.col("replace") if "replace" in manifest.columns else F.lit(False)
    return (manifest.select("url", "path", replace.alias("replace")).repartition(parallelism)
            .mapInPandas(_fetch_partition(timeout, root), FETCH_RESULT_SCHEMA))


def fetch_days(spark, landing_root: str, first_day, last_day=None, base_url: str | None = None,
               parallelism: int = 8, timeout: float = 30.0) -> DataFrame:
    """Fetch the hourly files of some days into one landing root; rerun-safe.

    Builds the expected files for ``landing_root``, drops those already
    landed (any size), downloads the rest and returns the fetch results,
    computed once.
    """
    from wikipulse.operators.landing import DEFAULT_BASE_URL, expected_files
    from wikipulse.session import checkpoint_root
    from wikipulse.sources.landing import list_landed_files

    last_day = last_day or first_day
    roots = spark.createDataFrame([(landing_root.rstrip("/"),)], "root string")
    expected = expected_files(roots, first_day, last_day, base_url or DEFAULT_BASE_URL)
    landed = list_landed_files(spark, landing_root).select(F.col("file_name").alias("filename")).distinct()
    pending = expected.join(landed, "filename", "left_anti")
    checkpoint_root(spark)
    return fetch_files(pending, parallelism, timeout).checkpoint(eager=True)
