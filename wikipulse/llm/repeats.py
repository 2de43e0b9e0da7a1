"""Passages that repeat across documents: the dealing of text to tasks.

Finding every window (a fixed number of bytes or words) that also starts in an
earlier document needs equal windows to meet in one task, without sending each
window there.  Every window contains an anchor: its gram with the smallest
hash.  Neighbouring windows mostly share their anchor, and equal windows have
equal anchors.  So

1. anchors are dealt by their hash, and those seen in one document only are done;
2. the stretches of text around the others are cut out of the documents and
   dealt by anchor, so that equal windows meet;
3. an operator's own ``locate`` finds the repeated windows among them;
4. the results go back to their documents.

Between tasks, columns travel as compressed Arrow tables, one per batch and
destination, which keeps the shuffles small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.llm.buffers import text_blocks

#: Text bytes per task in each step.
ANCHOR_BYTES, DOCUMENT_BYTES, STRETCH_BYTES = 32 << 20, 16 << 20, 4 << 20
#: Stretches of a task are located in so many blocks, dealt by anchor, which fit the processor's cache.
BLOCKS = 16
_LOW = np.uint64((1 << 20) - 1)
PACKED = "part int, packed binary"
NULL_ID = -(1 << 63)


@dataclass
class Units:
    """What windows are made of, in a block of texts.

    ``first[k]`` is the first unit of text ``k``; ``starts`` and ``ends`` are the
    byte ranges of the units; ``grams`` hashes the gram that begins at each unit.
    """

    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    grams: np.ndarray


def pack(columns: dict[str, np.ndarray | pa.Array]) -> bytes:
    table, sink = pa.table(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(column: pa.ChunkedArray) -> pa.Table | None:
    tables = [pa.ipc.open_stream(x.as_buffer()).read_all() for x in column]
    return pa.concat_tables(tables).combine_chunks() if tables else None


def deal(part: np.ndarray, columns: dict[str, np.ndarray | pa.Array]) -> pa.Table:
    """One packed row for each value of ``part``."""
    order = np.argsort(part, kind="stable")
    table = pa.table(columns).take(pa.array(order))
    borders = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
    rows = [(int(part[order[a]]), pack({c: table.column(c).slice(a, b - a) for c in table.column_names}))
            for a, b in zip(borders[:-1], borders[1:])]
    return pa.table({"part": pa.array([r[0] for r in rows], pa.int32()), "packed": pa.array([r[1] for r in rows], pa.binary())})


def find_anchors(units: Units, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(text, start, count, anchor)``: runs of windows with one anchor, in units of their text."""
    n = len(units.grams)
    nothing = np.zeros(0, np.int64)
    if n < window:
        return nothing, nothing, nothing, np.zeros(0, np.uint64)
    # Hash above, position below: the minimum tells where it was, ties go to the left.
    least = (units.grams & ~_LOW) | (np.arange(n, dtype=np.uint64) & _LOW)
    width, span = window - gram + 1, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if width > span:
        least = np.minimum(least[:span - width], least[width - span:])
    least = least[:n - window + 1]
    change = np.zeros(len(least) + 1, np.int32)
    has = np.diff(units.first) >= window
    np.add.at(change, units.first[:-1][has], 1)
    np.add.at(change, units.first[1:][has] - window + 1, -1)
    whole = np.cumsum(change[:-1]) > 0
    begins = whole.copy()
    begins[1:] &= (least[1:] != least[:-1]) | ~whole[:-1]
    starts = np.flatnonzero(begins)
    stops = whole.copy()
    stops[:-1] &= begins[1:] | ~whole[1:]
    counts = np.flatnonzero(stops) + 1 - starts
    place = starts + ((least[starts] - starts.astype(np.uint64)) & _LOW).astype(np.int64)
    text = np.searchsorted(units.first, starts, "right") - 1
    return text, starts - units.first[text], counts, units.grams[place]


def repeated_windows(documents: DataFrame, split: Callable[[np.ndarray, np.ndarray], Units], window: int, gram: int,
                     locate: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
                     finish: Callable[[bytes, np.ndarray, np.ndarray], dict], schema: str) -> DataFrame:
    """One row per document from ``finish(text, starts, counts)``.

    ``starts`` and ``counts`` are the runs of windows of that document that also
    start in a document with a smaller ``doc_id``.  ``locate(data, offsets,
    doc_ids)`` gets stretches of text in which equal windows meet.  It returns
    the first unit of each stretch (and the end), and for every unit the
    smallest ``doc_id`` in which the window that starts there occurs; where no
    window fits, the greatest integer.  A null ``doc_id`` comes before all others; rows
    that repeat a ``doc_id`` do not repeat each other.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    anchor_parts, text_parts, stretch_parts = (1 + size // n for n in (ANCHOR_BYTES, DOCUMENT_BYTES, STRETCH_BYTES))
    key = F.xxhash64("doc_id", "text")
    texts = documents.select(F.pmod(key, F.lit(text_parts)).cast("int").alias("part"), key.alias("key"),
                             F.col("doc_id").cast("bigint").alias("doc_id"), "text")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = batch.column("key").to_numpy(), batch.column("doc_id").fill_null(NULL_ID).to_numpy()
            found = []
            for row, data, offsets in text_blocks(batch.column("text")):
                text, start, count, anchor = find_anchors(split(data, offsets), window, gram)
                found.append((text + row, start, count, anchor))
            if found:
                text, start, count, anchor = (np.concatenate(x) for x in zip(*found))
                yield from deal((anchor % np.uint64(anchor_parts)).astype(np.int32), {
                    "key": keys[text], "doc_id": ids[text], "start": start.astype(np.int32), "count": count.astype(np.uint8),
                    # 40 bits are enough within a part.
                    "low": (anchor >> np.uint64(8)).astype(np.uint32), "high": (anchor >> np.uint64(40)).astype(np.uint8)}).to_batches()

    def shared(table: pa.Table) -> pa.Table:
        t = unpack(table.column("packed"))
        anchor = t.column("low").to_numpy().astype(np.int64) | t.column("high").to_numpy().astype(np.int64) << 32
        order, ids = np.argsort(anchor), t.column("doc_id").to_numpy()
        borders = np.flatnonzero(np.diff(anchor[order], prepend=-1))
        ids = ids[order]
        several = np.minimum.reduceat(ids, borders) < np.maximum.reduceat(ids, borders)
        keep = order[np.repeat(several, np.diff(np.append(borders, len(order))))]
        key = t.column("key").to_numpy()[keep]
        return deal(np.mod(key, text_parts).astype(np.int32), {
            "key": key, "start": t.column("start").to_numpy()[keep], "count": t.column("count").to_numpy()[keep],
            "to": anchor[keep] % (stretch_parts * BLOCKS)})

    def by_text(found: pa.Table, rows: pa.Table) -> Iterator[tuple[int, bytes, int, pa.Table | None]]:
        """Each distinct text once, with what was found for it."""
        found = unpack(found.column("packed"))
        if found is not None:
            order = np.argsort(found.column("key").to_numpy(), kind="stable")
            found = found.take(pa.array(order))
            keys = found.column("key").to_numpy()
        for key, doc_id, text in zip(rows.column("key").to_pylist(), rows.column("doc_id").to_pylist(), rows.column("text")):
            own = None
            if found is not None:
                a, b = np.searchsorted(keys, key, "left"), np.searchsorted(keys, key, "right")
                own = found.slice(a, b - a) if b > a else None
            yield key, doc_id, text.as_buffer().to_pybytes() if text.is_valid else b"", own

    def stretches(found: pa.Table, rows: pa.Table) -> pa.Table:
        out = {name: [] for name in ("key", "doc_id", "start", "text", "to")}
        seen = set()
        for key, doc_id, text, own in by_text(found, rows):
            if own is None or key in seen:
                continue
            seen.add(key)
            units = split(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
            start = own.column("start").to_numpy().astype(np.int64)
            a, b = units.starts[start], units.ends[start + own.column("count").to_numpy() + window - 2]
            out["text"] += [text[x:y] for x, y in zip(a.tolist(), b.tolist())]
            out["start"].append(start)
            out["to"].append(own.column("to").to_numpy())
            out["key"].append(np.full(len(start), key))
            out["doc_id"].append(np.full(len(start), NULL_ID if doc_id is None else doc_id))
        if not seen:
            return pa.table({"part": pa.array([], pa.int32()), "packed": pa.array([], pa.binary())})
        columns = {name: np.concatenate(values) for name, values in out.items() if name != "text"}
        part, block = np.divmod(columns.pop("to"), BLOCKS)
        return deal(part, columns | {"block": block.astype(np.uint8), "text": pa.array(out["text"], pa.large_binary())})

    def located_runs(t: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, text = t.column("doc_id").to_numpy(), t.column("text").combine_chunks()
        # Equal stretches count once, under their smallest document.
        codes = text.dictionary_encode()
        codes = codes.combine_chunks() if isinstance(codes, pa.ChunkedArray) else codes
        code, distinct = codes.indices.to_numpy(), codes.dictionary
        smallest = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(smallest, code, ids)
        offsets = np.frombuffer(distinct.buffers()[1], np.int64, len(distinct) + 1, 8 * distinct.offset)
        data = np.frombuffer(distinct.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        first, origin = locate(data, offsets - offsets[0], smallest)
        # Every occurrence of a stretch: its windows whose smallest document is smaller than its own.
        n = np.diff(first)[code]
        row = np.repeat(np.arange(len(code)), n)
        unit = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        hit = origin[first[code][row] + unit] < ids[row]
        row, unit = row[hit], unit[hit]
        begins = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(unit, prepend=-1) != 1))
        return (t.column("key").to_numpy()[row[begins]], t.column("start").to_numpy()[row[begins]] + unit[begins],
                np.diff(np.append(begins, len(row))))

    def located(table: pa.Table) -> pa.Table:
        t = unpack(table.column("packed"))
        block = t.column("block").to_numpy()
        runs = [located_runs(t.take(pa.array(np.flatnonzero(block == k)))) for k in np.unique(block)]
        key, start, count = (np.concatenate(x) for x in zip(*runs))
        return deal(np.mod(key, text_parts).astype(np.int32), {"key": key, "start": start, "count": count})

    def finished(found: pa.Table, rows: pa.Table) -> pa.Table:
        nothing = np.zeros(0, np.int64)
        out = []
        for _, doc_id, text, own in by_text(found, rows):
            runs = (own.column("start").to_numpy(), own.column("count").to_numpy()) if own is not None else (nothing, nothing)
            out.append({"doc_id": doc_id} | finish(text, *runs))
        return pa.Table.from_pylist(out, result)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    result = to_arrow_schema(StructType.fromDDL(f"doc_id bigint, {schema}"))
    groups = texts.groupBy("part")
    shared_anchors = texts.select("key", "doc_id", "text").mapInArrow(anchors, PACKED).groupBy("part").applyInArrow(shared, PACKED)
    cut = shared_anchors.groupBy("part").cogroup(groups).applyInArrow(stretches, PACKED)
    covered = cut.groupBy("part").applyInArrow(located, PACKED)
    return covered.groupBy("part").cogroup(groups).applyInArrow(finished, f"doc_id bigint, {schema}")


def covered_units(starts: np.ndarray, counts: np.ndarray, window: int, n: int) -> np.ndarray:
    """Which of ``n`` units lie in a window of the given runs."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + counts + window - 1, -1)
    return np.cumsum(change[:-1]) > 0
