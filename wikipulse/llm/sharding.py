"""Placement of rows into shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized
table.  The shards take turns, each claiming the first free slot in its order,
until the table is full, so every shard owns the same number of slots (give or
take one).  A row's key hashes to a slot and the slot names the shard.  When a
shard is added or removed, few slots change their owner, so few rows move.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.sources.tables import read_table

#: A prime well above 100 times the number of shards keeps their shares within 1%.
TABLE_SIZE = 65537


def slot_owners(shards: list[str], table_size: int = TABLE_SIZE) -> list[int]:
    """The index of the owning shard for each slot.

    The work depends on ``table_size`` alone, never on the data.  Raises
    ``ValueError`` for no shards, repeated names, more shards than slots or a
    table size that is not prime (the orders of preference would miss slots).
    """
    if not shards or len(set(shards)) != len(shards) or len(shards) > table_size:
        raise ValueError("shards must be distinct names, at least one and at most one per slot")
    if table_size < 2 or any(table_size % d == 0 for d in range(2, int(table_size ** 0.5) + 1)):
        raise ValueError(f"table size {table_size} is not prime")
    place, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        place.append(int.from_bytes(digest[:8], "big") % table_size)
        step.append(int.from_bytes(digest[8:16], "big") % (table_size - 1) + 1)
    owners, free = [-1] * table_size, table_size
    while True:
        for shard in range(len(shards)):
            while owners[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % table_size
            owners[place[shard]] = shard
            free -= 1
            if not free:
                return owners


def lookup_table(spark: SparkSession, shards: list[str], table_size: int = TABLE_SIZE) -> DataFrame:
    """``(slot, shard)``: the filled table, ``table_size`` rows."""
    owners = F.split(F.lit(",".join(map(str, slot_owners(shards, table_size)))), ",")
    names = F.array(*map(F.lit, shards))
    return (spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
            .select("slot", F.get(names, F.col("owner").cast("int")).alias("shard")))


def assign_shards(df: DataFrame, keys: list[str], shards: list[str], table_size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row of ``df``.

    Rows with equal keys share a shard.  Null keys are keys like any other, and
    repeated rows are all kept.  Existing columns named ``slot`` or ``shard``
    are replaced.  The lookup table is broadcast; its size is ``table_size``.
    """
    rows = df.drop("slot", "shard").withColumn(
        "slot", F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(table_size)).cast("int"))
    table = F.broadcast(lookup_table(df.sparkSession, shards, table_size))
    return rows.join(table, "slot").select(*[F.col(c) for c in rows.columns], "shard")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 256) -> DataFrame:
    """The shard of every document: ``(doc_id, source, n_chars, slot, shard)``.

    The key is the document's id, so a large source spreads over all shards.
    """
    names = [f"shard-{i:05d}" for i in range(shards)]
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source", "n_chars")
    return assign_shards(documents, ["doc_id"], names)
