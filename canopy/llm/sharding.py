"""Deals rows to shards by jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.sources.storage import saved


def jump_hash(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of a key, with no table of shards.

    A key's jumps are a fixed random walk upwards: from shard b it goes to floor((b + 1) / r), where r is its next random number
    in (0, 1]. It stays where the next jump would leave the range. One more shard only lets
    some walks go one jump further, into the new shard, and so no row moves between old shards.
    A null key is a key like any other.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def step(state: Column, jump: Column) -> Column:
        # 2**31 different random numbers, never zero.
        random = (F.xxhash64(key, jump).bitwiseAND((1 << 31) - 1) + 1) / F.lit(float(1 << 31))
        goal = F.floor((state["at"] + 1) / random)
        moved = F.struct(F.when(goal < shards, goal).otherwise(state["at"]).alias("at"), (goal >= shards).alias("done"))
        return F.when(state["done"], state).otherwise(moved)

    def walk(steps: int) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(False).alias("done"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step)

    # A walk takes about the logarithm of ``shards`` steps. The few that are longer are walked again to their end.
    usual = min(shards, 16 + 3 * shards.bit_length())
    end = walk(usual)
    if usual < shards:
        end = F.when(end["done"], end).otherwise(walk(shards))
    return end["at"].cast("int")


def assign(rows: DataFrame, key: str, shards: int, parts: int = 1024) -> DataFrame:
    """``rows`` with shard (see :func:`jump_hash`) and slot, the row's number within its shard, gapless from 0.

    A shard is far too large to be numbered by one task. Each is split by a hash of all columns into ``parts`` parts,
    which are numbered by themselves and start where the parts before them end. Equal rows get slots in any order.
    Columns shard and slot of the input are replaced.
    """
    rows = rows.drop("shard", "slot")
    columns = [F.col(f"`{c}`") for c in rows.columns]
    dealt = saved(rows.withColumns({"shard": jump_hash(F.col(key), shards), "_part": F.pmod(F.xxhash64(*columns, F.lit("part")), F.lit(parts)).cast("int")}), "sharding")
    sizes = dealt.groupBy("shard", "_part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("_part")) - F.col("n")
    starts = saved(sizes.select("shard", "_part", before.alias("_first")), "sharding")
    number = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(*columns)) - 1
    return dealt.withColumn("slot", number.cast("long")).join(starts, ["shard", "_part"]).withColumn("slot", F.col("slot") + F.col("_first")).select(*columns, "shard", "slot")


def write_shards(rows: DataFrame, key: str, shards: int, path: str) -> None:
    """Write ``rows`` to a new folder ``path`` with a sub-folder for each shard."""
    rows.withColumn("shard", jump_hash(F.col(key), shards)).write.partitionBy("shard").parquet(path)
