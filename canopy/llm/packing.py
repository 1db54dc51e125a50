"""Packs tokenised documents into sequences that all hold the target mixture of sources."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.common import map_batches
from canopy.llm.tokens import word_tokenizer
from canopy.sources.storage import saved

#: A queue's credit is counted in this fraction of a token.
UNIT = 1 << 16


def turn_of(end: Column, quantum: Column) -> Column:
    """The round in which deficit round-robin sends what ends at token ``end`` of its queue.

    In each round, one for each sequence, a queue's credit grows by its quantum. It sends its next unit as soon as the credit covers
    it, and carries the rest, its deficit, on. So a unit goes in the first round r with r * quantum >= end, which
    needs no walk through the rounds before it.
    """
    return F.ceil(end * UNIT / quantum).cast("long")


def ids_at(ids: str, start: Column, length: Column) -> Column:
    """Some of the ids in a binary column, each of four bytes."""
    return F.substring(ids, (4 * start + 1).cast("int"), (4 * length).cast("int")).alias(ids)


def tail_cuts(total: int, length: int) -> list[int]:
    """Where the last sequences start, and their end: after the full ones, what is left over is cut in powers of two, which need no padding."""
    full, left = divmod(total, length)
    cuts = [full * length]
    for bit in reversed(range(left.bit_length())):
        if left >> bit & 1:
            cuts.append(cuts[-1] + (1 << bit))
    return cuts


def places(turns: DataFrame) -> DataFrame:
    """``turns`` (queue, turn, n, first) with ``place``: the tokens of all turns before, by turn and then by queue.

    The turns are cut into ranges, and only the sums of these are ordered in one task.
    """
    order = ["turn", "queue"]
    ranges = saved(turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("range", F.spark_partition_id()), "packing")
    sums = ranges.groupBy("range").agg(F.sum("n").alias("all"))
    earlier = sums.select("range", (F.sum("all").over(Window.orderBy("range")) - F.col("all")).alias("earlier"))
    within = F.sum("n").over(Window.partitionBy("range").orderBy(*order)) - F.col("n")
    return ranges.withColumn("within", within).join(earlier, "range").select("queue", "turn", "first", (F.col("earlier") + F.col("within")).alias("place"))


def queue_bases(placed: DataFrame) -> DataFrame:
    """(part, source, queue, base): tokens of the queue before each row of ``placed`` (part, source, n, queue), ordered by part and source.

    A queue can hold about as many sources as there are documents, so only the sums of its parts are ordered in one task.
    """
    sums = placed.groupBy("queue", "part").agg(F.sum("n").alias("all"))
    earlier = sums.select("queue", "part", (F.sum("all").over(Window.partitionBy("queue").orderBy("part")) - F.col("all")).alias("earlier"))
    within = F.sum("n").over(Window.partitionBy("queue", "part").orderBy("source")) - F.col("n")
    return placed.withColumn("within", within).join(earlier, ["queue", "part"]).select("part", "source", "queue", (F.col("earlier") + F.col("within")).alias("base"))


def pack(
    docs: DataFrame, tokenizer_path: str, end_id: int = 2, length: int = 4096, targets: dict[str | None, float] | None = None, unit: int | None = None
) -> DataFrame:
    """Pack all ``docs`` (doc_id, text, source, any other columns) into sequences of at most ``length`` tokens.

    Every sequence is filled to the target proportions of tokens by source: ``targets``, or the
    sources' own shares where it is None; a source that ``targets`` leaves out gets its own share as
    weight. Sources due less than one token a sequence share one queue, so there are at most ``length`` + 1
    queues. Documents go as a whole, long ones in units of ``unit`` tokens (a quarter of ``length`` by default), so that a source is at most about a unit
    ahead of its target or behind it. They are cut where a sequence ends too. All sequences are full but the last few,
    whose lengths are falling powers of two, so that nothing needs padding.

    Returns one row for each piece: doc_id, start (ids of the document before it), length, ids (unsigned
    32-bit little-endian), ids_crc32, doc_tokens (with the end id), sequence_id, offset, source. A null or empty
    text is one end id. Repeated rows are packed as often as they occur; null ids and sources are kept as they are.
    No documents give no rows.
    """
    unit = unit or max(1, length // 4)
    if not 0 < unit <= length:
        raise ValueError("a unit must fit into a sequence")
    coded = saved(_coded(docs, tokenizer_path, end_id), "packing")
    parts = saved(coded.groupBy("part", "source").agg(F.sum("n").alias("n")), "packing")
    sources = parts.groupBy("source").agg(F.sum("n").alias("n"))
    total = sources.agg(F.sum("n")).first()[0] or 0
    # The table of sources could be long; only those with a token or more in each sequence have a queue of their own.
    large = {row.source: row.n for row in sources.where(F.col("n") * length >= total).collect()}
    targets = targets or {}
    names = sorted(large, key=lambda s: (s is None, s))
    weights = [total * targets[s] if s in targets else large[s] for s in names] + [total - sum(large.values())]
    quanta = [max(1, round(w / max(sum(weights), 1e-300) * length * UNIT)) for w in weights]
    spark = docs.sparkSession
    queues = spark.createDataFrame([(s, i) for i, s in enumerate(names)], "source string, queue int")
    placed = parts.join(queues, parts.source.eqNullSafe(queues.source), "left").select("part", parts.source, "n", F.coalesce("queue", F.lit(len(names))).alias("queue"))
    credit = spark.createDataFrame(list(enumerate(quanta)), "queue int, quantum long")
    bases = saved(queue_bases(placed).withColumnRenamed("source", "of").join(credit, "queue"), "packing")

    located = coded.join(bases, (coded.part == bases.part) & coded.source.eqNullSafe(F.col("of"))).withColumn("at", F.col("base") + F.col("before"))
    units = located.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(unit).cast("long"))))
    units = units.withColumns({"size": F.least(F.lit(unit), F.col("n") - F.col("start")), "at": F.col("at") + F.col("start")})
    units = units.withColumn("turn", turn_of(F.col("at") + F.col("size"), F.col("quantum")))
    turns = saved(units.groupBy("queue", "turn").agg(F.sum("size").alias("n"), F.min("at").alias("first")), "packing")
    sent = units.select("doc_id", "source", ids_at("ids", F.col("start"), F.col("size")), "n", "start", "size", "at", "queue", "turn").join(saved(places(turns), "packing"), ["queue", "turn"])
    sent = sent.withColumn("place", F.col("place") + F.col("at") - F.col("first"))

    cuts = F.array(*[F.lit(c).cast("long") for c in tail_cuts(total, length)])
    full, end = F.lit(total // length * length), F.col("place") + F.col("size")
    ahead = (F.floor(F.col("place") / length) + 1) * length  # a unit spans one end of a full sequence at most
    inner = F.filter(F.array_union(F.array(F.when(ahead < full, ahead)), cuts), lambda c: (c > F.col("place")) & (c < end))
    edges = F.concat(F.array("place"), inner, F.array(end))
    runs = F.transform(F.sequence(F.lit(0), F.size(edges) - 2), lambda i: F.struct(F.get(edges, i).alias("at"), (F.get(edges, i + 1) - F.get(edges, i)).alias("length")))
    pieces = sent.withColumn("run", F.explode(runs)).withColumn("skipped", F.col("run.at") - F.col("place"))
    begun = F.filter(cuts, lambda c: c <= F.col("run.at"))
    in_tail = F.col("run.at") >= full
    pieces = pieces.select(
        "doc_id",
        (F.col("start") + F.col("skipped")).alias("start"),
        F.col("run.length").alias("length"),
        ids_at("ids", F.col("skipped"), F.col("run.length")),
        F.col("n").alias("doc_tokens"),
        F.when(in_tail, total // length + F.size(begun) - 1).otherwise(F.floor(F.col("run.at") / length)).cast("long").alias("sequence_id"),
        (F.col("run.at") - F.when(in_tail, F.array_max(begun)).otherwise(F.floor(F.col("run.at") / length) * length)).alias("offset"),
        "source",
    )
    return pieces.select("doc_id", "start", "length", "ids", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")


def _coded(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """(doc_id, source, ids, n, part, before): tokens of each document, and how many its task has read of the source before it."""
    end = end_id.to_bytes(4, "little")

    class Coder:
        """Keeps count over the batches of one task."""

        def __init__(self):
            self.task, self.read = None, {}

        def __call__(self, rows: dict[str, list]) -> dict[str, list]:
            context = TaskContext.get()
            if self.task != context.taskAttemptId():
                self.task, self.read = context.taskAttemptId(), {}
            coder, out = word_tokenizer(tokenizer_path), {"ids": [], "n": [], "before": []}
            for source, text in zip(rows["source"], rows["text"]):
                ids = coder.encode(text) + end
                out["ids"].append(ids)
                out["n"].append(len(ids) // 4)
                out["before"].append(self.read.get(source, 0))
                self.read[source] = self.read.get(source, 0) + len(ids) // 4
            return {"doc_id": rows["doc_id"], "source": rows["source"], "part": [context.partitionId()] * len(out["n"])} | out

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text"), Coder(), "doc_id long, source string, ids binary, n long, part int, before long")
