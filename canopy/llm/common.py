"""Helpers that the text operators share."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import batched, chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from canopy.sources.storage import saved


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def map_batches(df: DataFrame, function: Callable[[dict[str, list]], dict[str, list]], schema: str | StructType) -> DataFrame:
    """Apply ``function`` to Arrow batches given as column lists; it returns the columns of ``schema``."""
    columns = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                out = function({name: part.column(i).to_pylist() for i, name in enumerate(columns)})
                yield pa.RecordBatch.from_pydict(out, schema=target)

    target = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)
    return df.mapInArrow(run, schema)


def parts(batch: pa.RecordBatch, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``most_bytes``, so long texts do not add up in memory."""
    rows = max(1, batch.num_rows * most_bytes // max(batch.nbytes, most_bytes))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


class Vocabulary:
    """Codes words as row numbers of a table with properties that are worked out once for each distinct word.

    ``properties`` takes a list of new words and returns one array row for each. The table is started
    anew when it holds over ``limit`` words, so that its memory stays bounded on any corpus.
    """

    def __init__(self, properties: Callable[[list[str]], np.ndarray], limit: int = 200_000):
        self.properties, self.limit = properties, limit
        self._clear()

    def _clear(self) -> None:
        self.codes: defaultdict[str, int] = defaultdict()
        self.codes.default_factory = self.codes.__len__
        self.rows = self.properties([])

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all words (split at white space) of all texts in order, and the number of words of each text."""
        if len(self.codes) > self.limit:
            self._clear()
        words = [(text or "").split() for text in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.fromiter(map(self.codes.__getitem__, chain.from_iterable(words)), np.int64, int(counts.sum()))
        if len(self.codes) > len(self.rows):
            # Few words at a time, since their properties can take much more memory while they are worked out.
            new = batched(islice(self.codes, len(self.rows), None), 10_000)
            self.rows = np.concatenate([self.rows, *(self.properties(list(words)) for words in new)])
        return codes, counts


def sample(df: DataFrame, key: str, most: int, label: str | None = None) -> DataFrame:
    """At most ``most`` rows of ``df``, chosen by a hash of ``key``: the same rows in every run. All rows if there are no more.

    Where ``label`` is given, its rare values are chosen more often, so that each is among the rows.
    """
    total = df.count()
    if total <= most:
        return df
    chance = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    if label is None:
        return df.where(chance < 0.95 * most / total).limit(most)
    # Read back, so that Spark knows how small it is and moves no rows to join it.
    counts = saved(df.groupBy(F.col(label).alias("_label")).agg(F.count("*").alias("_rows")), "labels")
    labels = counts.count()
    # A twentieth of the rows is dealt to all labels alike.
    share = F.greatest(F.lit(0.9 * most / total), most / (20 * labels) / F.col("_rows"))
    return df.join(counts, F.col(label) == F.col("_label")).where(chance < share).select(df.columns).limit(most)
