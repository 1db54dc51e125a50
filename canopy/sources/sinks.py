"""Writers for documents and lookup-friendly table layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.sources.storage import write_once


def json_documents(details: DataFrame, key: str, order_by: list[str], totals: list[str], path: str) -> bool:
    """One JSON document per ``key``: its ordered detail rows plus totals.

    Rows are nested with ``collect_list`` per key (the document *is* the group)
    and sorted inside the array; timestamps and dates are written in ISO form
    and NULL fields are kept.
    """
    detail_cols = [c for c in details.columns if c not in totals and c != key]
    docs = details.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order_by], F.struct(*detail_cols).alias("row")))).alias("rows"),
        *[F.first(c).alias(c) for c in totals],
    )
    docs = docs.select(key, F.transform(F.filter("rows", lambda r: r[order_by[0]].isNotNull()), lambda r: r["row"]).alias("rows"), *totals)
    return write_json(docs, path)


def write_json(df: DataFrame, path: str) -> bool:
    return write_once(
        df,
        path,
        fmt="json",
        options={
            "ignoreNullFields": "false",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            "dateFormat": "yyyy-MM-dd",
        },
    )


def clustered_write(df: DataFrame, path: str, cluster_by: list[str], sort_by: list[str]) -> bool:
    """Range-partition on ``cluster_by`` and sort each file by ``sort_by``.

    Each file then covers a narrow key range, so Parquet min/max statistics
    let a lookup for one farm or lot skip almost every file and row group.
    Adaptive execution sizes the files from the real data volume.
    """
    laid_out = df.repartitionByRange(*cluster_by)
    return write_once(laid_out, path, sort_within=sort_by)
