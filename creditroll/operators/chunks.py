"""Split rows into equal-sized chunks by a unique numeric ID, without a global sort.

IDs may have gaps, so chunk boundaries cannot be derived from their values alone. Instead, rows are
counted per bucket (the `span` column), an ID range as wide as the chunk size. Since IDs are unique,
a bucket never holds more rows than a chunk, and at most one chunk starts inside it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditroll.operators.joins import lookup_join
from creditroll.operators.ordering import with_running_total
from creditroll.runtime.scratch import (
    materialise_with_metrics,
    materialise_for_size_stats,
)


def take_first_rows(df: DataFrame, id_col: str, limit: int) -> DataFrame:
    """Return the `limit` rows with the lowest `id_col`, using a range filter that allows pushdown.

    A plain sort with a large limit would send `limit` rows from every task to a single one.
    """
    last_bucket = (
        _compute_bucket_offsets(df, id_col, limit)
        .filter(f"before < {limit} AND upto >= {limit}")
        .first()
    )
    if last_bucket is None:
        return df
    candidate_ids = df.select(id_col).filter(F.col(id_col) >= last_bucket.span)
    ids_in_bucket = candidate_ids.filter(F.col(id_col) <= last_bucket.highest).orderBy(
        id_col
    )
    max_id = (
        ids_in_bucket.limit(limit - last_bucket.before).agg(F.max(id_col)).first()[0]
    )
    return df.filter(F.col(id_col) <= max_id)


class Chunks:
    """A DataFrame split by `id_col` into chunks of `size` rows, numbered from 1 to `count`."""

    def __init__(self, df: DataFrame, id_col: str, size: int):
        self._rows = df
        self._number = id_col
        self._size = size
        self._borders, metrics = materialise_with_metrics(
            self._find_borders(), chunks="max(last_chunk)", total_rows="sum(size)"
        )
        self.count: int = metrics["chunks"] or 1
        self.total_rows: int = metrics["total_rows"] or 0

    def select(self, first_chunk: int, last_chunk: int) -> DataFrame:
        """Return the rows of `first_chunk` to `last_chunk` inclusive, with their `chunk_no`."""
        start, end = self._borders.agg(
            F.min(F.when(F.col("last_chunk") == first_chunk, F.col("border"))),
            F.min(F.when(F.col("last_chunk") == last_chunk + 1, F.col("border"))),
        ).first()
        row_id = F.col(self._number)
        df = self._rows.filter(row_id >= F.lit(start))
        if end is not None:
            df = df.filter(row_id < end)
        joined = lookup_join(
            df.select("*", _bucket_start(self._number, self._size)),
            self._borders,
            "span",
        )
        chunk_no = F.col("last_chunk") - F.when(row_id < F.col("border"), 1).otherwise(
            0
        )
        return joined.select(chunk_no.alias("chunk_no"), *df.columns)

    def _find_borders(self) -> DataFrame:
        """Return each bucket's `last_chunk` and, if it starts there, its first ID as `border`."""
        ids = self._rows.select(self._number, _bucket_start(self._number, self._size))
        rank_in_bucket = F.row_number().over(
            Window.partitionBy("span").orderBy(self._number)
        )
        is_chunk_start = F.col("earlier_rows") % self._size == 0
        return (
            ids.join(
                _compute_bucket_offsets(self._rows, self._number, self._size), "span"
            )
            .withColumn("earlier_rows", F.col("before") + rank_in_bucket - 1)
            .groupBy("span")
            .agg(
                F.expr(f"int(max(earlier_rows) div {self._size} + 1)").alias(
                    "last_chunk"
                ),
                F.max(F.when(is_chunk_start, F.col(self._number))).alias("border"),
                F.count("*").alias("size"),
            )
        )


def _bucket_start(id_col: str, width: int) -> Column:
    """Return the lower bound of the bucket containing each ID, as `span`."""
    if width < 1:
        raise ValueError(f"Cannot cut rows into runs of {width}")
    return F.expr(f"{id_col} - pmod({id_col}, {width})").alias("span")


def _compute_bucket_offsets(df: DataFrame, id_col: str, width: int) -> DataFrame:
    """Return each bucket's `highest` ID and the row counts `before` it and `upto` its end."""
    bucket_stats = df.groupBy(_bucket_start(id_col, width)).agg(
        F.count("*").alias("size"), F.max(id_col).alias("highest")
    )
    totals = with_running_total(
        materialise_for_size_stats(bucket_stats), "upto", "size", ["span"]
    )
    return totals.withColumn("before", F.col("upto") - F.col("size"))
