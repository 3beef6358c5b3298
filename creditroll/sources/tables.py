"""Read the input tables of a data directory with their declared schemas."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.runtime import files
from creditroll.schema import FEED_SCHEMA, LINES_SCHEMA, TABLES, UPDATES_SCHEMA
from creditroll.sources.store import Snapshot, TableStore
from creditroll.sources.targets import ParquetTarget, Target, open_target

FEED_TABLE = "catalog_feed.parquet"


class Catalog:
    """The eight relational tables by name, each opened lazily on first access."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    @classmethod
    def of(cls, snapshot: Snapshot) -> "Catalog":
        return cls(lambda name: snapshot.read(name, TABLES[name].schema))

    @classmethod
    def in_target(cls, target: Target) -> "Catalog":
        return cls(partial(_read_database_table, target))


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read the catalogue published in `data_dir`, falling back to its `stored_*.parquet` tables.

    `data_dir` may also be `table:DATABASE` or `jdbc` to read the eight tables from a database.
    """
    source = open_target(spark, data_dir)
    if not isinstance(source, ParquetTarget):
        return Catalog.in_target(source)
    store = TableStore(spark, data_dir)

    def open_table(name: str) -> DataFrame:
        schema = TABLES[name].schema
        if name in store:
            return store.read(name, schema)
        return spark.read.schema(schema).parquet(_get_parquet_path(data_dir, name))

    return Catalog(open_table)


def list_parquet_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """List the catalogue tables that exist as `stored_*.parquet` in `data_dir`."""
    return [
        name
        for name in TABLES
        if files.exists(spark, _get_parquet_path(data_dir, name))
    ]


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw denormalised feed, whose row order is defined by a unique `line_no`."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/{FEED_TABLE}")


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read incremental feed updates. Rows with the same `update_id` are duplicates."""
    return spark.read.schema(UPDATES_SCHEMA).parquet(f"{data_dir}/feed_updates.parquet")


def read_line_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV files, one row per line."""
    return spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/feed_lines.parquet")


def _get_parquet_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/stored_{name}.parquet"


def _read_database_table(database: Target, name: str) -> DataFrame:
    """Read a table and cast it to its declared schema.

    A database may store ids in narrower types and arrays as JSON strings.
    """
    df = database.read(name)
    source_dtypes = dict(df.dtypes)

    def cast_column(column: str, dtype: str) -> Column:
        is_json = dtype.startswith("array") and source_dtypes[column] == "string"
        return (
            F.from_json(column, dtype) if is_json else F.col(column).cast(dtype)
        ).alias(column)

    return df.select(
        *(cast_column(column, dtype) for column, dtype in TABLES[name].columns.items())
    )
