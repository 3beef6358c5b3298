"""Catalogue maintenance: database import, orphan cleanup and compaction."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creditroll.operators.joins import lookup_join
from creditroll.operators.keyed import count_rows_by_table
from creditroll.plans.catalog.merge import working_copy
from creditroll.runtime.scratch import resolve_output_dir
from creditroll.runtime.session import run_concurrently
from creditroll.schema import TABLES
from creditroll.sources.store import TableStore
from creditroll.sources.tables import Catalog, read_catalog


def import_catalog(spark: SparkSession, source: str, output_dir: str) -> DataFrame:
    """Copy a catalogue to `output_dir` for incremental loads, if absent, and return row counts.

    `source` is a data directory, `table:DATABASE` or `jdbc`.
    """
    store = working_copy(spark, source, output_dir)
    return count_rows_by_table(
        spark, row_count={name: store.read(name) for name in TABLES}
    )


def drop_orphan_rows(catalog: Catalog, table_name: str) -> DataFrame:
    """Return the rows of a table whose foreign keys all reference an existing row."""
    df = catalog[table_name]
    for column, parent in TABLES[table_name].links.items():
        parent_ids = catalog[parent].select(TABLES[parent].id_column).toDF(column)
        df = lookup_join(
            df, parent_ids, column, "left_semi", skew_of=catalog[table_name]
        )
    return df.select(*TABLES[table_name].columns)


def prune_orphaned_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the catalogue without orphaned rows, and count rows before and after.

    Reports already ignore orphaned rows, but the network jobs include them and a database with
    foreign key constraints rejects them.
    """
    catalog = read_catalog(spark, data_dir)
    store = TableStore(spark, resolve_output_dir(spark, output_dir))
    with store.publish() as draft:

        def prune_table(name: str) -> None:
            draft.replace(name, drop_orphan_rows(catalog, name))

        run_concurrently(spark, *(partial(prune_table, name) for name in TABLES))
    return count_rows_by_table(
        spark,
        rows_before={name: catalog[name] for name in TABLES},
        rows_after={name: store.read(name) for name in TABLES},
    )


def compact_tables(
    spark: SparkSession, store_dir: str, max_parts: int = 1
) -> DataFrame:
    """Compact tables fragmented by many small loads and return the superseded directories.

    Those directories are not deleted, because a reader may still be scanning them.
    """
    store = TableStore(spark, store_dir)
    store.compact(max_parts)
    superseded = [(folder,) for folder in store.superseded_folders()]
    return spark.createDataFrame(superseded, "superseded_folder string")
