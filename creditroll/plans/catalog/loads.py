"""Full and incremental loads of all eight tables, from the feed or from CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.operators.joins import filter_new_rows, lookup_join
from creditroll.operators.keyed import count_rows_by_table, union_all
from creditroll.plans.catalog import constraints
from creditroll.plans.catalog.merge import REJECTS_TABLE, merge_feed, working_copy
from creditroll.runtime.scratch import materialise, resolve_output_dir, scratch_scope
from creditroll.runtime.session import run_concurrently
from creditroll.schema import DIRECTOR, TABLES
from creditroll.sources import csv_feed
from creditroll.sources.archive import restore_csv_files
from creditroll.sources.store import TableStore
from creditroll.sources.tables import Catalog, read_catalog, read_feed

# The key columns (reported as strings) and optional descriptive column for each table. Foreign
# keys are reported as the natural key of the referenced row.
_REPORT_COLUMNS_BY_TABLE = {
    "contents": (["tconst"], "primary_title"),
    "persons": (["nconst"], "name"),
    "genres": (["name"], None),
    "professions": (["name"], None),
    "content_genre": (["content_id", "genre_id"], None),
    "person_profession": (["person_id", "profession_id"], None),
    "person_content": (["content_id", "person_id"], "person_profession_id"),
    "titles": (TABLES["titles"].key, None),
}


def rebuild_from_feed(
    feed_df: DataFrame, output_dir: str | None, malformed: DataFrame | None = None
) -> TableStore:
    """Replace the catalogue in `output_dir` with one built only from raw feed rows.

    The new tables are validated against their constraints and published atomically.
    """
    spark = feed_df.sparkSession
    store = TableStore(spark, resolve_output_dir(spark, output_dir))
    with store.publish(from_empty=True) as draft:
        merge_feed(draft, feed_df, malformed=malformed)
        constraints.enforce_constraints(Catalog.of(draft))
    return store


def rebuild_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the eight tables from the full feed and count the rows linked to each title.

    Any existing catalogue in the directory is replaced, including its ids. Counts are computed
    from the published tables, which confirms that their foreign keys resolve.
    """
    return count_links_per_title(
        Catalog.of(rebuild_from_feed(read_feed(spark, data_dir), output_dir))
    )


def count_links_per_title(catalog: Catalog) -> DataFrame:
    """Count the genres, alternative titles, people and directors of each content."""
    roles = catalog["professions"].selectExpr(
        "profession_id AS person_profession_id", "name"
    )
    credits = lookup_join(catalog["person_content"], roles, "person_profession_id")
    links = union_all(
        [
            catalog["content_genre"].selectExpr("content_id", "'genre' AS link"),
            catalog["titles"].selectExpr("content_id", "'title' AS link"),
            credits.selectExpr(
                "content_id", f"if(name = '{DIRECTOR}', name, 'crew') AS link"
            ),
        ]
    )
    count_conditions = {
        "genre_count": "link = 'genre'",
        "title_count": "link = 'title'",
        "person_count": f"link IN ('{DIRECTOR}', 'crew')",
        "director_count": f"link = '{DIRECTOR}'",
    }
    counts = links.groupBy("content_id").agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in count_conditions.items()
        )
    )
    return (
        catalog["contents"]
        .join(counts, "content_id", "left")
        .select("tconst", "content_id", "primary_title", *count_conditions)
        .fillna(0, list(count_conditions))
    )


def load_csv_folder(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the eight tables from a CSV directory and return row and reject counts."""
    with scratch_scope():
        parsed = csv_feed.parse_by_header(csv_feed.read_text(spark.read, csv_dir))
        store = rebuild_from_feed(parsed.records, output_dir, parsed.malformed)
    written = {name: store.read(name) for name in (*TABLES, REJECTS_TABLE)}
    return count_rows_by_table(spark, row_count=written)


def csv_to_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the eight tables from the archived CSV files.

    Columns are mapped by header, and rows are ordered by file name and line number. Malformed
    lines and invalid records are both written to `rejects`.
    """
    return load_csv_folder(spark, restore_csv_files(spark, data_dir), output_dir)


def load_feed_into_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the feed's new keys into all eight tables, and count rows before and after.

    The load is idempotent: existing rows and their ids never change, and reloading the same feed
    inserts nothing. All eight tables are published atomically.
    """
    store = working_copy(spark, data_dir, output_dir)
    before = {name: store.read(name) for name in TABLES}
    with store.publish() as draft:
        inserted = merge_feed(draft, read_feed(spark, data_dir))
    counts = count_rows_by_table(spark, rows_before=before, rows_inserted=inserted)
    return counts.withColumn("rows_after", F.expr("rows_before + rows_inserted"))


def add_csv_folder(
    spark: SparkSession, csv_dir: str, catalog_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new keys from a CSV directory into a catalogue and return the added rows.

    The merged tables are published atomically to `output_dir`, which may equal `catalog_dir` and
    accepts further batches. Existing rows and their ids never change. Malformed lines and invalid
    records are written to `rejects`. The result lists published rows that `catalog_dir` lacked.
    """
    existing = read_catalog(spark, catalog_dir)
    before = {name: existing[name] for name in TABLES}
    store = working_copy(spark, catalog_dir, output_dir)
    with scratch_scope(), store.publish() as draft:
        parsed = csv_feed.parse_by_header(csv_feed.read_text(spark.read, csv_dir))
        merge_feed(draft, parsed.records, malformed=parsed.malformed)
    report_tasks = (
        partial(_get_added_rows, Catalog.of(store), name, before[name])
        for name in TABLES
    )
    return union_all(run_concurrently(spark, *report_tasks))


def load_csv_into_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new keys from the archived CSV files into the catalogue and return the added rows.

    Each added row has its `table_name`, its natural `row_key` and, for a content, person or
    credit, its title, name or role as `value`. A rerun inserts nothing and returns the same rows.
    """
    return add_csv_folder(
        spark, restore_csv_files(spark, data_dir), data_dir, output_dir
    )


def _get_added_rows(catalog: Catalog, name: str, before: DataFrame) -> DataFrame:
    df = added = materialise(filter_new_rows(catalog[name], before, TABLES[name].key))
    for column, parent in TABLES[name].links.items():
        parent_keys = catalog[parent].select(
            TABLES[parent].id_column, *TABLES[parent].key
        )
        df = lookup_join(
            df, parent_keys.toDF(column, "linked_key"), column, skew_of=added
        )
        df = df.drop(column).withColumnRenamed("linked_key", column)
    key_columns, value_column = _REPORT_COLUMNS_BY_TABLE[name]
    return df.selectExpr(
        f"'{name}' AS table_name",
        f"array({', '.join(key_columns)}) AS row_key",
        f"string({value_column or 'NULL'}) AS value",
    )
