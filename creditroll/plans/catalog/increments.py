"""Standalone incremental load steps for loading individual tables or resolving ids.

New ids avoid collisions only with ids used by the tables in the output directory. Run the inserts
against a complete published catalogue if its foreign keys may reference deleted rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll import feed
from creditroll.functions import cells
from creditroll.operators.joins import filter_new_rows
from creditroll.operators.keyed import union_all
from creditroll.operators.surrogate import with_new_ids
from creditroll.plans.catalog import normalise
from creditroll.plans.catalog.merge import Merge, highest_ids, resolve_ids, working_copy
from creditroll.runtime.scratch import (
    materialise,
    resolve_output_dir,
    scratch_scope,
    materialise_for_size_stats,
)
from creditroll.runtime.session import run_concurrently
from creditroll.schema import TABLES
from creditroll.sources.store import TableStore
from creditroll.sources.tables import Catalog, read_catalog, read_updates
from creditroll.sources.targets import open_parquet_target


def insert_absent_contents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the feed's new titles into `contents` and flag them in the merged result.

    Existing titles are not updated, even if the feed has newer values. Use `feed_catalog_diff` to
    see those differences.
    """
    store = working_copy(spark, data_dir, output_dir, ["contents"])
    existing = Catalog.of(store)["contents"]
    with store.publish() as draft:
        incoming = normalise.normalise_contents(spark, data_dir)
        inserted = Merge(draft).insert("contents", incoming)
    other_columns = [column for column in existing.columns if column != "tconst"]
    return _union_with_insert_flag(existing, inserted, "inserted").select(
        "tconst", *other_columns, "inserted"
    )


def insert_absent_titles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the feed's new alternative titles and return them.

    Missing parent contents are also inserted to preserve referential integrity.
    """
    store = working_copy(spark, data_dir, output_dir, ["contents", "titles"])
    with store.publish() as draft, scratch_scope():
        merge = Merge(draft)
        incoming, _ = run_concurrently(
            spark,
            lambda: materialise(normalise.normalise_titles(spark, data_dir)),
            lambda: merge.insert(
                "contents", normalise.normalise_contents(spark, data_dir)
            ),
        )
        inserted = merge.insert("titles", incoming, keep=["line_no", "tconst"])
    return inserted.select(*incoming.columns)


def extend_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the feed's new genres and professions, and return both dimensions with their ids.

    Existing names keep their ids, even if unreferenced. `is_new` flags names added by this run.
    """
    valid_df = normalise.read_valid_feed(spark, data_dir)
    store = working_copy(spark, data_dir, output_dir, ["genres", "professions"])

    def extend_dimension(
        dimension: str, table_name: str, incoming: DataFrame
    ) -> DataFrame:
        merged = _union_with_insert_flag(
            Catalog.of(store)[table_name], merge.insert(table_name, incoming), "is_new"
        )
        return merged.selectExpr(
            f"'{dimension}' AS dimension",
            "name",
            f"{TABLES[table_name].id_column} AS id",
            "is_new",
        )

    with store.publish() as draft:
        merge = Merge(draft)
        dimensions = run_concurrently(
            spark,
            lambda: extend_dimension(
                "genre", "genres", normalise.extract_genres(valid_df)
            ),
            lambda: extend_dimension(
                "profession", "professions", normalise.extract_professions(valid_df)
            ),
        )
    return union_all(dimensions)


def assign_person_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the feed's new people to the mapping from `nconst` to `person_id`.

    New ids are greater than every id in use, including orphaned foreign keys, so a new person
    cannot inherit a deleted person's credits. Once assigned, an id never changes.
    """
    catalog = read_catalog(spark, data_dir)
    existing = catalog["persons"].select("nconst", "person_id")
    store = TableStore(spark, resolve_output_dir(spark, output_dir))
    with store.publish() as draft:
        unmapped = existing
        if "person_ids" in draft:
            unmapped = filter_new_rows(existing, draft.read("person_ids"), ["nconst"])
        draft.append("person_ids", unmapped)

        id_mapping = draft.read("person_ids")
        child_tables = {
            name: catalog[name] for name in ("person_profession", "person_content")
        }
        max_id = highest_ids({"persons": id_mapping, **child_tables}).get("persons", 0)
        feed_keys = (
            normalise.read_valid_feed(spark, data_dir).select("nconst").distinct()
        )
        new_keys = filter_new_rows(feed_keys, id_mapping, ["nconst"])
        draft.append(
            "person_ids", with_new_ids(new_keys, "person_id", ["nconst"], max_id)
        )

        id_counts = draft.read("person_ids").groupBy("person_id").count()
        if duplicate := id_counts.filter("count > 1").first():
            raise ValueError(
                f"person_id {duplicate.person_id} is given to more than one person"
            )
    return (
        store.read("person_ids")
        .join(existing.withColumnRenamed("person_id", "stored_id"), "nconst", "left")
        .select("nconst", "stored_id", "person_id")
    )


def lookup_stored_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored ids of the titles and people referenced by the updates.

    `kind` is `content` or `person`. Unmatched keys are omitted. Keys are deduplicated and joined
    rather than collected into a list.
    """
    catalog = read_catalog(spark, data_dir)
    updates = read_updates(spark, data_dir)

    def lookup_ids(kind: str, table_name: str) -> DataFrame:
        (key,) = TABLES[table_name].key
        update_keys = updates.filter(cells.all_present(key)).select(key).distinct()
        matched = catalog[table_name].join(update_keys, key, "left_semi")
        return matched.selectExpr(
            f"'{kind}' AS kind",
            f"{key} AS natural_key",
            f"{TABLES[table_name].id_column} AS stored_id",
        )

    return union_all(
        [lookup_ids("content", "contents"), lookup_ids("person", "persons")]
    )


def resolve_credit_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each update's title, person and role to stored ids, quarantining unmatched rows.

    The three lookups are independent, and `status` reports the first failure: person, content,
    then profession. Quarantined rows keep their natural keys so they can be retried.
    """
    catalog = read_catalog(spark, data_dir)
    updates = read_updates(spark, data_dir).select(
        "update_id", "tconst", "nconst", "category"
    )
    incoming = (
        feed.normalize_nulls(updates)
        .withColumnRenamed("category", "profession")
        .distinct()
    )
    foreign_keys = {
        "profession_id": "professions",
        "content_id": "contents",
        "person_id": "persons",
    }
    credits = resolve_ids(
        materialise_for_size_stats(incoming), catalog, foreign_keys, "left"
    )
    status = (
        F.when(F.isnull("person_id"), "unknown_person")
        .when(F.isnull("content_id"), "unknown_content")
        .when(F.isnull("profession_id"), "unknown_profession")
        .otherwise("resolved")
    )
    credits = materialise(credits.withColumn("status", status))

    output = open_parquet_target(spark, output_dir)
    written = run_concurrently(
        spark,
        lambda: output.overwrite(
            "resolved_credits", credits.filter("status = 'resolved'")
        ),
        lambda: output.overwrite(
            "unresolved_credits", credits.filter("status <> 'resolved'")
        ),
    )
    return union_all(written).select(
        "update_id", "content_id", "person_id", "profession_id", "status"
    )


def _union_with_insert_flag(
    existing: DataFrame, inserted: DataFrame, flag_column: str
) -> DataFrame:
    return existing.withColumn(flag_column, F.lit(False)).unionByName(
        inserted.withColumn(flag_column, F.lit(True))
    )
