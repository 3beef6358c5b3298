"""Referential integrity audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.functions import cells
from creditroll.operators.keyed import union_all
from creditroll.plans.catalog import constraints
from creditroll.schema import TABLES
from creditroll.sources.tables import read_catalog, read_feed


def audit_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the catalogue with no matching content, person, genre or profession.

    Rows are aggregated by id before the join, and each parent table is read once.
    """
    catalog = read_catalog(spark, data_dir)
    references_by_parent: dict[str, list[DataFrame]] = {}
    for table_name, table in TABLES.items():
        for column, parent_table in table.links.items():
            references_by_parent.setdefault(parent_table, []).append(
                catalog[table_name].selectExpr(
                    f"'{table_name}' AS table_name",
                    f"'{column}' AS column_name",
                    f"{column} AS missing_id",
                )
            )
    return union_all(
        union_all(reference_dfs)
        .groupBy("table_name", "column_name", "missing_id")
        .agg(F.count("*").alias("orphan_rows"))
        .join(
            catalog[parent_table],
            F.expr(f"missing_id = {TABLES[parent_table].id_column}"),
            "left_anti",
        )
        for parent_table, reference_dfs in references_by_parent.items()
    )


def audit_catalog_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a stored catalogue against the constraints enforced on rebuild and summarise violations.

    Returns one row per table and violated constraint, and no rows for a valid catalogue. Use
    `audit_orphans` to list the ids behind a foreign key violation.
    """
    return constraints.find_violations(read_catalog(spark, data_dir))


def audit_list_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dangling references in the director, writer and known-for title lists.

    A reference is valid if a feed row or catalogue row has that key. `referrers` counts the titles
    or people that reference each missing key, which helps prioritise fixes.
    """
    feed_df = read_feed(spark, data_dir)
    catalog = read_catalog(spark, data_dir)

    def find_missing_keys(
        list_cols: list[str], referrer_col: str, key_col: str, stored_df: DataFrame
    ) -> DataFrame:
        known_keys_df = (
            feed_df.select(key_col).union(stored_df.select(key_col)).distinct()
        )
        return (
            feed_df.groupBy(cells.text(referrer_col).alias("owner"), *list_cols)
            .agg(F.min("line_no").alias("line_no"))
            .unpivot(["owner", "line_no"], list_cols, "column_name", "listed")
            .withColumn("missing_key", F.explode(cells.tokens("listed")))
            .filter("missing_key <> ''")
            .groupBy("column_name", "missing_key")
            .agg(
                F.count_distinct("owner").alias("referrers"),
                F.min("line_no").alias("first_line_no"),
            )
            .join(
                known_keys_df.filter(cells.all_present(key_col)),
                F.expr(f"missing_key = {key_col}"),
                "left_anti",
            )
        )

    return union_all(
        [
            find_missing_keys(
                ["directors", "writers"], "tconst", "nconst", catalog["persons"]
            ),
            find_missing_keys(
                ["known_for_titles"], "nconst", "tconst", catalog["contents"]
            ),
        ]
    )
