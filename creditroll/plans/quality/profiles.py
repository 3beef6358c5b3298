"""Approximate profiling with mergeable sketches, in a single scan and without shuffling keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll import feed
from creditroll.functions import cells
from creditroll.operators.keyed import create_keys_df, union_all
from creditroll.runtime.session import run_concurrently
from creditroll.schema import FEED_COLUMNS
from creditroll.sources.tables import read_catalog, read_feed, read_updates
from creditroll.sources.targets import open_parquet_target

# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PERCENTILES = (25, 50, 75, 90, 99)
# This many counters keep the frequent-items sketch error below 0.03% of the row count.
MAX_TRACKED_KEYS = 10_000
HEAVY_HITTER_FRACTION = 0.0015

_MERGE_GROUPS = 256


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed column: null and non-null counts, maximum length and distinct count.

    Uses a single scan to check a delivery before it is loaded. All metrics are exact except
    `approx_distinct`.
    """
    partial_aggs_df = (
        feed.normalize_nulls(read_feed(spark, data_dir))
        .groupBy(_merge_group_id())
        .agg(
            *(
                F.expr(
                    f"""struct(count(*) AS cells, count({column}) AS present,
                               max(length({column})) AS longest,
                               hll_sketch_agg({column}, {HLL_BITS}) AS sketch) AS {column}"""
                )
                for column in FEED_COLUMNS
            )
        )
        .unpivot([], list(FEED_COLUMNS), "column_name", "part")
    )
    column_names_df = create_keys_df(spark, "column_name", FEED_COLUMNS)
    return (
        partial_aggs_df.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.expr("coalesce(sum(part.cells - part.present), 0) AS missing_cells"),
            F.expr("coalesce(sum(part.present), 0) AS present_cells"),
            F.expr("max(part.longest) AS max_length"),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(part.sketch)) AS approx_distinct"
            ),
        )
    )


def build_genre_sketches(df: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the distinct `persons` and `titles` in each genre."""
    return (
        df.filter(cells.is_title_key() & cells.all_present("nconst"))
        .withColumn("genre", F.explode(cells.tokens("genres")))
        .groupBy("genre")
        .agg(
            F.hll_sketch_agg("nconst", HLL_BITS).alias("persons"),
            F.hll_sketch_agg("tconst", HLL_BITS).alias("titles"),
        )
    )


def estimate_from_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge `build_genre_sketches` outputs and estimate distinct counts across all inputs."""
    return sketches_df.groupBy("genre").agg(
        F.hll_sketch_estimate(F.hll_union_agg("persons")).alias("approx_persons"),
        F.hll_sketch_estimate(F.hll_union_agg("titles")).alias("approx_titles"),
    )


def approx_people_per_genre(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate people and titles per genre across the feed and updates, and save the sketches.

    Distinct counts are not additive, but sketches are mergeable, so a later delivery only needs
    its own sketch instead of a rescan of the feed.
    """
    output = open_parquet_target(spark, output_dir)
    feed_df = read_feed(spark, data_dir)
    updates_df = read_updates(spark, data_dir)
    sketch_dfs = run_concurrently(
        spark,
        lambda: output.overwrite("genre_sketches/feed", build_genre_sketches(feed_df)),
        lambda: output.overwrite(
            "genre_sketches/updates", build_genre_sketches(updates_df)
        ),
    )
    return estimate_from_sketches(union_all(sketch_dfs))


def approx_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vote, rating and runtime percentiles per title type to help choose thresholds.

    Each estimate is an observed value with a relative rank error of at most 0.05%. Nulls are
    excluded.
    """
    measures = ["num_votes", "average_rating", "runtime_minutes"]
    fractions = [percentile / 100 for percentile in PERCENTILES]
    percentile_pairs = F.arrays_zip("percentile", "approx_value")
    return (
        read_catalog(spark, data_dir)["contents"]
        .selectExpr(
            "type", *(f"double({measure}) AS {measure}" for measure in measures)
        )
        .unpivot("type", measures, "measure", "value")
        .filter("value IS NOT NULL")
        .groupBy("type", "measure")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("value", fractions, QUANTILE_ACCURACY).alias(
                "approx_value"
            ),
            F.lit(list(PERCENTILES)).alias("percentile"),
        )
        .select("type", "measure", "value_count", F.inline(percentile_pairs))
        .select("type", "measure", "percentile", "value_count", "approx_value")
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters among the feed's title and person keys.

    Keys in more than 0.2% of rows are always reported; keys in fewer than 0.1% never are.
    """
    key_cols = ["tconst", "nconst"]
    sketch_exprs = (
        F.expr(
            f"approx_top_k_accumulate({cells.text_sql(key)}, {MAX_TRACKED_KEYS})"
        ).alias(key)
        for key in key_cols
    )
    # Upper bound on the number of keys that can exceed the heavy-hitter threshold.
    max_heavy_hitters = int(2 / HEAVY_HITTER_FRACTION)
    frequent_items = F.expr(f"approx_top_k_estimate(sketch, {max_heavy_hitters})")
    return (
        read_feed(spark, data_dir)
        .groupBy(_merge_group_id())
        .agg(F.count("*").alias("feed_rows"), *sketch_exprs)
        .unpivot("feed_rows", key_cols, "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("feed_rows").alias("feed_rows"),
            F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_KEYS})").alias("sketch"),
        )
        .select(
            "column_name",
            F.inline(frequent_items).alias("key_value", "approx_rows"),
            "feed_rows",
        )
        .filter(
            F.isnotnull("key_value")
            & (F.col("approx_rows") > HEAVY_HITTER_FRACTION * F.col("feed_rows"))
        )
        .drop("feed_rows")
    )


def _merge_group_id() -> Column:
    """Assign each input partition to a group so sketches are merged by tree aggregation."""
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
