"""Top-k title similarity based on crew overlap.

A title such as an episode may be similar to millions of others, but only its top matches are
needed. The result is exact, and two optimisations keep the cost close to the output size:

* Titles with the same crew size and shareable people form an equivalence class, matched only once.
* Small crews that share only high-frequency people are not compared pairwise. Instead, they look up
  the first few classes that contain each subset of those people.

Crews are the sets in the overlap join: a title is a `set_id` and a person is an `item`.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.functions.hashing import fingerprint_sql
from creditroll.operators.joins import lookup_join
from creditroll.operators.keyed import union_all
from creditroll.operators.ordering import top_per_group
from creditroll.operators.overlap import (
    OverlapThreshold,
    overlapping_sets,
    with_frequency,
)
from creditroll.runtime.scratch import materialise
from creditroll.runtime.session import run_concurrently
from creditroll.runtime.sizing import FREQUENT_PERSON_ROWS
from creditroll.sources.tables import read_catalog

SIMILARITY_THRESHOLD = OverlapThreshold(min_shared=2, min_jaccard=Fraction(1, 2))

# Only selects which exact algorithm finds a pair. A crew this size has up to 2,510 eligible subsets.
MAX_SMALL_CREW_SIZE = 12


def similar_titles_by_crew(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return each title's top matches among titles with a crew Jaccard similarity of at least 0.5.

    Two titles must also share at least two people. This finds sequels and episodes without
    comparing names. Ties are broken by the lower id.
    """
    return find_similar_crews(read_catalog(spark, data_dir)["person_content"], limit)


def find_similar_crews(credits_df: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` `similar_id` matches per `content_id`, ranked by similarity."""
    # Keep one extra candidate, because self-matches are filtered out at the end.
    candidate_limit = limit + 1
    edges_df = credits_df.selectExpr("content_id AS set_id", "person_id AS item")
    crews_df = with_frequency(edges_df)
    classes_df = _assign_equivalence_classes(crews_df)
    representatives_df = classes_df.filter("content_id = class_id").withColumnRenamed(
        "content_id", "set_id"
    )
    members_df = lookup_join(
        crews_df,
        representatives_df.select("set_id"),
        "set_id",
        "left_semi",
        skew_of=edges_df,
    )
    matches_df = _find_matching_classes(
        materialise(members_df), representatives_df, candidate_limit
    )

    order_by = [F.desc("jaccard"), "similar_id"]
    class_titles_df = classes_df.selectExpr(
        "class_id AS other_class", "content_id AS similar_id"
    )
    class_titles_df = top_per_group(
        class_titles_df, ["other_class"], ["similar_id"], candidate_limit
    )
    candidates_df = lookup_join(matches_df, class_titles_df, "other_class")
    top_candidates_df = top_per_group(
        candidates_df, ["class_id"], order_by, candidate_limit
    )
    title_pairs_df = lookup_join(
        classes_df.select("content_id", "class_id"), top_candidates_df, "class_id"
    )
    top_matches_df = top_per_group(
        title_pairs_df.filter("similar_id <> content_id"),
        ["content_id"],
        order_by,
        limit,
    )
    return top_matches_df.select(
        "content_id", "rank", "similar_id", "shared_persons", "jaccard"
    )


def _assign_equivalence_classes(crews: DataFrame) -> DataFrame:
    """Assign each title that could match a `class_id`, the lowest `content_id` in its class.

    A person with a single credit cannot be shared, so a class is defined by crew `size` and the set
    of `shareable` people. Sets are compared using an order-independent fingerprint.
    """
    hash_high, hash_low = fingerprint_sql(["item"])
    signature_exprs = {
        "shareable": "count(*)",
        "high": f"bit_xor({hash_high})",
        "low": f"bit_xor({hash_low})",
    }
    signature_aggs = (
        F.expr(f"{aggregate} FILTER (WHERE frequency > 1)").alias(name)
        for name, aggregate in signature_exprs.items()
    )
    titles_df = materialise(
        crews.groupBy(F.col("set_id").alias("content_id"))
        .agg(F.count("*").alias("size"), *signature_aggs)
        .filter(F.col("shareable") >= SIMILARITY_THRESHOLD.for_set())
    )
    key_cols = ["size", *signature_exprs]
    class_ids_df = titles_df.groupBy(*key_cols).agg(
        F.min("content_id").alias("class_id")
    )
    return materialise(
        lookup_join(titles_df, class_ids_df, key_cols).drop("high", "low")
    )


def _find_matching_classes(
    members_df: DataFrame, representatives_df: DataFrame, wanted: int
) -> DataFrame:
    """Return at least the top `wanted` `other_class` matches per `class_id`, including itself.

    Crews that share a low-frequency person are joined on that person. Other crews can match only if
    both consist largely of high-frequency people. Those pairs use the index of high-frequency
    people only if at least one crew exceeds `MAX_SMALL_CREW_SIZE`.
    """
    is_frequent = f"frequency > {FREQUENT_PERSON_ROWS.for_session_of(members_df)}"
    frequent_members_df = members_df.filter(is_frequent)
    frequent_crews_df = materialise(
        representatives_df.join(frequent_members_df.groupBy("set_id").count(), "set_id")
        .filter(F.col("count") >= SIMILARITY_THRESHOLD.for_set())
        .select("set_id", "size")
    )
    searches = [
        partial(
            overlapping_sets,
            members_df,
            SIMILARITY_THRESHOLD,
            index_if=f"NOT ({is_frequent})",
        )
    ]
    if not frequent_crews_df.filter(F.col("size") > MAX_SMALL_CREW_SIZE).isEmpty():
        frequent_crew_members_df = materialise(
            lookup_join(members_df, frequent_crews_df, "set_id", "left_semi")
        )
        is_small_crew = f"size <= {MAX_SMALL_CREW_SIZE}"
        searches.append(
            partial(
                overlapping_sets,
                frequent_crew_members_df,
                SIMILARITY_THRESHOLD,
                passive=is_small_crew,
            )
        )
    subset_matches_df, *overlap_dfs = run_concurrently(
        members_df.sparkSession,
        partial(
            _match_on_frequent_persons, frequent_members_df, frequent_crews_df, wanted
        ),
        *searches,
    )
    symmetric_pairs_df = union_all(overlap_dfs).selectExpr(
        "stack(2, set_a, set_b, set_b, set_a) AS (class_id, other_class)",
        "size_a + size_b AS joint_size",
        "shared",
    )
    self_matches_df = representatives_df.selectExpr(
        "class_id",
        "class_id AS other_class",
        "2 * size AS joint_size",
        "shareable AS shared",
    )
    return materialise(
        union_all([symmetric_pairs_df, self_matches_df, subset_matches_df])
        .filter(F.col("shared") >= SIMILARITY_THRESHOLD.for_pair("joint_size"))
        .groupBy("class_id", "other_class", "joint_size")
        .agg(F.max("shared").alias("shared_persons"))
        .withColumn("jaccard", F.expr("shared_persons / (joint_size - shared_persons)"))
    )


def _match_on_frequent_persons(
    busy: DataFrame, crews: DataFrame, wanted: int
) -> DataFrame:
    """Match small crews on subsets of their high-frequency people.

    Each subset is joined to the first `wanted` classes of each size that contain it. A subset may
    underestimate the overlap of two crews. However, an omitted class that shares exactly this
    subset ranks below all the retained ones, so the top matches still get their exact count.
    """
    small_crews_df = crews.filter(F.col("size") <= MAX_SMALL_CREW_SIZE)
    subsets_df = materialise(
        lookup_join(busy.select("set_id", "item"), small_crews_df, "set_id")
        .groupBy("set_id", "size")
        .agg(F.sort_array(F.collect_list("item")).alias("people"))
        .filter(F.size("people") >= SIMILARITY_THRESHOLD.for_set())
        .selectExpr(
            "*", "explode(sequence(1, shiftleft(1, size(people)) - 1)) AS choice"
        )
        .filter(F.bit_count("choice") >= SIMILARITY_THRESHOLD.for_set())
        .selectExpr(
            "set_id",
            "size",
            "filter(people, (p, i) -> getbit(choice, i) = 1) AS subset",
        )
    )
    subset_index_df = materialise(
        top_per_group(subsets_df, ["subset", "size"], ["set_id"], wanted)
    )
    subset_index_df = subset_index_df.selectExpr(
        "subset", "set_id AS other_class", "size AS other_size"
    )
    return lookup_join(subsets_df, subset_index_df, "subset").selectExpr(
        "set_id AS class_id",
        "other_class",
        "size + other_size AS joint_size",
        "size(subset) AS shared",
    )
