"""Recommend the performers a director is likely to work with next.

The model detects communities in the collaboration graph. A performer's score estimates the
probability that they appear in the director's next title:

    (past castings - CASTING_SMOOTHING + PRIOR_TITLES * community rate) / (titles + PRIOR_TITLES)

The community rate is the director's share of titles in the performer's community times the
performer's `presence`, the share of that community's titles that they appear in. All past castings
are counted. A director's exact top-k is contained in their repeat collaborators, the top few of each
title's cast and the top few of each community, so no cross join of directors and performers is
needed. Directors with no candidates fall back to the most credited performers.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.graph.communities import find_communities
from creditroll.learning.splits import is_held_out
from creditroll.operators.joins import lookup_join, grid_salted_join
from creditroll.operators.keyed import union_all
from creditroll.operators.ordering import top_per_group
from creditroll.operators.overlap import OverlapThreshold, overlapping_sets
from creditroll.plans.catalog import views
from creditroll.runtime.scratch import materialise, materialise_for_size_stats
from creditroll.schema import DIRECTOR, ACTING_ROLES
from creditroll.sources.tables import Catalog, read_catalog
from creditroll.sources.targets import open_parquet_target

PRIOR_TITLES = 10
# Discount applied to a pair's first casting, which may be due to chance.
CASTING_SMOOTHING = 0.5

_PAIR_KEY = ["director_id", "performer_id"]


def recommend_cast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, limit: int = 10
) -> DataFrame:
    """Write, for each director, the performers most likely to be in their next title.

    Past collaborators and new candidates from the director's communities are ranked by the same
    `score`. `evaluate_cast_recommendations` measures its predictive accuracy.
    """
    catalog = read_catalog(spark, data_dir)
    ranked = with_names = materialise(likely_cast(_load_credits(catalog), limit))
    for role in ("director", "performer"):
        persons = catalog["persons"].selectExpr(
            f"person_id AS {role}_id",
            f"nconst AS {role}_nconst",
            f"name AS {role}_name",
        )
        with_names = lookup_join(with_names, persons, f"{role}_id", skew_of=ranked)
    recommendations = with_names.selectExpr(
        "director_nconst",
        "director_name",
        "rank",
        "performer_nconst",
        "performer_name",
        "castings AS past_castings",
        "score",
    )
    return open_parquet_target(spark, output_dir).overwrite(
        "cast_recommendations", recommendations
    )


def evaluate_cast_recommendations(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Compare the hit rate of cast recommendations on held-out titles against two baselines.

    A fifth of the titles is held out from training, and all of their directors are evaluated. A
    recommendation is a hit if the director and performer share a held-out title. The baselines are
    the director's most frequent past collaborators and the most credited performers. Short lists
    are padded with the most credited performers so that lengths are comparable; `coverage` is the
    share of directors for whom a method has at least one recommendation before padding.
    """
    credits = _load_credits(read_catalog(spark, data_dir))
    train = credits.filter("NOT held_out")
    test = credits.filter("held_out")
    test_titles = test.filter("directs").selectExpr(
        "person_id AS director_id", "content_id"
    )
    test_cast = test.filter("performs").selectExpr(
        "person_id AS performer_id", "content_id"
    )

    test_directors = materialise(_get_directors(test))
    directed, regulars = _compute_community_activity(train)
    # Only community detection needs all directors, so filter to the test directors after it.
    directed = materialise(
        lookup_join(directed, test_directors, "director_id", "left_semi")
    )
    director_credits = lookup_join(
        train.filter("directs"),
        test_directors.toDF("person_id"),
        "person_id",
        "left_semi",
    )
    relevant_credits = materialise(director_credits).unionByName(
        train.filter("performs")
    )
    partners = materialise(
        _find_past_collaborators(relevant_credits, directed, regulars, limit)
    )
    with_credit_counts = lookup_join(
        partners, _count_performer_credits(train), "performer_id"
    )
    castings_order = [F.desc("castings"), F.desc("career"), "performer_id"]
    most_credited = materialise(_recommend_most_credited(test_directors, train, limit))
    methods = {
        "circles": _scored_cast(directed, regulars, partners, limit),
        "past_partners": top_per_group(
            with_credit_counts, ["director_id"], castings_order, limit
        ),
        "busiest_performers": most_credited,
    }
    candidates = union_all(
        df.select(
            F.lit(method).alias("method"),
            *_PAIR_KEY,
            (F.col("rank") + rank_offset).alias("place"),
        )
        for method, ranked in methods.items()
        for df, rank_offset in ((ranked, 0), (most_credited, limit))
    )
    # A director has at most six lists, so one shuffle can cover both deduplication and ranking.
    candidates = candidates.repartition("director_id")
    deduplicated = candidates.groupBy("method", *_PAIR_KEY).agg(
        F.min("place").alias("place")
    )
    recommendations = materialise(
        top_per_group(deduplicated, ["method", "director_id"], ["place"], limit)
    )

    predicted_credits = grid_salted_join(
        test_titles,
        materialise(recommendations.select(_PAIR_KEY).distinct()),
        "director_id",
    )
    matched_credits = lookup_join(
        predicted_credits, test_cast, ["performer_id", "content_id"]
    )
    hits = matched_credits.select(*_PAIR_KEY, F.lit(True).alias("hit")).distinct()
    return (
        recommendations.join(hits, _PAIR_KEY, "left")
        .groupBy("method")
        .agg(
            F.expr("count_if(rank = 1) AS directors"),
            F.expr("count_if(place = 1) / count_if(rank = 1) AS coverage"),
            F.count("*").alias("recommendations"),
            F.count("hit").alias("hits"),
            (F.count("hit") / F.count("*")).alias("hit_rate"),
        )
    )


def likely_cast(credits: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` rows of `performer_id`, `castings`, `score` and `rank` per `director_id`."""
    directed, regulars = _compute_community_activity(credits)
    partners = materialise(_find_past_collaborators(credits, directed, regulars, limit))
    scored = materialise(_scored_cast(directed, regulars, partners, limit))
    unmatched_directors = _get_directors(credits).join(
        scored, "director_id", "left_anti"
    )
    fallback = _recommend_most_credited(unmatched_directors, credits, limit)
    return scored.unionByName(fallback, allowMissingColumns=True).fillna(
        0, ["castings", "score"]
    )


def _scored_cast(
    directed: DataFrame, regulars: DataFrame, partners: DataFrame, limit: int
) -> DataFrame:
    # Keep one extra candidate, since the director may be among the performers.
    top_performers = top_per_group(
        regulars, ["community_id"], _order_by_presence(), limit + 1
    )
    community_pairs = lookup_join(
        directed, top_performers.drop("rank"), "community_id"
    ).withColumn("castings", F.lit(0))
    past_pairs = lookup_join(partners, regulars, "performer_id", "left")
    past_pairs = lookup_join(
        past_pairs, directed, ["director_id", "community_id"], "left"
    )
    candidates = (
        community_pairs.unionByName(past_pairs)
        .filter("director_id <> performer_id")
        .groupBy(*_PAIR_KEY)
        .agg(
            F.expr("max(castings) AS castings"),
            F.expr("coalesce(max(titles_there * presence), 0) AS expected"),
        )
    )
    title_counts = directed.groupBy("director_id").agg(
        F.sum("titles_there").alias("titles")
    )
    smoothed_castings = f"greatest(castings - {CASTING_SMOOTHING}D, 0)"
    score = F.expr(
        f"({smoothed_castings} + {PRIOR_TITLES} * expected / titles) / (titles + {PRIOR_TITLES})"
    )
    scored = lookup_join(
        materialise_for_size_stats(candidates), title_counts, "director_id"
    )
    scored = scored.select(*_PAIR_KEY, "castings", score.alias("score"))
    return top_per_group(
        scored, ["director_id"], [F.desc("score"), "performer_id"], limit
    )


def _load_credits(catalog: Catalog) -> DataFrame:
    """Load credits for all roles, because writers and crew also contribute to community detection."""
    contents = catalog["contents"].select("content_id", is_held_out().alias("held_out"))
    credits = views.join_contents(catalog, views.get_credits_by_role(catalog), contents)
    role_flags = {
        "directs": F.col("role") == DIRECTOR,
        "performs": F.col("role").isin(*ACTING_ROLES),
    }
    return materialise(
        views.join_persons(catalog, credits).withColumns(role_flags).drop("role")
    )


def _compute_community_activity(credits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return directors' `titles_there` per community and performers' `presence` in their own."""
    person_communities, title_communities = find_communities(
        credits.select("person_id", "content_id")
    )
    activity = materialise(
        lookup_join(
            credits.filter("directs OR performs"), title_communities, "content_id"
        )
        .groupBy("person_id", "directs", "community_id")
        .agg(F.count("*").alias("titles_there"))
    )
    directed = (
        activity.filter("directs")
        .drop("directs")
        .withColumnRenamed("person_id", "director_id")
    )
    community_sizes = title_communities.groupBy("community_id").agg(
        F.count("*").alias("circle_titles")
    )
    member_activity = activity.filter("NOT directs").join(
        person_communities, ["person_id", "community_id"]
    )
    regulars = lookup_join(
        member_activity, community_sizes, "community_id", skew_of=person_communities
    ).selectExpr(
        "person_id AS performer_id",
        "community_id",
        "titles_there / circle_titles AS presence",
    )
    return directed, materialise(regulars)


def _find_past_collaborators(
    credits: DataFrame, directed: DataFrame, regulars: DataFrame, limit: int
) -> DataFrame:
    """Return `castings` for repeat pairs, and for one-time pairs that could rank in the top `limit`.

    This avoids generating every director-performer pair of a very large series.
    """
    title_sets = credits.filter("directs OR performs").selectExpr(
        "struct(performs, person_id) AS set_id", "content_id AS item"
    )
    repeat_pairs = overlapping_sets(
        title_sets, OverlapThreshold(min_shared=2), side="set_id.performs"
    ).selectExpr(
        "set_a.person_id AS director_id",
        "set_b.person_id AS performer_id",
        "shared AS castings",
    )
    shortlisted_pairs = _shortlist_candidates(
        credits, directed, regulars, limit
    ).withColumn("castings", F.lit(1))
    pairs = repeat_pairs.union(shortlisted_pairs).filter("director_id <> performer_id")
    return pairs.groupBy(*_PAIR_KEY).agg(F.max("castings").alias("castings"))


def _shortlist_candidates(
    credits: DataFrame, directed: DataFrame, regulars: DataFrame, limit: int
) -> DataFrame:
    """Pair each title's directors with the cast members who could rank in the top `limit`.

    In a community where the director works, the score increases with `presence`. Elsewhere the rate
    is 0 and ties are broken by lowest id. The past-collaborator baseline orders by `career`. A
    community's top performers are also its top performers in each of their titles, so none of their
    castings is missed. Casts of at most `limit + 1` are kept in full, without ranking.
    """
    titles = credits.filter("directs").selectExpr(
        "person_id AS director_id", "content_id"
    )
    cast = credits.filter("performs").selectExpr(
        "person_id AS performer_id", "content_id"
    )
    large_cast_sizes = materialise(
        cast.groupBy("content_id").count().filter(F.col("count") > limit + 1)
    )
    large_casts = materialise(
        lookup_join(cast, large_cast_sizes, "content_id", "left_semi")
    )
    with_credit_counts = materialise(
        lookup_join(large_casts, _count_performer_credits(credits), "performer_id")
    )
    top_cast = union_all(
        top_per_group(with_credit_counts, ["content_id"], order, limit + 1).select(
            cast.columns
        )
        for order in (["performer_id"], _order_by_credit_count())
    )
    small_casts = lookup_join(cast, large_cast_sizes, "content_id", "left_anti")
    title_pairs = lookup_join(titles, small_casts.unionByName(top_cast), "content_id")

    with_presence = lookup_join(large_casts, regulars, "performer_id")
    community_keys = ["content_id", "community_id"]
    top_by_presence = materialise(
        top_per_group(with_presence, community_keys, _order_by_presence(), limit + 1)
    )
    large_cast_titles = materialise(
        lookup_join(titles, large_cast_sizes, "content_id", "left_semi")
    )
    community_pairs = lookup_join(
        grid_salted_join(large_cast_titles, directed, "director_id"),
        top_by_presence,
        community_keys,
    )
    return title_pairs.select(_PAIR_KEY).union(community_pairs.select(_PAIR_KEY))


def _get_directors(credits: DataFrame) -> DataFrame:
    return credits.filter("directs").selectExpr("person_id AS director_id").distinct()


def _count_performer_credits(credits: DataFrame) -> DataFrame:
    by_performer = credits.filter("performs").groupBy(
        F.col("person_id").alias("performer_id")
    )
    return by_performer.agg(F.count("*").alias("career"))


def _order_by_presence() -> list[Column]:
    return [F.desc("presence"), F.asc("performer_id")]


def _order_by_credit_count() -> list[Column]:
    return [F.desc("career"), F.asc("performer_id")]


def _recommend_most_credited(
    directors: DataFrame, credits: DataFrame, limit: int
) -> DataFrame:
    """Rank the most credited performers for each `director_id`, excluding the director."""
    top_ids = [
        row.performer_id
        for row in _count_performer_credits(credits)
        .orderBy(_order_by_credit_count())
        .take(limit + 1)
    ]
    candidate_ids = F.array_remove(
        F.lit(top_ids).cast("array<bigint>"), F.col("director_id")
    )
    ranked = F.posexplode(F.slice(candidate_ids, 1, limit)).alias(
        "rank", "performer_id"
    )
    return directors.select("director_id", ranked).withColumn("rank", F.col("rank") + 1)
