"""Segment people by the distribution of genres they work in, using k-means.

Profiles are stored as (`person_id`, `genre_id`, `share`) rows and as sparse vectors, so their size
does not depend on the number of genre ids.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.operators.joins import lookup_join
from creditroll.operators.ordering import rank_rows
from creditroll.plans.catalog import views
from creditroll.runtime.scratch import (
    materialise,
    materialise_with_metrics,
    scratch_folder,
)
from creditroll.sources.tables import Catalog, read_catalog
from creditroll.sources.targets import open_parquet_target


def cluster_persons_by_genre(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, clusters: int = 8
) -> DataFrame:
    """Assign each person to a cluster by their genre shares, and write the cluster centroids.

    `distance` is a person's Euclidean distance from their centroid, and `genre_links` is the number
    of credit-genre pairs behind their profile. `segment_profiles` has one row for each cluster and
    genre with a `mean_share` above 0.
    """
    profiles = _build_genre_profiles(read_catalog(spark, data_dir))
    if profiles.isEmpty():
        assignments = profiles.withColumn("cluster_id", F.lit(0))
    else:
        k_means = KMeans(
            k=clusters, seed=1, maxIter=50, tol=1e-3, predictionCol="cluster_id"
        )
        assignments = k_means.fit(profiles).transform(profiles)
    members, centroids = _fill_empty_clusters(
        materialise(assignments.drop("features")), clusters
    )
    open_parquet_target(spark, output_dir).overwrite("segment_profiles", centroids)
    return members


def _build_genre_profiles(catalog: Catalog) -> DataFrame:
    """Return each person's `genre_links` and genre shares, as a `profile` array and `features` vector."""
    genre_ids = catalog["content_genre"].select("genre_id").distinct()
    genre_index, metrics = materialise_with_metrics(
        rank_rows(genre_ids, ["genre_id"]), genres="count(*)"
    )
    credits = catalog["person_content"].select("person_id", "content_id")
    credit_genres = views.join_contents(catalog, credits, catalog["content_genre"])
    genre_counts = credit_genres.groupBy("person_id", "genre_id").count()
    profiles = (
        lookup_join(
            genre_counts, genre_index, "genre_id", skew_of=catalog["content_genre"]
        )
        .groupBy("person_id")
        .agg(
            F.sum("count").alias("genre_links"),
            F.sort_array(F.collect_list(F.struct("rank", "genre_id", "count"))).alias(
                "genres"
            ),
        )
        .selectExpr(
            "person_id",
            "genre_links",
            "transform(genres, g -> struct(g.genre_id, g.count / genre_links AS share)) AS profile",
            f"""struct(0Y AS type, {metrics["genres"]} AS size,
                transform(genres, g -> g.rank - 1) AS indices,
                transform(genres, g -> g.count / genre_links) AS values) AS features""",
        )
    )
    # Spark SQL cannot build a sparse vector, so write its underlying struct and read it as VectorUDT.
    schema = profiles.drop("features").schema.add("features", VectorUDT())
    with scratch_folder(profiles.sparkSession) as scratch_dir:
        profiles.write.parquet(scratch_dir.path)
    return profiles.sparkSession.read.schema(schema).parquet(scratch_dir.path)


def _fill_empty_clusters(
    assignments: DataFrame, clusters: int
) -> tuple[DataFrame, DataFrame]:
    """Fill empty clusters, then return the members with their `distance` and the centroids.

    K-means can leave a cluster empty. The profile farthest from its centroid is reassigned to it.
    """
    while True:
        centroids, metrics = materialise_with_metrics(
            _compute_centroids(assignments), used="collect_set(cluster_id)"
        )
        members = _with_centroid_distances(assignments, centroids)
        empty_clusters = set(range(clusters)) - set(metrics["used"])
        outlier = (
            empty_clusters
            and members.filter("distance > 1e-12").orderBy(F.desc("distance")).first()
        )
        if not outlier:
            return members, centroids
        profile_json = F.to_json("profile")
        (outlier_profile,) = (
            assignments.filter(F.col("person_id") == outlier.person_id)
            .select(profile_json)
            .first()
        )
        new_cluster_id = F.when(profile_json == outlier_profile, min(empty_clusters))
        assignments = assignments.withColumn(
            "cluster_id", new_cluster_id.otherwise(F.col("cluster_id"))
        )


def _explode_genre_shares(assignments: DataFrame) -> DataFrame:
    return assignments.select(
        "person_id", "genre_links", "cluster_id", F.inline("profile")
    )


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    cluster_sizes = assignments.groupBy("cluster_id").agg(F.count("*").alias("persons"))
    return (
        _explode_genre_shares(assignments)
        .groupBy("cluster_id", "genre_id")
        .agg(F.sum("share").alias("total"))
        .join(F.broadcast(cluster_sizes), "cluster_id")
        .selectExpr(
            "cluster_id", "persons", "genre_id", "total / persons AS mean_share"
        )
    )


def _with_centroid_distances(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each person's Euclidean distance from their cluster's centroid.

    Genres missing from a profile contribute the remainder of the centroid's squared norm.
    """
    centroid_norms = centroids.groupBy("cluster_id").agg(
        F.expr("count(*) AS all_genres"),
        F.expr("sum(pow(mean_share, 2)) AS all_squares"),
    )
    missing_genres_term = (
        "if(own_genres = all_genres, 0, greatest(all_squares - own_squares, 0))"
    )
    return (
        lookup_join(
            _explode_genre_shares(assignments), centroids, ["cluster_id", "genre_id"]
        )
        .groupBy("person_id", "genre_links", "cluster_id")
        .agg(
            F.expr("count(*) AS own_genres"),
            F.expr("sum(pow(mean_share, 2)) AS own_squares"),
            F.expr("sum(pow(share - mean_share, 2)) AS gaps"),
        )
        .join(F.broadcast(centroid_norms), "cluster_id")
        .selectExpr(
            "person_id",
            "genre_links",
            "cluster_id",
            f"sqrt(gaps + {missing_genres_term}) AS distance",
        )
    )
