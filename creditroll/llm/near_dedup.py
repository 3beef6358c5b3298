"""Near-duplicate document detection using BagMinHash, LSH banding and exact multiset overlap.

Identical texts are deduplicated first. The lowest doc_id in an LSH bucket is its *pivot*, and all
buckets with the same pivot form its *neighbourhood*, so any two documents that share a bucket also
share a neighbourhood. Each neighbourhood is verified in bounded-size batches called *tiles*, which
return spanning edges rather than all matching pairs.

A large neighbourhood is first split into tiles that share only the pivot, which takes linear time
and connects most duplicates. Documents still outside its largest cluster are then compared with the
rest of the neighbourhood, so no bucket is capped and no candidate is skipped.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditroll.llm.arrow_tasks import apply_arrow_udf
from creditroll.llm.bag_overlap import find_spanning_edges
from creditroll.llm.bagminhash import (
    compute_lsh_buckets,
    build_shingle_bags,
    compute_signatures,
)
from creditroll.llm.linking import merge_labels, shuffle_cleanup, with_label_min
from creditroll.llm.tables import (
    read_documents,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from creditroll.operators.joins import lookup_join
from creditroll.runtime.scratch import (
    materialise,
    materialise_with_metrics,
    materialise_and_clean_up,
)
from creditroll.runtime.sizing import repartition_for_compute

# Fixed overhead added to each document's shingle count. It limits the number of documents per tile.
_LOAD_PER_DOCUMENT = 500


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Similarity is weighted Jaccard over shingles of `shingle_words` lower-case words, split on
    whitespace. The default banding has a false negative rate of 6 in 100,000 at similarity 0.8, and
    3 in 100 billion at 0.9. `tile_load` is roughly the number of shingles a task holds at a time.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    tile_load: int = 600_000


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate cluster of every document; see `find_duplicate_clusters`."""
    return find_duplicate_clusters(read_documents(spark, data_dir))


def find_duplicate_clusters(
    documents: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the `doc_id`, cluster ID (`class_id`) and `is_kept` flag for each row.

    A cluster is a connected component of similar documents, identified and represented by its
    lowest doc_id. A text shorter than a shingle counts as one shingle, so null, empty and blank
    texts form one cluster. Rows with the same doc_id are one document, which matches anything that
    one of its texts matches. Rows with a null doc_id are kept and have no cluster. Other columns
    are ignored.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    with shuffle_cleanup(documents.sparkSession):
        clusters = materialise_and_clean_up(
            partial(_assign_clusters, texts.filter("doc_id IS NOT NULL"), rule)
        )
    null_id_rows = texts.filter("doc_id IS NULL").selectExpr(
        "doc_id", "doc_id AS class_id"
    )
    return clusters.union(null_id_rows).withColumn(
        "is_kept", F.expr("doc_id <=> class_id")
    )


def drop_near_duplicates(
    documents: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep one unchanged row per duplicate cluster, plus all rows with a null doc_id."""
    representative_ids = (
        find_duplicate_clusters(documents, rule)
        .filter("doc_id = class_id")
        .select("doc_id")
    )
    row_num_col = unique_column_name(documents, "turn")
    representatives = (
        documents.join(representative_ids, "doc_id", "left_semi")
        .withColumn(
            row_num_col,
            F.row_number().over(Window.partitionBy("doc_id").orderBy("text")),
        )
        .filter(F.col(row_num_col) == 1)
    )
    return documents.filter("doc_id IS NULL").unionByName(
        representatives.drop(row_num_col)
    )


def _assign_clusters(texts: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    lsh_keys = materialise(_compute_lsh_keys(texts, rule))
    distinct_docs = lsh_keys.groupBy("digest").agg(
        F.min("doc_id").alias("original"),
        *(F.first(name).alias(name) for name in ("load", "buckets")),
    )
    distinct_docs = materialise(distinct_docs)
    members = materialise(_build_neighbourhoods(distinct_docs))
    clusters = _cluster_similar_documents(members, texts, rule)

    cluster_ids = with_label_min(clusters, "doc_id", "class_id").selectExpr(
        "doc_id AS original", "class_id"
    )
    cluster_by_digest = distinct_docs.join(cluster_ids, "original", "left").selectExpr(
        "digest", "coalesce(class_id, original) AS class_id"
    )
    return lookup_join(
        lsh_keys.select("doc_id", "digest"), cluster_by_digest, "digest"
    ).drop("digest")


def _compute_lsh_keys(texts: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    """Replace each text with its `digest`, its tile `load` and its LSH `buckets`, one per band."""

    def compute_sketches(batch: pa.Array) -> pa.Array:
        bags = build_shingle_bags(batch, rule.shingle_words)
        buckets = compute_lsh_buckets(
            compute_signatures(bags, rule.bands * rule.band_rows), rule.bands
        )
        loads = np.array([bag.weights.sum() for bag in bags]) + _LOAD_PER_DOCUMENT
        fields = [np.minimum(loads, rule.tile_load // 2), pa.array(list(buckets))]
        return pa.StructArray.from_arrays(fields, ["load", "buckets"])

    sketch = apply_arrow_udf(
        compute_sketches, "struct<load: bigint, buckets: array<bigint>>", F.col("text")
    )
    digest = F.substring(F.unhex(F.sha2("text", 256)), 1, 16).alias("digest")
    return with_struct_fields(texts, sketch).select("doc_id", digest, "load", "buckets")


def _build_neighbourhoods(distinct_docs: DataFrame) -> DataFrame:
    """Return the members (`doc_id`, `load`) of each `pivot`'s neighbourhood, pivot included."""
    doc_buckets = distinct_docs.selectExpr(
        "original AS doc_id", "load", "explode(buckets) AS bucket"
    )
    pivots = (
        doc_buckets.groupBy("bucket")
        .agg(F.min("doc_id").alias("pivot"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return (
        lookup_join(doc_buckets, pivots, "bucket")
        .select("pivot", "doc_id", "load")
        .distinct()
    )


def _cluster_similar_documents(
    members: DataFrame, texts: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Assign each `doc_id` in any neighbourhood the `label` of its connected component."""
    clusters = materialise(members.selectExpr("doc_id", "doc_id AS label").distinct())
    candidates = materialise(
        texts.join(clusters.select("doc_id"), "doc_id", "left_semi").distinct()
    )
    tile_counts, metrics = materialise_with_metrics(
        members.groupBy("pivot").agg(_tile_count(F.sum("load"), rule).alias("tiles")),
        crowded="count_if(tiles > 1)",
    )
    members_with_counts = lookup_join(members, tile_counts, "pivot")
    clusters = merge_labels(
        clusters,
        _find_verified_links(_build_pivot_tiles(members_with_counts), candidates, rule),
    )
    if metrics["crowded"]:
        multi_tile_members = materialise(
            members_with_counts.filter("tiles > 1")
            .drop("tiles")
            .join(clusters, "doc_id")
        )
        clusters = merge_labels(
            clusters,
            _find_verified_links(
                _build_cross_cluster_tiles(multi_tile_members, rule), candidates, rule
            ),
        )
    return clusters


def _tile_count(load: Column, rule: NearDuplicateConfig) -> Column:
    return F.ceil(load / rule.tile_load)


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to one `tile` of its neighbourhood, and replicate the pivot to all tiles."""
    tile_expr = "array(pmod(xxhash64(pivot, doc_id), tiles))"
    return members.selectExpr(
        "pivot",
        f"explode(if(doc_id = pivot, sequence(0L, tiles - 1), {tile_expr})) AS tile",
        "doc_id",
        "doc_id AS label",
    )


def _build_cross_cluster_tiles(
    members: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Build a `tile` per pair of blocks in a neighbourhood, unless both are in its largest cluster.

    Members outside that cluster are hashed to the first blocks, and those inside it to the rest.
    """
    block_counts = (
        members.groupBy("pivot", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("pivot")
        .agg(
            F.max(F.struct("load", "label")).alias("core"), F.sum("load").alias("total")
        )
        .select(
            "pivot",
            F.col("core.label").alias("core"),
            _tile_count(F.expr("total - core.load"), rule).alias("stray_blocks"),
            _tile_count(F.col("core.load"), rule).alias("core_blocks"),
        )
        .filter("stray_blocks > 0")
    )
    block_pairs = lookup_join(members, block_counts, "pivot").selectExpr(
        "pivot",
        "doc_id",
        "label",
        """if(label = core, stray_blocks + pmod(xxhash64(doc_id), core_blocks),
            pmod(xxhash64(doc_id), stray_blocks)) AS block""",
        "explode(sequence(0L, stray_blocks + if(label = core, 0, core_blocks) - 1)) AS partner",
    )
    tile_id = F.xxhash64(F.least("block", "partner"), F.greatest("block", "partner"))
    return block_pairs.select("pivot", tile_id.alias("tile"), "doc_id", "label")


def _find_verified_links(
    tile_members: DataFrame, texts: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Verify each tile's candidates against their full texts, and return edges between labels."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        bags = build_shingle_bags(tile["text"].combine_chunks(), rule.shingle_words)
        edges = find_spanning_edges(bags, tile["label"].to_numpy(), rule.threshold)
        low, high = np.array(list(edges), np.int64).reshape(-1, 2).T
        return pa.table({"low": low, "high": high})

    tiles = repartition_for_compute(
        tile_members.join(texts, "doc_id").drop("doc_id"), "pivot", "tile"
    )
    return tiles.groupBy("pivot", "tile").applyInArrow(
        find_tile_edges, "low bigint, high bigint"
    )
