"""Near-duplicate text detection by trigram Jaccard similarity.

1. MinHash LSH (Broder, 1997) assigns each text one bucket per band; similar texts likely share one.
2. Within a bucket, a trigram bitmap filter prunes nearly all dissimilar pairs without reading the
   texts (Sandes, Teodoro and Melo, 2020). Large buckets, such as those caused by a common word,
   use the exact overlap join instead. Neither method drops a matching pair.
3. The remaining candidate pairs are verified by computing similarity on the full texts.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditroll.functions.text import trigrams
from creditroll.operators.joins import lookup_join
from creditroll.operators.overlap import OverlapThreshold, overlapping_sets
from creditroll.runtime.scratch import materialise, materialise_with_metrics
from creditroll.runtime.sizing import LARGE_BUCKET_ROWS, repartition_for_compute

# Texts with similarity s share a bucket with probability 1 - (1 - s^6)^16: 99.2% at s = 0.8.
BANDS = 16
HASHES_PER_BAND = 6


def find_similar_texts(
    df: DataFrame, text_col: str, min_jaccard: Fraction
) -> DataFrame:
    """Return similar row pairs `a` and `b`, lower text first, with their trigram `jaccard`.

    The texts in `text_col` must be distinct.
    """
    records = materialise(
        df.filter(F.length(text_col) >= 3).select(
            F.monotonically_increasing_id().alias("text_id"), F.struct("*").alias("row")
        )
    )
    texts = records.select("text_id", F.col("row")[text_col].alias("text"))
    candidates = materialise(
        _find_candidate_pairs(texts, OverlapThreshold(min_jaccard=min_jaccard))
    )

    joined = lookup_join(candidates, records.toDF("id_a", "a"), "id_a")
    joined = lookup_join(joined, records.toDF("id_b", "b"), "id_b", skew_of=candidates)
    a, b = F.col("a"), F.col("b")
    trigram_sets = trigrams(a[text_col]), trigrams(b[text_col])
    is_ordered = a[text_col] < b[text_col]
    return joined.select(
        F.when(is_ordered, a).otherwise(b).alias("a"),
        F.when(is_ordered, b).otherwise(a).alias("b"),
        (
            F.size(F.array_intersect(*trigram_sets))
            / F.size(F.array_union(*trigram_sets))
        ).alias("jaccard"),
    ).filter(F.col("jaccard") >= float(min_jaccard))


def _find_candidate_pairs(texts: DataFrame, threshold: OverlapThreshold) -> DataFrame:
    """Return distinct candidate pairs (`id_a` < `id_b`) that share a bucket and may match."""
    entries = materialise(_assign_lsh_buckets(texts))
    shared_buckets, metrics = materialise_with_metrics(
        entries.groupBy("bucket").count().filter("count > 1"),
        largest="coalesce(max(count), 0)",
    )
    large_bucket_rows = LARGE_BUCKET_ROWS.for_session_of(texts)
    is_large = F.col("count") > large_bucket_rows
    pairs = _compare_bitmaps(
        lookup_join(entries, shared_buckets.filter(~is_large), "bucket"), threshold
    )
    if metrics["largest"] > large_bucket_rows:
        large_bucket_entries = lookup_join(
            entries, shared_buckets.filter(is_large), "bucket"
        ).join(texts, "text_id")
        pairs = pairs.union(_match_large_buckets(large_bucket_entries, threshold))
    return pairs.distinct()


def _assign_lsh_buckets(texts: DataFrame) -> DataFrame:
    """Return one row per text and band, with the trigram count (`grams`) and trigram `bitmap`."""
    minhash_exprs = [
        f"min(xxhash64(gram, {seed}))" for seed in range(BANDS * HASHES_PER_BAND)
    ]
    buckets_sql = ", ".join(
        f"xxhash64({', '.join(minhash_exprs[band::BANDS])})" for band in range(BANDS)
    )
    # Shuffle before exploding into trigrams, because signatures are much larger than the texts.
    return (
        repartition_for_compute(texts, "text_id")
        .select("text_id", F.explode(trigrams("text")).alias("gram"))
        .withColumn("gram", F.xxhash64("gram"))
        .groupBy("text_id")
        .agg(
            F.count("*").alias("grams"),
            F.expr("bit_xor(shiftleft(1L, int(gram & 63)))").alias("bitmap"),
            F.expr(f"array({buckets_sql})").alias("buckets"),
        )
        .select("text_id", "grams", "bitmap", F.explode("buckets").alias("bucket"))
    )


def _compare_bitmaps(entries: DataFrame, threshold: OverlapThreshold) -> DataFrame:
    """Find candidate pairs in buckets of bounded size using a bitmap filter.

    Each bit that differs between two bitmaps implies at least one trigram that only one text has.
    """
    max_overlap = F.expr(
        "least(a.grams, b.grams, (a.grams + b.grams - bit_count(a.bitmap ^ b.bitmap)) div 2)"
    )
    entries = repartition_for_compute(entries, "bucket")
    return (
        entries.alias("a")
        .join(entries.alias("b").hint("merge"), "bucket")
        .filter(F.expr("a.text_id < b.text_id"))
        .filter(max_overlap >= threshold.for_pair("a.grams + b.grams"))
        .selectExpr("a.text_id AS id_a", "b.text_id AS id_b")
    )


def _match_large_buckets(entries: DataFrame, threshold: OverlapThreshold) -> DataFrame:
    """Find matches in buckets of any size. Trigrams are ranked per bucket, most frequent last."""
    members = entries.withColumn("gram", F.explode(trigrams("text"))).select(
        F.struct("bucket", "text_id").alias("set_id"),
        F.xxhash64("bucket", "gram").alias("item"),
    )
    pairs = overlapping_sets(materialise(members), threshold)
    return pairs.selectExpr("set_a.text_id AS id_a", "set_b.text_id AS id_b")
