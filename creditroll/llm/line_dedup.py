"""Exact and near-duplicate line removal across a corpus, implemented in pure Spark SQL.

Each line is normalised to its lower-case words. Two lines match if their word-level edit distance
is small enough. Only the first occurrence in each connected component of matches is kept.

Candidate generation has no false negatives (based on Li et al., 2011). A line that allows k edits
is split into more than k *segments*. An edit changes at most one segment, so every matching line of
equal or shorter length contains one of any k + 1 segments as an n-gram, at about the same position.
The rarest segments become *blocking keys*, which excludes most common phrases. Lines that share a
key are filtered in place using word bitmaps, which give a lower bound on the edit distance, so only
likely pairs are shuffled.

Variants of a frequent line are never compared all-pairs. However many keys a line has, the first
pass verifies it against at most two candidates, which already connects most variants. A second join
then adds every match between lines still in different clusters, so the result is exactly the
connected components of the full similarity graph.
"""

from collections.abc import Callable
from contextvars import copy_context
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditroll.llm.expressions import let, normalised_words
from creditroll.llm.linking import (
    label_linked_nodes,
    merge_labels,
    shuffle_cleanup,
    with_label_min,
    with_setting,
)
from creditroll.llm.tables import read_documents, unique_column_name
from creditroll.operators.joins import Salting, lookup_join, grid_salted_join
from creditroll.operators.keyed import union_all
from creditroll.runtime.scratch import (
    materialise,
    materialise_and_clean_up,
    scratch_scope,
)
from creditroll.runtime.sizing import (
    HOT_KEY_ROWS,
    HOT_PAIRING_ROWS,
    estimate_bytes_per_partition,
    is_broadcastable,
    repartition_if_small,
)

MIN_SIMILARITY = 0.8

# Two 64-bit hashes that together identify a normalised line.
_LINE_KEY = ["digest", "second_digest"]
_CODE_BYTES = 3
# There is a key for every word, so keys are shuffled in batches to limit disk usage.
_KEY_SHARES = 4
# Every column takes 8 bytes in a shuffle, so an n-gram's metadata is bit-packed into one column.
# The n-grams of a hot key would all go to one task, so they are partitioned by line instead.
_PACK_EXPRS = [
    "if(is_hot, node, key) AS route",
    "if(is_hot, key, node) AS other",
    "(bigint(size) << 33) | (bigint(at) << 2) | (bigint(is_hot) << 1) | bigint(is_piece) AS packed",
]
_UNPACK_EXPRS = [
    "(packed & 2) != 0 AS is_hot",
    "if((packed & 2) != 0, other, route) AS key",
    "if((packed & 2) != 0, route, other) AS node",
    "int(packed >> 33) AS size",
    "int((packed << 31) >>> 33) AS at",
    "(packed & 1) != 0 AS is_piece",
]
# Each word of a line sets one of the 64 bits in one of these columns.
_BITMAP_COLUMNS = [f"bits_{i}" for i in range(4)]
# It also increments one of 8 one-byte counters in one of these, to account for repeated words.
_TALLY_COLUMNS = [f"tally_{i}" for i in range(2)]
_SKETCH_COLUMNS = ["size", *_BITMAP_COLUMNS, "node", *_TALLY_COLUMNS]
# A hash join cannot spill, so use a sort-merge join above this many bytes of lines per task.
_HASHED_BYTES = 32 << 20
_SORTED_NEIGHBOURS = 2
# Chunk sizes in words for the cheap upper bound on edit distance, tried smallest first.
_SECTION_WORDS = (16, 1_000)
# JVM lower-casing is faster than ICU's, and covers every letter that JVM regexes can match.
_ICU_CASE_MAPPINGS_CONF = "spark.sql.icu.caseMappings.enabled"


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its duplicate lines removed; see `remove_repeated_lines`."""
    return remove_repeated_lines(read_documents(spark, data_dir))


def remove_repeated_lines(
    documents: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    count_column: str = "n_removed_lines",
) -> DataFrame:
    """Remove duplicate lines from `text`, and add or replace `n_chars` and `count_column`.

    Lines are split on "\\n". The first occurrence is the one with the lowest `doc_id` (nulls
    first), then the lowest line number. Similarity is 1 minus the ratio of word edits to the longer
    line's word count. Lines without words are always kept, and null or empty texts are unchanged.
    Rows with the same `doc_id` and `text` are treated as one document and get the same result.
    There is one output row per input row, and other columns pass through.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    spark = documents.sparkSession
    texts = documents.select(_document_key().alias("document"), "text")
    with shuffle_cleanup(spark), with_setting(spark, _ICU_CASE_MAPPINGS_CONF, "false"):
        duplicates = materialise_and_clean_up(
            partial(_find_repeated_lines, texts, min_similarity)
        )
    key_col, removed_col = (
        unique_column_name(documents, name) for name in duplicates.columns
    )
    joined = documents.join(
        duplicates.toDF(key_col, removed_col), _document_key() == F.col(key_col), "left"
    )
    deduped_text = let(
        F.split("text", "\n"), lambda lines: _drop_lines(lines, F.col(removed_col))
    )
    return (
        joined.withColumn(
            "text", F.when(F.isnull(removed_col), F.col("text")).otherwise(deduped_text)
        )
        .withColumn("n_chars", F.length("text").cast("bigint"))
        .withColumn(
            count_column, F.coalesce(F.array_size(removed_col), F.lit(0)).cast("bigint")
        )
        .drop(key_col, removed_col)
    )


def _find_repeated_lines(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Return the `line_nos` to remove from each `document` that has duplicate lines."""
    lines, exact_duplicates = _split_exact_duplicates(texts, min_similarity)
    blocking_keys = materialise_and_clean_up(
        partial(_build_blocking_keys, lines, min_similarity)
    )
    candidates = lines.join(
        blocking_keys.select("node").distinct(), "node", "left_semi"
    )
    candidates = materialise(candidates.select("node", "place", "size", "codes"))
    clusters = _cluster_similar_lines(candidates, blocking_keys, min_similarity)
    clusters = materialise(candidates.select("node", "place").join(clusters, "node"))

    near_duplicates = (
        with_label_min(clusters, "place", "first")
        .filter("place != first")
        .select("place")
    )
    duplicates = exact_duplicates.union(near_duplicates)
    return duplicates.groupBy("place.document").agg(
        F.collect_set("place.line_no").alias("line_nos")
    )


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _split_exact_duplicates(
    texts: DataFrame, min_similarity: float
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct lines (first `place`, unique `node`) and each duplicate's `place`."""
    outer_context = copy_context()
    with scratch_scope():
        occurrences = materialise(_explode_lines(texts)).filter("size > 0")
        distinct_lines = occurrences.groupBy(*_LINE_KEY, "size").agg(
            F.min("place").alias("place"),
            F.first("codes").alias("codes"),
            (F.count("*") > 1).alias("recurs"),
        )
        extra_cols = {
            "node": F.monotonically_increasing_id(),
            "widths": _ngram_widths(min_similarity),
        }
        lines = outer_context.run(materialise, distinct_lines.withColumns(extra_cols))
        first_seen = lines.filter("recurs").selectExpr(*_LINE_KEY, "place AS first")
        duplicates = lookup_join(
            occurrences.select(*_LINE_KEY, "place"), first_seen, _LINE_KEY
        ).filter("place != first")
        return lines, outer_context.run(materialise, duplicates.select("place"))


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per line with its `place`, hashes, `size` in words and word hash `codes`."""

    def hash_to_five_hex_digits(word: Column) -> Column:
        return F.hex(F.pmod(F.xxhash64(word), 0xF0000) + 0x10000)

    lines = texts.select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    codes = F.concat_ws("0", F.lit(""), F.transform("words", hash_to_five_hex_digits))
    return lines.withColumn("words", normalised_words(F.col("line"))).select(
        F.struct("document", "line_no").alias("place"),
        *(
            F.xxhash64(F.lit(seed), "words").alias(name)
            for seed, name in enumerate(_LINE_KEY)
        ),
        F.array_size("words").alias("size"),
        F.unhex(codes).alias("codes"),
    )


def _encode_words_as_chars(codes: Column) -> Column:
    """Map each word to one of about a million characters, so `levenshtein` counts word edits."""
    padded_hex = F.regexp_replace(F.hex(codes), f".{{{2 * _CODE_BYTES}}}", "00$0")
    return F.decode(F.unhex(padded_hex), "UTF-32")


def _max_edit_distance(size: Column, min_similarity: float) -> Column:
    return F.floor(size * (1 - min_similarity) + 1e-9).cast("int")


def _segment_width(size: Column, min_similarity: float) -> Column:
    return (size / (_max_edit_distance(size, min_similarity) + 1)).cast("int")


def _ngram_widths(min_similarity: float) -> Column:
    """Return the segment widths of all equal-length or longer lines that a line could match."""
    sizes = F.sequence("size", (F.col("size") / min_similarity + 1e-6).cast("int"))
    sizes_with_edits = F.filter(
        sizes, lambda size: _max_edit_distance(size, min_similarity) > 0
    )
    return F.array_distinct(
        F.transform(sizes_with_edits, lambda size: _segment_width(size, min_similarity))
    )


def _build_blocking_keys(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return each blocking `key` with every `node` that contains it.

    `is_piece` is false for a line's most frequent segments, since k edits need only k + 1 segments.
    """
    size = F.col("size")
    columns = ["key", "node", "size", "at"]
    n_segments = F.floor(size / _segment_width(size, min_similarity))
    n_redundant = n_segments - _max_edit_distance(size, min_similarity) - 1
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc_nulls_first("frequency"), "at"
    )
    matched = _find_matching_ngrams(lines, min_similarity)
    segments = materialise(
        matched.filter("piece IS NOT NULL")
        .select("key", "frequency", "piece.*")
        .withColumn("rank", F.dense_rank().over(frequency_window))
        .filter(F.col("rank") > n_redundant)
        .select(columns)
        .distinct()
    )
    candidates = lookup_join(
        matched.select(columns), _aggregate_segment_stats(segments), "key"
    )
    members = materialise(
        candidates.filter(_passes_position_filter(min_similarity))
        .selectExpr("key", "node", "false AS is_piece")
        .union(segments.selectExpr("key", "node", "true"))
        .groupBy("key", "node")
        .agg(F.max("is_piece").alias("is_piece"))
    )
    return lookup_join(
        members, materialise(_deduplicate_keys(members)), "key", "left_semi"
    )


def _deduplicate_keys(members: DataFrame) -> DataFrame:
    """Keep one `key` per set of two or more members; keys from one passage often share a set."""
    digests = [
        F.bit_xor(F.xxhash64(F.lit(seed), "node", "is_piece")).alias(name)
        for seed, name in enumerate(_LINE_KEY)
    ]
    keys = (
        members.groupBy("key")
        .agg(F.count("*").alias("members"), *digests)
        .filter("members > 1")
    )
    return keys.groupBy(*_LINE_KEY).agg(F.min("key").alias("key")).select("key")


def _aggregate_segment_stats(pieces: DataFrame) -> DataFrame:
    """Aggregate the segment `frequency`, position range and line size range for each `key`."""
    return pieces.groupBy("key").agg(
        F.min("node").alias("owner"),
        F.count("*").alias("frequency"),
        F.min("size").alias("shortest"),
        F.max("size").alias("longest"),
        F.min("at").alias("earliest"),
        F.max("at").alias("latest"),
    )


def _passes_position_filter(min_similarity: float) -> Column:
    """Check whether an n-gram could be an unedited segment of another line.

    Each word of length difference before the segment costs one edit, as does each one after it.
    """
    size, position = F.col("size"), F.col("at")
    left_shift = F.greatest(F.col("earliest") - position, F.lit(0))
    right_shift = F.greatest(position - F.col("latest"), F.lit(0))
    min_size_diff = F.greatest(F.col("shortest") - size, F.lit(0))
    max_size_diff = F.col("longest") - size
    min_edits = F.greatest(
        min_size_diff + 2 * right_shift, left_shift, 2 * left_shift - max_size_diff
    )
    in_other_line = F.expr("frequency > 1 OR node != owner")
    return (
        in_other_line
        & (max_size_diff >= 0)
        & (min_edits <= _max_edit_distance(F.col("longest"), min_similarity))
    )


def _find_matching_ngrams(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return the n-grams that share a `key` with a segment and pass the position filter.

    `frequency` counts the segments with that key. `piece` locates the n-gram itself if it is a
    segment, or else the key's only segment. The segments of a hot key cover nearly every position,
    so all of its n-grams are kept, with a null `frequency`.
    """
    size = F.col("size")
    position = F.col("at")
    width = F.col("width")
    max_edits = _max_edit_distance(size, min_similarity)
    segment_width = _segment_width(size, min_similarity)
    key = F.xxhash64(
        F.substring("codes", position * _CODE_BYTES + 1, width * _CODE_BYTES)
    ).alias("key")
    segments = (
        repartition_if_small(lines.filter(max_edits > 0))
        .withColumn("width", segment_width)
        .withColumn("at", F.explode(F.sequence(F.lit(0), size - width, width)))
        .select(key, "node", "size", "at")
    )
    ngrams = (
        repartition_if_small(lines)
        .withColumn("width", F.explode("widths"))
        .withColumn("is_cut", (max_edits > 0) & (width == segment_width))
        .withColumn("at", F.explode(F.sequence(F.lit(0), size - width)))
        .withColumn("is_piece", F.col("is_cut") & (position % width == 0))
        .select(key, "node", "size", "at", "is_piece")
    )
    salting = (
        None if is_broadcastable(lines) else Salting.plan(ngrams, ["key"], HOT_KEY_ROWS)
    )
    join_hint = (
        "shuffle_hash"
        if estimate_bytes_per_partition(lines) <= _HASHED_BYTES
        else "merge"
    )
    only_segment = F.expr("struct(owner AS node, longest AS size, earliest AS at)")
    segment = F.when(F.col("frequency") == 1, only_segment)
    segment = segment.when(F.col("is_piece"), F.struct("node", "size", "at"))

    def select_batch(df: DataFrame, batch_id: int) -> DataFrame:
        df = df.filter(F.pmod("key", n_batches) == batch_id)
        df = (
            salting.with_ways(df, "ways")
            if salting
            else df.withColumn("ways", F.lit(1))
        )
        return df.withColumn("is_hot", F.col("ways") > 1)

    def match_batch(batch_id: int) -> DataFrame:
        segment_stats = _aggregate_segment_stats(
            select_batch(segments, batch_id).filter("NOT is_hot")
        ).withColumnRenamed("key", "route")
        return materialise(
            select_batch(ngrams, batch_id)
            .selectExpr(*_PACK_EXPRS)
            .join(segment_stats.hint(join_hint), "route", "left")
            .selectExpr("*", *_UNPACK_EXPRS)
            .filter(
                F.col("is_hot")
                | (F.isnotnull("frequency") & _passes_position_filter(min_similarity))
            )
            .select("key", "frequency", "node", "size", "at", segment.alias("piece"))
        )

    n_batches = 1 if is_broadcastable(lines) else _KEY_SHARES
    return union_all([match_batch(batch_id) for batch_id in range(n_batches)])


def _bitmaps(lines: DataFrame) -> DataFrame:
    """Return each `node` with its `size`, word bitmaps and word counts per bin (capped at 255)."""
    word_code = F.substring("codes", F.col("at") * _CODE_BYTES + 1, _CODE_BYTES)
    agg_exprs = [
        F.expr(f"bit_or(if(bit >> 6 = {i}, shiftleft(1L, bit), 0L))").alias(name)
        for i, name in enumerate(_BITMAP_COLUMNS)
    ]
    for i, name in enumerate(_TALLY_COLUMNS):
        counts = (
            f"least(count_if(bin = {8 * i + n}), 255) << {8 * n}" for n in range(8)
        )
        agg_exprs.append(F.expr(" | ".join(counts)).alias(name))
    return (
        repartition_if_small(lines)
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.col("size") - 1)))
        .withColumn("bit", F.pmod(F.hash(word_code), 64 * len(_BITMAP_COLUMNS)))
        .withColumn("bin", F.col("bit") % (8 * len(_TALLY_COLUMNS)))
        .groupBy("node")
        .agg(F.max("size").alias("size"), *agg_exprs)
    )


def _cluster_similar_lines(
    lines: DataFrame, blocking_keys: DataFrame, min_similarity: float
) -> DataFrame:
    """Assign each `node` that has a match the `label` of its connected component."""
    bitmaps = materialise(_bitmaps(lines))
    initial_pairs = materialise(
        _select_initial_pairs(blocking_keys, bitmaps, min_similarity)
    )
    clusters = materialise(
        label_linked_nodes(_verified(lines, initial_pairs, min_similarity))
    )

    def find_remaining_pairs() -> DataFrame:
        members = lookup_join(blocking_keys, clusters, "node", "left")
        members = materialise(members.withColumn("label", F.coalesce("label", "node")))
        candidates = _filter_candidate_pairs(
            _find_cross_cluster_pairs(members, bitmaps), min_similarity
        )
        candidates = candidates.filter(
            _excess_word_count()
            <= _max_edit_distance(F.col("longer.size"), min_similarity)
        )
        pair_exprs = (
            "shorter.node AS low",
            "longer.node AS high",
            "low_label",
            "high_label",
        )
        pairs = candidates.selectExpr(*pair_exprs).dropDuplicates(["low", "high"])
        return pairs.join(initial_pairs, ["low", "high"], "left_anti")

    edges = _verified(
        lines, materialise_and_clean_up(find_remaining_pairs), min_similarity
    )
    endpoints = (
        edges.select(side, f"{side}_label").toDF(*clusters.columns)
        for side in ("low", "high")
    )
    clusters = materialise(union_all([clusters, *endpoints]).distinct())
    return merge_labels(
        clusters, edges.selectExpr("low_label AS low", "high_label AS high")
    )


def _line_sketch_struct(name: str, prefix: str = "") -> Column:
    return F.struct(
        *(F.col(prefix + field).alias(field) for field in _SKETCH_COLUMNS)
    ).alias(name)


def _select_initial_pairs(
    members: DataFrame, bitmaps: DataFrame, min_similarity: float
) -> DataFrame:
    """Pair each line (`high`) with its closest and its first candidate neighbour (`low`)."""
    candidates = _filter_candidate_pairs(
        _pair_sorted_neighbours(members, bitmaps), min_similarity
    )
    closest, first = (
        F.min_by("shorter.node", order_col) for order_col in ("fewest", "precedence")
    )
    return (
        candidates.groupBy(F.col("longer.node").alias("high"))
        .agg(F.array_distinct(F.array(closest, first)).alias("partners"))
        .select(F.explode("partners").alias("low"), "high")
    )


def _pair_sorted_neighbours(members: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Pair each line with the few preceding it in its key, and with the first as a shared hub.

    A lower `precedence` means a line further ahead in sort order. Hot keys are salted, and each
    salt is sorted separately.
    """
    salting = Salting.plan(members, ["key"], HOT_PAIRING_ROWS)
    salted = (
        salting.scatter(members, "part")
        if salting
        else members.withColumn("part", F.lit(0))
    )
    window = Window.partitionBy("key", "part").orderBy("size", *_BITMAP_COLUMNS, "node")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding = [F.lag("longer", i + 1).over(window) for i in range(_SORTED_NEIGHBOURS)]
    sketches = salted.join(bitmaps, "node").select("*", _line_sketch_struct("longer"))
    pairs = sketches.select(
        "longer",
        F.row_number().over(window).alias("rank"),
        F.array(F.first("longer").over(running_window), *preceding).alias("before"),
    )
    pairs = pairs.select(
        "longer", "rank", F.posexplode("before").alias("step", "shorter")
    )
    return pairs.selectExpr(
        "longer", "shorter", "if(step = 0, -rank, -step) AS precedence"
    )


def _find_cross_cluster_pairs(members: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Pair each key's lines across clusters, without self-joining its largest cluster."""
    largest_clusters = (
        members.groupBy("key", "label")
        .agg(F.count_if("is_piece").alias("pieces"))
        .groupBy("key")
        .agg(F.max_by("label", "pieces").alias("largest"), F.count("*").alias("groups"))
        .filter("groups > 1")
        .select("key", "largest")
    )
    candidates = materialise(
        lookup_join(members, materialise(largest_clusters), "key").join(bitmaps, "node")
    )
    is_outside_largest = F.col("label") != F.col("largest")
    # Lines outside the largest cluster join all lines of the key; those inside join only the rest.
    join_groups = F.explode(
        F.when(is_outside_largest, F.lit([True, False])).otherwise(F.lit([True]))
    )

    def build_join_side(df: DataFrame, side: str, join_group: Column) -> DataFrame:
        fields = (
            F.col(field).alias(f"{side}_{field}")
            for field in ("label", *_SKETCH_COLUMNS)
        )
        return df.select("key", join_group.alias("camp"), *fields)

    segment_lines = build_join_side(candidates.filter("is_piece"), "high", join_groups)
    pairs = grid_salted_join(
        segment_lines,
        build_join_side(candidates, "low", is_outside_largest),
        ["key", "camp"],
    )
    return pairs.filter("low_label != high_label").select(
        "low_label",
        "high_label",
        _line_sketch_struct("shorter", "low_"),
        _line_sketch_struct("longer", "high_"),
    )


def _filter_candidate_pairs(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Filter pairs by length and bitmap, and add `fewest`, a lower bound on their edit distance.

    A bit set in only one line represents a word missing from the other, which costs an edit. Bits
    unique to the shorter line add to the edits needed for the length difference. Equal-length lines
    are paired in both directions, so only one direction is kept.
    """

    def count_missing_bits(side: str, other_side: str) -> Column:
        return F.expr(
            " + ".join(
                f"bit_count({side}.{name} & ~{other_side}.{name})"
                for name in _BITMAP_COLUMNS
            )
        )

    max_edits = _max_edit_distance(F.col("longer.size"), min_similarity)
    size_diff = F.col("longer.size") - F.col("shorter.size")
    min_edits = F.greatest(
        count_missing_bits("longer", "shorter"),
        count_missing_bits("shorter", "longer") + size_diff,
    )
    is_candidate = (
        (size_diff >= 0) & (min_edits <= max_edits) & F.expr("shorter < longer")
    )
    return pairs.filter(is_candidate).withColumn("fewest", min_edits)


def _excess_word_count() -> Column:
    """Sum the longer line's excess word counts over all bins. Each excess word costs an edit."""
    differences = (
        f"((longer.{name} >> {shift}) & 255) - ((shorter.{name} >> {shift}) & 255)"
        for name in _TALLY_COLUMNS
        for shift in range(0, 64, 8)
    )
    return F.expr(
        " + ".join(f"greatest({difference}, 0)" for difference in differences)
    )


def _verified(lines: DataFrame, pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Return the node pairs (`low`, `high`) whose lines meet `min_similarity`."""

    def filter_similar_pairs() -> DataFrame:
        nodes = pairs.selectExpr("low AS node").union(pairs.select("high")).distinct()
        candidates = materialise(
            lines.select("node", "codes").join(nodes, "node", "left_semi")
        )
        joined = repartition_if_small(pairs)
        for side in ("low", "high"):
            joined = joined.join(candidates.toDF(side, f"{side}_codes"), side)
        left = F.col("low_codes")
        right = F.col("high_codes")
        max_edits = _max_edit_distance(
            F.greatest(_size(left), _size(right)), min_similarity
        )
        trimmed_codes = F.inline(F.array(_trim_common_affixes(left, right)))
        trimmed = joined.select(
            *pairs.columns, max_edits.alias("allowed"), trimmed_codes
        )
        is_similar = _is_within_edit_distance(
            F.col("left"), F.col("right"), F.col("allowed")
        )
        return trimmed.filter(is_similar).select(pairs.columns)

    return materialise_and_clean_up(filter_similar_pairs)


def _size(codes: Column) -> Column:
    return (F.length(codes) / _CODE_BYTES).cast("int")


def _trim_common_affixes(left: Column, right: Column) -> Column:
    """Strip the common prefix and suffix of two encoded lines, preserving their edit distance."""

    def count_common_bytes(
        max_bytes: Column, get_affix: Callable[[Column, Column], Column]
    ) -> Column:
        def extend_match(matched_bytes: Column, exponent: Column) -> Column:
            n_bytes = matched_bytes + F.call_function(
                "shiftleft", F.lit(_CODE_BYTES), exponent
            )
            is_common = (n_bytes <= max_bytes) & (
                get_affix(left, n_bytes) == get_affix(right, n_bytes)
            )
            return F.when(is_common, n_bytes).otherwise(matched_bytes)

        max_exponent = F.log2(max_bytes / _CODE_BYTES + 1).cast("int")
        return F.aggregate(F.sequence(max_exponent, F.lit(0)), F.lit(0), extend_match)

    def strip_affixes(prefix_bytes: Column, suffix_bytes: Column) -> Column:
        trimmed = [
            F.substring(
                line, prefix_bytes + 1, F.length(line) - prefix_bytes - suffix_bytes
            )
            for line in (left, right)
        ]
        return F.struct(trimmed[0].alias("left"), trimmed[1].alias("right"))

    def find_suffix_and_strip(prefix_bytes: Column) -> Column:
        suffix_bytes = count_common_bytes(
            min_length - prefix_bytes,
            lambda line, count: F.substring(line, -count, count),
        )
        return let(suffix_bytes, partial(strip_affixes, prefix_bytes))

    min_length = F.least(F.length(left), F.length(right))
    return let(
        count_common_bytes(min_length, lambda line, count: F.substring(line, 1, count)),
        find_suffix_and_strip,
    )


def _is_within_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Check whether the word-level edit distance is at most `max_edits`.

    Edit distance is quadratic, so long lines first try an upper bound summed over chunks.
    """
    max_length = F.greatest(F.length(left), F.length(right))

    def passes_chunked_bound(chunk_words: int) -> Column:
        chunk_bytes = chunk_words * _CODE_BYTES

        def add_chunk_distance(acc: Column, start: Column) -> Column:
            left_chunk, right_chunk = (
                F.substring(line, start, chunk_bytes) for line in (left, right)
            )
            total = acc + F.levenshtein(
                _encode_words_as_chars(left_chunk), _encode_words_as_chars(right_chunk)
            )
            return F.when(
                (acc > max_edits) | (left_chunk == right_chunk), acc
            ).otherwise(total)

        upper_bound = F.aggregate(
            F.sequence(F.lit(1), max_length, F.lit(chunk_bytes)),
            F.lit(0),
            add_chunk_distance,
        )
        return F.when(max_length > 2 * chunk_bytes, upper_bound <= max_edits).otherwise(
            False
        )

    distance = F.call_function(
        "levenshtein",
        _encode_words_as_chars(left),
        _encode_words_as_chars(right),
        max_edits,
    )
    is_short = max_length <= max_edits * _CODE_BYTES
    return reduce(
        or_, [is_short, *map(passes_chunked_bound, _SECTION_WORDS), distance >= 0]
    )


def _drop_lines(lines: Column, line_nos: Column) -> Column:
    remaining_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), line_nos
    )
    return F.array_join(
        F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
    )
