"""Tests for BagMinHash estimates and near-duplicate clustering against an all-pairs reference."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditroll.llm.bagminhash import Bag, compute_signatures
from creditroll.llm.near_dedup import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    find_component_representatives,
    generate_text,
    apply_random_edits,
)
from tests.support import collect_sorted_rows


def make_bag(weights):
    nonzero_indices = np.flatnonzero(weights)
    return Bag(nonzero_indices.astype(np.uint64), np.array(weights)[nonzero_indices])


def shingles(text):
    words = (text or "").lower().encode().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def is_alike(a, b):
    return 5 * (a & b).total() >= 4 * (a | b).total()


@pytest.mark.parametrize(
    "a, b",
    [
        ([1], [10]),
        ([5, 7, 0], [6, 3, 2]),
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        ([1_000_000, 1], [700_000, 1]),
        ([1, 0], [0, 1]),
    ],
)
def test_signature_match_rate_is_unbiased_weighted_jaccard_estimate(a, b):
    size = 20_000
    left, right = compute_signatures([make_bag(a), make_bag(b)], size)
    jaccard = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs(np.mean(left == right) - jaccard) <= 4 * np.sqrt(
        jaccard * (1 - jaccard) / size
    )


def test_signatures_are_independent_of_batching():
    rng = np.random.default_rng(1)
    bags = [make_bag(rng.integers(1, 9, size)) for size in range(1, 1_000, 9)]
    batch_signatures = compute_signatures(bags, 64)
    assert all(
        (compute_signatures([bag], 64)[0] == row).all()
        for bag, row in zip(bags, batch_signatures)
    )


@pytest.mark.parametrize(
    "session, tile_load", [("spark", 600_000), ("large_scale", 6_000)]
)
def test_clusters_match_all_pairs_reference(request, session, tile_load):
    rng = Random(2)
    hot_text, *other_texts = (generate_text(rng, 150) for _ in range(25))
    texts = [apply_random_edits(rng, hot_text, rng.randrange(5)) for _ in range(80)]
    texts += [
        apply_random_edits(rng, text, rng.randrange(5)) for text in other_texts * 3
    ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    threshold_text = generate_text(rng, 14)
    texts += [
        threshold_text,
        threshold_text.rsplit(" ", 2)[0],
        hot_text.upper(),
        *EDGE_CASE_TEXTS,
        "ONE",
    ]
    texts += ["ha " * repeats for repeats in (20, 100, 110, 100_000, 100_001)]
    rng.shuffle(texts)

    expected = find_component_representatives(list(map(shingles, texts)), is_alike)
    docs = create_documents_df(request.getfixturevalue(session), texts)
    clusters = find_duplicate_clusters(docs, NearDuplicateConfig(tile_load=tile_load))
    assert collect_by_doc_id(clusters, "class_id") == dict(enumerate(expected))
    assert set(collect_by_doc_id(clusters.filter("is_kept"), "class_id")) == set(
        expected
    )


def test_keeps_one_row_per_cluster_regardless_of_ids_and_column_names(spark):
    first = generate_text(Random(3), 100)
    second = generate_text(Random(4), 100)
    docs = create_documents_df(
        spark, [first, first, f"{first} more", second, second], [2, 2, 5, None, -9]
    )
    docs_with_conflicts = docs.withColumns(
        dict.fromkeys(["turn", "class_id", "digest"], F.lit(7))
    )
    deduplicated = drop_near_duplicates(docs_with_conflicts)
    assert deduplicated.columns == docs_with_conflicts.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "turn") == [
        (-9, 7),
        (2, 7),
        (None, 7),
    ]
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
