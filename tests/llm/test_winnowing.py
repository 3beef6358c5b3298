"""Tests for winnowing: parity with a Python rolling-hash reference, and match guarantees."""

from random import Random

import pytest
from pyspark.sql import functions as F

from creditroll.llm.winnowing import (
    HASH_BASE,
    HASH_MODULUS,
    fingerprint_similarity,
    find_matching_positions,
    winnow,
)
from tests.llm.corpus import create_documents_df, generate_text, table
from tests.support import get_query_plan

PAIRS_SCHEMA = "left string, right string"


def reference_winnowing(word_hashes, gram, window):
    hashes, rolling_hash = [], 0
    padded = word_hashes + [0] * (gram - len(word_hashes))
    for i, word_hash in enumerate(padded):
        outgoing_term = padded[i - gram] * HASH_BASE**gram if i >= gram else 0
        rolling_hash = (
            rolling_hash * HASH_BASE + word_hash - outgoing_term
        ) % HASH_MODULUS
        hashes += [rolling_hash] * (i >= gram - 1)
    starts = range(max(len(hashes) - window + 1, 1))
    windows = [range(start, min(start + window, len(hashes))) for start in starts]
    selected = {
        min(reversed(positions), key=hashes.__getitem__) for positions in windows
    }
    return [(hashes[i], i) for i in sorted(selected)]


@pytest.mark.parametrize("gram, window", [(5, 4), (2, 7), (1, 1)])
def test_fingerprints_match_rolling_hash_with_rightmost_tie_break(spark, gram, window):
    rng = Random(1)
    texts = [" ".join(rng.choices("aab", k=length)) for length in range(1, 40)]
    texts += [" ".join(["same"] * 30), generate_text(rng, 50_000)]
    hashes_col = F.transform(F.split("text", " "), lambda word: F.xxhash64(word))
    fingerprints = create_documents_df(spark, texts).select(
        hashes_col, winnow("text", gram, window)
    )
    for word_hashes, actual in fingerprints.collect():
        assert actual == reference_winnowing(word_hashes, gram, window)


def test_eight_shared_words_match_at_correct_offset_and_four_never_match(spark):
    rng = Random(2)

    def make_overlapping_pair(length):
        passage = generate_text(rng, length)
        return [
            f"{generate_text(rng, prefix_len)} {passage} {generate_text(rng, 9)}"
            for prefix_len in (11, 30)
        ]

    pairs = table(
        spark,
        PAIRS_SCHEMA,
        [make_overlapping_pair(length) for length in [8] * 100 + [4] * 100],
    )
    actual = [
        row[0]
        for row in pairs.select(
            find_matching_positions(*map(winnow, pairs.columns))
        ).collect()
    ]
    assert all(
        {match.right - match.left for match in matches} == {19}
        for matches in actual[:100]
    )
    assert not any(actual[100:])


def test_similarity_of_identical_overlapping_and_missing_texts(spark):
    first, second, third = (generate_text(Random(seed), 400) for seed in range(3))
    expected = {
        (first, first.upper().replace(" ", ",\n ")): 1,
        (f"{first} {second}", f"{first} {third}"): pytest.approx(1 / 3, abs=0.05),
        (first, second): 0,
        ("日本語のテキストです", "日本語の テキストです。"): 1,
        (None, "?!"): 1,
        ("", "one"): 0,
    }
    result = table(spark, PAIRS_SCHEMA, expected).select(
        "*", fingerprint_similarity(winnow("left"), winnow("right"))
    )
    assert {row[:2]: row[2] for row in result.collect()} == expected


def test_query_plan_has_no_python_udf_or_shuffle(spark):
    fingerprints = spark.range(0).select(winnow(F.col("id").cast("string")))
    assert fingerprints.collect() == []
    assert "Python" not in get_query_plan(
        fingerprints
    ) and "Exchange" not in get_query_plan(fingerprints)
