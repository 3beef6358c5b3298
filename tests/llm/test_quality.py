"""Tests for quality counts against a brute-force reference, and for adaptive per-source thresholds."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditroll.llm import quality, quantile_sketch
from creditroll.llm.tables import DOCUMENTS_SCHEMA, read_labels
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    table,
)
from tests.support import collect_sorted_rows, get_test_data_dir


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    lengths = len(words), sum(map(len, words))
    return (
        *lengths,
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_counts_match_brute_force_reference(spark):
    rng = Random(1)
    alphabet = [*"ab|é🎬\u00a0\x1c", *" \n\t\r\x0b\x0c", " ", " ", "\n"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(400))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "a a a", "a a a a", generate_text(rng, 500_000)]
    verdicts = sorted(
        quality.evaluate_quality(create_documents_df(spark, texts)).collect()
    )
    assert [row[1:7] for row in verdicts] == list(map(counted, texts))
    assert not any(row.kept and row.base_failed for row in verdicts)


def test_merged_sketches_match_full_dataset_quantiles(spark):
    values = np.append(np.random.default_rng(1).lognormal(0, 3, 3_000), np.zeros(1_000))
    df = table(spark, "part long, value double", enumerate(values)).withColumn(
        "all", F.lit(1)
    )
    df = df.withColumn("part", F.col("part") % 7)
    quantiles = {"low": 0.1, "middle": 0.5, "high": 0.99}
    sketches = (
        quantile_sketch.build_sketches(df, keys, "value")
        for keys in (["all", "part"], ["all"])
    )
    merged, overall = (
        quantile_sketch.estimate_quantiles(sketch, ["all"], quantiles).first()
        for sketch in sketches
    )
    exact = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    assert merged == overall and merged[2:] == pytest.approx(
        exact, quantile_sketch.RELATIVE_ERROR
    )


def test_uses_source_thresholds_with_language_fallback(any_scale):
    def plain_text(seed):
        return generate_text(Random(seed), 60)

    def symbol_text(seed):
        return plain_text(seed).replace(" ", " $", 40)

    baseline = [(plain_text(n), "en", "news") for n in range(300)]
    baseline += [(symbol_text(n), "en", "shop") for n in range(60)]
    baseline += [(plain_text(n).upper(), None, None) for n in range(60)]
    outliers = [
        (symbol_text(0), "en", "news"),
        (symbol_text(0), "en", "tiny"),
        (plain_text(0).upper(), "xx", "tiny"),
    ]
    rows = [(doc_id, *row, None) for doc_id, row in enumerate(outliers + baseline)]
    verdicts = quality.evaluate_quality(table(any_scale, DOCUMENTS_SCHEMA, rows))
    failures = collect_by_doc_id(verdicts.filter("NOT kept"), "failed_signals")
    assert failures == {0: ["symbol_share"], 1: ["symbol_share"], 2: ["capital_share"]}


def test_handles_few_rows_duplicates_column_conflicts_and_empty_input(spark):
    docs = create_documents_df(
        spark, [generate_text(Random(1), 50)] * 2 + [None], ids=[1, 1, None]
    )
    docs_with_conflicts = docs.withColumns(
        dict.fromkeys(["kept", "scope", "n_words", "fields"], F.lit("x"))
    )
    verdicts = collect_sorted_rows(
        quality.evaluate_quality(docs_with_conflicts), "doc_id", "kept"
    )
    assert verdicts == [(1, True), (1, True), (None, False)]
    assert quality.evaluate_quality(create_documents_df(spark, [])).collect() == []


def test_verdicts_match_supplied_labels(spark):
    data_dir = get_test_data_dir("sf0.01")
    verdicts = quality.quality_verdicts(spark, data_dir).filter("NOT base_failed")
    pairs = collect_sorted_rows(
        verdicts.join(read_labels(spark, data_dir), "doc_id"), "quality", "kept"
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for true_label, predicted in pairs
                    if true_label == label
                ]
            )
            > 0.95
        )
