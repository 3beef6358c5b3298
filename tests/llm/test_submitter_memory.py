"""Tests for driver JVM memory retained by the corpus operators."""

import logging
from random import Random

from creditroll.llm import pii
from creditroll.llm.pii_candidates import FEATURES, PII_KINDS
from creditroll.llm.trees import Leaf, Split
from creditroll.runtime.scratch import materialise_and_clean_up
from tests.llm.corpus import create_documents_df


def get_used_heap_mb(spark):
    spark._jvm.System.gc()
    runtime = spark._jvm.Runtime.getRuntime()
    return (runtime.totalMemory() - runtime.freeMemory()) / 2**20


def test_planning_large_detector_retains_little_heap(spark):
    rng = Random(1)
    docs = create_documents_df(spark, ["text"])

    def generate_tree(depth):
        if depth == 0 or rng.random() < 0.1:
            return Leaf(rng.uniform(-1, 1))
        children = generate_tree(depth - 1), generate_tree(depth - 1)
        return Split(rng.randrange(len(FEATURES)), rng.random(), *children)

    def build_plan(num_trees):
        trees = [generate_tree(5) for _ in range(num_trees)]
        pii.find_pii(
            docs, pii.PiiDetector(trees, 1.0, 0.0, dict.fromkeys(PII_KINDS, 0.5))
        )

    build_plan(1)
    baseline_mb = get_used_heap_mb(spark)
    build_plan(100)
    assert get_used_heap_mb(spark) - baseline_mb < 25


def test_freed_memory_is_released_after_materialisation(spark, caplog):
    with caplog.at_level(logging.DEBUG, "creditroll.runtime.session"):
        assert materialise_and_clean_up(lambda: spark.range(3)).count() == 3
    assert caplog.text.count("Returning freed memory") == 1
