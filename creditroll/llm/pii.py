"""PII detection and redaction using gradient boosting over candidate spans.

Generators produce candidate spans, boosted trees score their format and context, and a per-kind
threshold on the calibrated probability selects them. The trees are fitted on a bounded sample and
compiled to a SQL expression, so detection is a single scan with no shuffle and no Python UDFs.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.llm.expressions import let, prefix_scan
from creditroll.llm.logistic import fit_calibration, sigmoid
from creditroll.llm.pii_candidates import (
    FEATURES,
    CANDIDATE_GENERATORS,
    PII_KINDS,
    find_candidate_spans,
)
from creditroll.llm.pii_examples import generate_synthetic_examples
from creditroll.llm.tables import read_documents, text_or_empty, unique_column_name
from creditroll.llm.trees import Tree, fit_boosted_trees

MAX_TRAINING_CANDIDATES = 50_000
NUM_TREES = 40
TREE_DEPTH = 5
LEARNING_RATE = 0.4
# Cost of a false negative (missed PII) relative to a false positive (unnecessary redaction).
FALSE_NEGATIVE_COST = 2.0

# Sorted by distance from 0.5, so that ties in cost go to the threshold closest to 0.5.
_THRESHOLDS = sorted(np.arange(1, 20) / 20, key=lambda threshold: abs(threshold - 0.5))
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees with their calibration parameters and per-kind probability thresholds."""

    trees: Sequence[Tree]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def probabilities(self, column: str) -> Column:
        """Return the calibrated probability of each candidate in an array column.

        The tree SQL is not nested in parentheses or structs. Spark's parser would look ahead to the
        end of each one and cache the lookahead state for the lifetime of the application.
        """
        features = [f"found.{feature}" for feature in FEATURES]
        margin_sql = " + ".join(tree.sql(features) for tree in self.trees)
        return F.transform(
            F.expr(f"transform({column}, found -> {margin_sql})"),
            lambda margin: 1 / (1 + F.exp(-(self.slope * margin + self.intercept))),
        )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document.

    The counts and `base_sha256` cover only base-rule spans, while `spans` also includes those added
    by the model. Spans are formatted as kind:start:end and sorted by kind, then start.
    """
    pii_df = find_pii(
        read_documents(spark, data_dir),
        fit_detector(generate_synthetic_examples(spark)),
    )
    base_spans = F.filter("spans", lambda span: span.is_base)

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    return pii_df.select(
        "doc_id",
        *(
            count_base_spans(rule.kind).alias(f"n_{rule.kind}")
            for rule in CANDIDATE_GENERATORS
            if rule.base
        ),
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def fit_detector(
    examples: DataFrame, max_candidates: int = MAX_TRAINING_CANDIDATES
) -> PiiDetector:
    """Fit a detector on texts and their labelled `spans`, each with `kind`, `start` and `end`.

    At most `max_candidates` candidates are sampled by hash. A quarter of them are held out from
    training to calibrate the scores and select the thresholds.
    """
    candidates = examples.select(
        "text", "spans", F.inline(find_candidate_spans(text_or_empty()))
    )
    match_condition = "span.kind = kind AND span.start = start AND span.end = end"
    is_pii = F.expr(f"exists(spans, span -> {match_condition}) IS TRUE")
    sample = (
        candidates.orderBy(F.xxhash64("text", "generator", "start"))
        .limit(max_candidates)
        .select("kind", is_pii.alias("is_true"), *FEATURES)
        .collect()
    )
    labels = np.array([row.is_true for row in sample], bool)
    if labels.all() or not labels.any():
        raise ValueError("The examples must give both true and false candidates")
    kinds = np.array([row.kind for row in sample])
    features = np.array([row[2:] for row in sample])
    is_holdout = np.arange(len(sample)) % 4 == 0
    trees = fit_boosted_trees(
        features[~is_holdout], labels[~is_holdout], NUM_TREES, TREE_DEPTH, LEARNING_RATE
    )
    margins = sum(tree.predict(features) for tree in trees)
    slope, intercept = fit_calibration(margins[is_holdout], labels[is_holdout])
    probabilities = sigmoid(slope * margins + intercept)
    kind_masks = (is_holdout & (kinds == kind) for kind in PII_KINDS)
    thresholds = (
        _select_min_cost_threshold(probabilities[mask], labels[mask])
        for mask in kind_masks
    )
    return PiiDetector(trees, slope, intercept, dict(zip(PII_KINDS, thresholds)))


def find_pii(
    documents: DataFrame, detector: PiiDetector, output_col: str = "spans"
) -> DataFrame:
    """Add or replace `output_col` with the PII spans detected in the full `text`, sorted by start.

    Each span has `kind`, `start` and exclusive `end` (in code points), `is_base` and `probability`.
    Base spans are always kept; other spans are dropped if contained in a selected span. Null or
    empty text has no spans. All rows are preserved, including duplicates, as are other columns.
    """

    def build_span(candidate: Column, probability: Column) -> Column:
        fields = (
            candidate[name].alias(name) for name in ("kind", "start", "end", "is_base")
        )
        return F.struct(*fields, probability.alias("probability"))

    candidates_col = unique_column_name(documents, "candidates")
    scored_spans = F.zip_with(
        candidates_col, detector.probabilities(candidates_col), build_span
    )
    thresholds = F.create_map(
        *(F.lit(part) for entry in detector.thresholds.items() for part in entry)
    )
    selected_spans = F.filter(
        scored_spans,
        lambda span: span.is_base | (span.probability >= thresholds[span.kind]),
    )
    candidates_df = documents.withColumn(
        candidates_col, find_candidate_spans(text_or_empty())
    )
    return candidates_df.withColumn(
        output_col, _drop_contained_spans(selected_spans)
    ).drop(candidates_col)


def redact_pii(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace the spans from `find_pii` with tags such as <EMAIL>, and add or replace `n_chars`.

    Overlapping spans are fully redacted. Text without spans, including null text, is unchanged.
    """
    spans_col = unique_column_name(documents, "spans")
    redacted_text = let(
        F.col(spans_col), lambda spans: _redact_spans(F.col("text"), spans)
    )
    return (
        find_pii(documents, detector, spans_col)
        .withColumn("text", redacted_text)
        .withColumn("n_chars", F.length("text").cast("bigint"))
        .drop(spans_col)
    )


def _select_min_cost_threshold(probabilities: np.ndarray, labels: np.ndarray) -> float:
    def compute_cost(threshold: float) -> float:
        predictions = probabilities >= threshold
        return (
            FALSE_NEGATIVE_COST * (labels & ~predictions).sum()
            + (predictions & ~labels).sum()
        )

    return float(min(_THRESHOLDS, key=compute_cost))


def _running_max_end(spans: Column) -> Column:
    """Return the maximum `end` preceding each sorted span, followed by the overall maximum."""
    return F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)


def _drop_contained_spans(spans: Column) -> Column:
    def add_sort_key(span: Column) -> Column:
        sort_key = (span.start, -span.end, ~span.is_base, -span.probability)
        return F.struct(F.struct(*sort_key).alias("order"), span.alias("span"))

    def filter_spans(sorted_spans: Column) -> Column:
        return let(
            _running_max_end(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans, lambda span, i: span.is_base | (span.end > max_ends[i])
            ),
        )

    return let(F.sort_array(F.transform(spans, add_sort_key))["span"], filter_spans)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags, slicing fixed-width UTF-32 to avoid scanning up to each offset."""

    def replace_spans(utf32: Column, max_ends: Column) -> Column:
        def decode_slice(start: Column, num_bytes: Column) -> Column:
            byte_slice = F.substring(utf32, 4 * start + 1, num_bytes)
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            gap = decode_slice(max_ends[i], 4 * (span.start - max_ends[i]))
            tag = F.format_string("<%s>", F.upper(span.kind))
            return F.when(span.end > max_ends[i], F.concat(gap, tag))

        suffix = decode_slice(F.element_at(max_ends, -1), F.length(utf32))
        return F.concat_ws("", F.transform(spans, redact_segment), suffix)

    redacted_text = let(
        F.encode(text_or_empty(text), "UTF-32"),
        lambda utf32: let(
            _running_max_end(spans), lambda max_ends: replace_spans(utf32, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted_text).otherwise(text)


def _format_spans(spans: Column) -> Column:
    def format_with_sort_key(span: Column) -> Column:
        sort_key = F.struct(
            F.array_position(F.lit(list(PII_KINDS)), span.kind), span.start, span.end
        )
        formatted = F.concat_ws(":", span.kind, span.start, span.end)
        return F.struct(sort_key.alias("order"), formatted.alias("written"))

    return F.array_join(
        F.sort_array(F.transform(spans, format_with_sort_key))["written"], ","
    )
