"""Quality rules with thresholds that adapt to each language and source.

Baselines vary: German words are long, and a forum has more symbols than a newspaper. Each signal is
therefore summarised in a quantile sketch per language and source, and a document fails only if it
lies far outside the interquartile range of its group. Unlike a fixed percentile cutoff, this
removes nothing from a clean source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.llm import quantile_sketch
from creditroll.llm.tables import read_documents, with_struct_fields
from creditroll.llm.text_counts import COUNT_COLUMNS, compute_text_counts
from creditroll.operators.joins import lookup_join
from creditroll.runtime.scratch import materialise

# Base rule: reject documents that are too short or too repetitive for any source.
BASE_FAILED_SQL = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
# Tukey's fence distance for extreme outliers, in interquartile ranges (IQR).
IQR_MULTIPLIER = 3.0
MIN_GROUP_DOCUMENTS = 50


@dataclass(frozen=True)
class QualitySignal:
    """A quality metric, defined as SQL over text counts, and the directions in which it can fail.

    `min_spread` is a lower bound on the IQR, since many signals are 0 for most documents and a
    single stray symbol must not make a document an outlier.
    """

    name: str
    sql: str
    min_spread: float
    fails_low: bool = False
    fails_high: bool = True


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars / n_words", 0.6, fails_low=True),
    QualitySignal("symbol_share", "n_symbols / word_chars", 0.01),
    QualitySignal(
        "letter_share", "n_letters / word_chars", 0.08, fails_low=True, fails_high=False
    ),
    QualitySignal("capital_share", "n_capitals / word_chars", 0.08),
    QualitySignal("repeated_line_share", "n_dup_lines / n_lines", 0.12),
    QualitySignal("repeated_word_share", "n_repeat_words / n_words", 0.12),
)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against its language and source thresholds; see `evaluate_quality`."""
    return evaluate_quality(read_documents(spark, data_dir))


def evaluate_quality(
    documents: DataFrame,
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return each row's `doc_id`, counts, `base_failed`, `kept` and `failed_signals`.

    Null or empty text has no words and fails the base rule. A null language or source is treated as
    a regular value, a signal equal to its threshold passes, and duplicate rows are each counted and
    evaluated. Other columns are ignored. Texts are read once and never shuffled.
    """
    counts = materialise(compute_document_stats(documents))
    thresholds_df = thresholds(
        sketch_signals(counts, signals), signals, iqr_multiplier, min_documents
    )
    return apply_thresholds(counts, materialise(thresholds_df), signals)


def compute_document_stats(documents: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `lang`, `source`, text counts and `base_failed` flag."""
    counts = with_struct_fields(
        documents.select("doc_id", "lang", "source", "text"),
        compute_text_counts("text"),
    )
    return counts.drop("text").withColumn("base_failed", F.expr(BASE_FAILED_SQL))


def sketch_signals(
    counts: DataFrame, signals: Sequence[QualitySignal] = QUALITY_SIGNALS
) -> DataFrame:
    """Build quantile sketches per language, source and signal from documents passing the base rule.

    Sketches are mergeable: the union of several batches' sketches is the sketch of the combined data.
    """
    passed_df = counts.filter("NOT base_failed")
    signal_map = F.create_map(
        *(part for s in signals for part in (F.lit(s.name), _signal_value(s)))
    )
    signals_df = passed_df.select(
        "lang", "source", F.explode(signal_map).alias("signal", "value")
    )
    return quantile_sketch.build_sketches(
        signals_df, ["lang", "source", "signal"], "value"
    )


def thresholds(
    sketches: DataFrame,
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Compute `limits`, a map from signal to its low and high thresholds, for each `scope`.

    Sketches are rolled up from source to language to the whole corpus. A scope with fewer than
    `min_documents` documents is omitted, so that it falls back to the next broader scope.
    """
    scoped_sketches = sketches.withColumn("scope", F.explode(F.array(*_scope_keys())))
    quartiles = quantile_sketch.estimate_quantiles(
        scoped_sketches, ["scope", "signal"], {"q1": 0.25, "q3": 0.75}
    )
    min_spreads = F.create_map(
        *(F.lit(part) for s in signals for part in (s.name, s.min_spread))
    )
    margin = iqr_multiplier * F.greatest(
        F.col("q3") - F.col("q1"), min_spreads[F.col("signal")]
    )
    bounds = F.struct(
        (F.col("q1") - margin).alias("low"), (F.col("q3") + margin).alias("high")
    )
    return (
        quartiles.filter(F.col("count") >= min_documents)
        .groupBy("scope")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("signal", bounds))).alias(
                "limits"
            )
        )
    )


def apply_thresholds(
    counts: DataFrame,
    thresholds_df: DataFrame,
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS,
) -> DataFrame:
    """Apply each document's most specific thresholds, or only the base rule if it has none."""
    joined_df = counts.withColumn("narrowest", F.lit(None))
    for scope in _scope_keys():
        join_keys = counts.select(scope.alias("scope"))
        joined_df = lookup_join(
            joined_df.withColumn("scope", scope),
            thresholds_df,
            "scope",
            "left",
            skew_of=join_keys,
        )
        joined_df = joined_df.withColumn(
            "narrowest", F.coalesce("narrowest", "limits")
        ).drop("limits")
    outlier_signals = F.array_compact(
        F.array(*(F.when(_is_outlier(s), s.name) for s in signals))
    )
    failed_signals = F.when(F.col("base_failed"), F.array()).otherwise(outlier_signals)
    passes_checks = ~F.col("base_failed") & (F.size("failed_signals") == 0)
    return joined_df.withColumn("failed_signals", failed_signals).select(
        "doc_id",
        *COUNT_COLUMNS[:5],
        "base_failed",
        passes_checks.alias("kept"),
        "failed_signals"
    )


def _scope_keys() -> list[Column]:
    """Return the scope keys from most to least specific: language and source, language, corpus."""
    return [
        F.to_json(F.array("lang", "source")),
        F.to_json(F.array("lang")),
        F.lit("[]"),
    ]


def _signal_value(signal: QualitySignal) -> Column:
    return F.expr(signal.sql).cast("double")


def _is_outlier(signal: QualitySignal) -> Column:
    value = _signal_value(signal)
    bounds = F.col("narrowest")[signal.name]
    too_low = F.lit(signal.fails_low) & (value < bounds["low"])
    return too_low | F.lit(signal.fails_high) & (value > bounds["high"])
