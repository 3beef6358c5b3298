"""Score text for toxicity after reversing the obfuscation used to evade word blocklists.

Deobfuscation uses a character n-gram model built from all documents. The classifier is a logistic
regression on character n-grams of the deobfuscated words, fitted on a bounded sample of labelled
documents. Its weights are constrained to be non-negative, so benign words never offset toxic ones.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass, field
from uuid import UUID, uuid4

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.llm.arrow_tasks import apply_arrow_udf, get_worker_resource
from creditroll.llm.character_model import count_char_ngrams
from creditroll.llm.deobfuscation import Deobfuscator
from creditroll.llm.logistic import fit_non_negative, sigmoid
from creditroll.llm.tables import read_documents, read_labels, text_or_empty
from creditroll.runtime.scratch import materialise_with_metrics, scratch_scope
from creditroll.runtime.sizing import repartition_for_compute

EXAMPLES_PER_CLASS = 4_000
TOXICITY_THRESHOLD = 0.5
NGRAM_LENGTHS = range(4, 8)
MAX_NGRAMS = 1_024

# Matches are increasingly downweighted beyond this word count, as they may occur by chance.
_TYPICAL_WORD_COUNT = 200
# N-grams scoring below this (in nats) may be spurious, so they are regularised more strongly.
_STRONG_EVIDENCE_SCORE = 30.0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, training only on labels outside the `held_out` split."""
    documents = read_documents(spark, data_dir)
    model = fit_toxicity(documents, read_training_labels(spark, data_dir))
    scored_df = documents.select(
        "doc_id", is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def is_held_out() -> Column:
    """Return a predicate selecting the 20% of documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labels(spark, data_dir).filter(~is_held_out())


@dataclass(frozen=True)
class SpellingNormaliser:
    """Deobfuscates text using character n-gram counts from a corpus."""

    spelling_counts: Broadcast
    key: UUID = field(default_factory=uuid4)

    def restore(self, text: Column | str) -> Column:
        """Deobfuscate the full text to its most likely lower-case words; null becomes empty."""
        return apply_arrow_udf(self.restore_all, "string", text_or_empty(text))

    def restore_all(self, texts: pa.Array) -> pa.Array:
        deobfuscator = get_worker_resource(
            self.key, lambda: Deobfuscator(self.spelling_counts.value)
        )
        return deobfuscator.restore_all(texts)


@dataclass(frozen=True)
class NgramFeaturiser:
    """Extracts n-gram features from deobfuscated text. Spaces in n-grams mark word boundaries."""

    grams: Sequence[str]

    def features(self, restored_texts: pa.Array) -> np.ndarray:
        """Return one row per text of log-scaled, length-normalised n-gram counts."""
        automaton = ahocorasick.Automaton()
        for index, ngram in enumerate(self.grams):
            automaton.add_word(ngram, index)
        automaton.make_automaton()
        features = np.zeros((len(restored_texts), len(self.grams)), np.float32)
        for row, text in zip(features, restored_texts.to_pylist()):
            if matches := [index for _, index in automaton.iter(f" {text} ")]:
                length_norm = (1 + (text.count(" ") + 1) / _TYPICAL_WORD_COUNT) ** -0.25
                row[:] = (
                    np.log1p(np.bincount(matches, minlength=len(row))) * length_norm
                )
        return features

    def packed_features(self, restored_texts: pa.Array) -> pa.Array:
        """Return the `features` rows as float16, compressed because they are very sparse."""
        return pa.array(
            [
                zlib.compress(row)
                for row in self.features(restored_texts).astype(np.float16)
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    restorer: SpellingNormaliser
    counter: NgramFeaturiser
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic; null and empty texts score lowest.

        The score depends only on the text. A model with no features returns 0.
        """
        if not self.counter.grams:
            return F.lit(0.0)
        return apply_arrow_udf(self._score_all, "double", text_or_empty(text))

    def without_toxic(
        self, documents: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below `threshold`, unchanged and including duplicates."""
        return documents.filter(self.score("text") < threshold)

    def _score_all(self, texts: pa.Array) -> pa.Array:
        features = self.counter.features(self.restorer.restore_all(texts))
        return pa.array(sigmoid((features * self.weights).sum(axis=1) + self.bias))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_class: int = EXAMPLES_PER_CLASS,
) -> ToxicityModel:
    """Fit the spelling model on all documents and the classifier on `labels` (`doc_id`, `toxic`).

    Up to `examples_per_class` documents are sampled from each class by hash. Null labels are
    ignored. Labels are deduplicated by doc_id, and a document is toxic if any of its labels is.
    Returns a model with no features unless both classes have examples.
    """
    normaliser = SpellingNormaliser(
        documents.sparkSession.sparkContext.broadcast(count_char_ngrams(documents))
    )
    sample_df = _sample_labelled_documents(documents, labels, examples_per_class)
    with scratch_scope():
        examples, class_counts = materialise_with_metrics(
            sample_df.select(
                "doc_id", "toxic", normaliser.restore("text").alias("restored")
            ),
            toxic="count_if(toxic)",
            clean="count_if(NOT toxic)",
        )
        ngram_scores = (
            _select_discriminative_ngrams(examples, **class_counts)
            if all(class_counts.values())
            else {}
        )
        featuriser = NgramFeaturiser(list(ngram_scores))
        if not ngram_scores:
            return ToxicityModel(normaliser, featuriser, np.zeros(0), 0.0)
        packed_features = apply_arrow_udf(
            featuriser.packed_features, "binary", F.col("restored")
        )
        rows = sorted(
            examples.select(
                "doc_id", "toxic", packed_features.alias("features")
            ).collect()
        )
    feature_scales = np.minimum(
        list(ngram_scores.values()), _STRONG_EVIDENCE_SCORE, dtype=np.float32
    )
    feature_scales /= feature_scales.max()
    design_matrix = np.ones((len(rows), len(feature_scales) + 1), np.float32)
    for features, row in zip(design_matrix[:, :-1], rows):
        features[:] = (
            np.frombuffer(zlib.decompress(row.features), np.float16) * feature_scales
        )
    weights, bias = fit_non_negative(
        design_matrix, np.array([row.toxic for row in rows])
    )
    nonzero_indices = np.flatnonzero(weights)
    ngrams = [featuriser.grams[index] for index in nonzero_indices]
    return ToxicityModel(
        normaliser,
        NgramFeaturiser(ngrams),
        (weights * feature_scales)[nonzero_indices],
        bias,
    )


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, examples_per_class: int
) -> DataFrame:
    deduplicated_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    toxic_df, clean_df = (
        deduplicated_labels.filter(condition)
        .orderBy(F.xxhash64("doc_id"))
        .limit(examples_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    labelled_df = documents.select("doc_id", "text").join(
        F.broadcast(toxic_df.union(clean_df)), "doc_id"
    )
    return repartition_for_compute(
        labelled_df.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )


def _select_discriminative_ngrams(
    examples: DataFrame, toxic: int, clean: int
) -> dict[str, float]:
    """Map the n-grams most overrepresented in toxic examples to their log-likelihood ratios."""
    padded_text = F.format_string(
        " %s ", F.array_join(F.array_distinct(F.split("restored", " ")), " ")
    )
    patterns = (F.lit(f"(?=(.[^ ]{{{length - 2}}}.))") for length in NGRAM_LENGTHS)
    ngrams = F.array_distinct(
        F.concat(*(F.regexp_extract_all(padded_text, pattern) for pattern in patterns))
    )
    ratio = F.expr(f"(in_toxic / {toxic}) / ((in_clean + 1) / {clean + 1})")
    candidates_df = (
        examples.select("toxic", F.explode(ngrams).alias("gram"))
        .groupBy("gram")
        .agg(
            F.count_if("toxic").alias("in_toxic"),
            F.count_if(~F.col("toxic")).alias("in_clean"),
        )
        .filter((F.col("in_toxic") >= min(toxic, 2)) & (ratio > 1))
        .select(
            "gram",
            (F.col("in_toxic") * (F.log(ratio) - 1 + 1 / ratio)).alias("evidence"),
        )
    )
    return dict(candidates_df.orderBy(F.desc("evidence"), "gram").take(MAX_NGRAMS))
