"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the
previous stage's full output. Every stage except the last preserves its input columns. Handling of
null or empty text, duplicate rows and empty tables is defined by each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll import cli
from creditroll.llm.line_dedup import remove_repeated_lines
from creditroll.llm.near_dedup import drop_near_duplicates
from creditroll.llm.packing import pack_documents
from creditroll.llm.pii import fit_detector, redact_pii
from creditroll.llm.pii_examples import generate_synthetic_examples
from creditroll.llm.tables import read_documents, unique_column_name
from creditroll.llm.toxicity import fit_toxicity, read_training_labels
from creditroll.runtime import files
from creditroll.runtime.scratch import resolve_output_dir, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled corpus in `sf_dir`."""
    model = fit_toxicity(
        read_documents(spark, sf_dir), read_training_labels(spark, sf_dir)
    )
    return model.without_toxic(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate groups of lines, keeping the first, and drop documents emptied as a result."""
    removed_count_col = unique_column_name(docs, "n_removed_lines")
    deduped = remove_repeated_lines(docs, count_column=removed_count_col)
    return deduped.filter(
        (F.col(removed_count_col) == 0) | F.col("text").rlike(r"\S")
    ).drop(removed_count_col)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest `doc_id` in each group of near duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags without dropping any documents."""
    return redact_pii(docs, fit_detector(generate_synthetic_examples(spark)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training sequences, returning one row per document chunk."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packing plan.

    Each stage's output is written as Parquet to `output_dir/<stage name>` and read back, so `pii`
    holds the final text. An interrupted run resumes after the last completed stage.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if not files.exists(spark, f"{base_dir}/{name}"):
            staging_dir = files.UniquePath(spark, base_dir, "_pending")
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
            staging_dir.reveal_as(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    cli.main(topics={"Pipeline": [run]})
