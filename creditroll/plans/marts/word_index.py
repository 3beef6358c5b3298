"""An inverted index for searching titles by primary or alternative name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.functions import text
from creditroll.operators.joins import lookup_join
from creditroll.operators.keyed import deterministic_max_by
from creditroll.operators.ordering import take_top_n
from creditroll.sources.tables import Catalog, read_catalog
from creditroll.sources.targets import open_parquet_target

INDEX_TABLE = "title_words"


def build_postings(catalog: Catalog) -> DataFrame:
    """Return one row per lower-cased `word` and `tconst`, with `in_primary` and `num_votes`."""
    contents_df = catalog["contents"]
    names_df = contents_df.selectExpr(
        "content_id", "primary_title AS name", "true AS in_primary"
    ).union(catalog["titles"].selectExpr("content_id", "name", "false"))
    tokens_df = (
        names_df.withColumn("word", F.explode(text.words("name")))
        .groupBy("content_id", text.lower_case("word").alias("word"))
        .agg(F.bool_or("in_primary").alias("in_primary"))
    )
    titles_df = contents_df.select("content_id", "tconst", "num_votes")
    postings_df = lookup_join(
        tokens_df, titles_df, "content_id", skew_of=catalog["titles"]
    )
    return postings_df.select("word", "tconst", "in_primary", "num_votes")


def title_word_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the inverted index and return each word's title counts and most voted title.

    Each file is sorted by word, so searches can skip Parquet pages that cannot contain a match.
    """
    index_df = build_postings(read_catalog(spark, data_dir)).sortWithinPartitions(
        "word"
    )
    written_df = open_parquet_target(spark, output_dir).overwrite(INDEX_TABLE, index_df)
    return written_df.groupBy("word").agg(
        F.count("*").alias("contents"),
        F.count_if("in_primary").alias("primary_contents"),
        deterministic_max_by("tconst", "num_votes").alias("top_tconst"),
    )


def search_titles(
    spark: SparkSession, index_dir: str, phrase: str, limit: int = 20
) -> DataFrame:
    """Search a stored index for the most voted titles whose names contain all words in `phrase`."""
    # Tokenise the phrase in Spark so that it is tokenised exactly as the index was.
    tokens_expr = F.array_distinct(
        F.transform(text.words(F.lit(phrase)), text.lower_case)
    )
    (query_tokens,) = spark.range(1).select(tokens_expr).first()
    matches_df = (
        open_parquet_target(spark, index_dir)
        .read(INDEX_TABLE)
        .filter(F.col("word").isin(query_tokens))
        .groupBy("tconst", "num_votes")
        .count()
        .filter(F.col("count") == len(query_tokens))
    )
    return take_top_n(matches_df.drop("count"), [F.desc("num_votes"), "tconst"], limit)
