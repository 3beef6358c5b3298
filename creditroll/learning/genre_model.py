"""Predict a title's genre from the words in its name and from its crew.

Each word and each person is a feature (the `clue` column). A genre's score is its prior, its share
of all titles, plus the amount by which its share of each feature's titles exceeds that prior. The
model is stored as a table, because it has rows for every person and would not fit in one vector.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.functions import text
from creditroll.learning.splits import split
from creditroll.operators.joins import lookup_join
from creditroll.operators.keyed import deterministic_max_by
from creditroll.plans.catalog import views
from creditroll.runtime.scratch import materialise, materialise_with_metrics
from creditroll.runtime.session import run_concurrently
from creditroll.sources.tables import Catalog, read_catalog
from creditroll.sources.targets import ParquetTarget, open_parquet_target

# Smooth each feature's weights as if it had also appeared in this many average titles.
PRIOR_TITLES = 4
# Smaller weights are pruned as noise, which also removes common words from the model.
MIN_WEIGHT = 0.05


@dataclass(frozen=True)
class GenreModel:
    """Genre classifier with `priors` (share of titles per genre) and `weights` per feature and genre."""

    priors: DataFrame
    weights: DataFrame

    @classmethod
    def train(
        cls, examples: DataFrame, num_examples: int, features: DataFrame, path: str
    ) -> "GenreModel":
        """Train on `num_examples` rows of `content_id` and `genres`, and save the model to `path`."""
        by_genre = examples.select(F.explode("genres").alias("genre")).groupBy("genre")
        target = ParquetTarget(examples.sparkSession, path)
        priors = target.overwrite(
            "priors", by_genre.agg((F.count("*") / num_examples).alias("prior"))
        )
        # Count only the first genre towards `titles`, so each title counts once per feature.
        cooccurrences = materialise(
            lookup_join(features, examples.select("content_id", "genres"), "content_id")
            .selectExpr("clue", "posexplode(genres) AS (place, genre)")
            .groupBy("clue", "genre")
            .agg(F.expr("count(*) AS hits"), F.expr("count_if(place = 0) AS titles"))
        )
        totals = cooccurrences.groupBy("clue").agg(F.sum("titles").alias("titles"))
        weight = F.expr(f"(hits - titles * prior) / (titles + {PRIOR_TITLES})")
        weights = (
            lookup_join(
                cooccurrences.drop("titles").join(totals, "clue"), priors, "genre"
            )
            .select("clue", "genre", weight.alias("weight"))
            .filter(F.col("weight") >= MIN_WEIGHT)
        )
        return cls(priors, target.overwrite("weights", weights))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GenreModel":
        target = ParquetTarget(spark, path)
        return cls(target.read("priors"), target.read("weights"))

    @cached_property
    def commonest_genre(self) -> str | None:
        return self.priors.agg(deterministic_max_by("genre", "prior")).first()[0]

    def predict(self, titles: DataFrame, features: DataFrame) -> DataFrame:
        """Add `predicted_genre`, using the most common genre for titles with no known features."""
        grouped_weights = lookup_join(features, self.weights, "clue").groupBy(
            "content_id", "genre"
        )
        # Round scores to nine decimals so that summation order cannot affect the result.
        top_genre = deterministic_max_by("genre", "round(prior + weight, 9)")
        predictions = (
            lookup_join(
                grouped_weights.agg(F.sum("weight").alias("weight")),
                self.priors,
                "genre",
            )
            .groupBy("content_id")
            .agg(top_genre.alias("predicted_genre"))
        )
        fallback = F.lit(self.commonest_genre)
        return titles.join(predictions, "content_id", "left").withColumn(
            "predicted_genre", F.coalesce("predicted_genre", fallback)
        )


def extract_title_features(catalog: Catalog) -> DataFrame:
    """Return `content_id` and a hashed feature (`clue`) for each distinct title word and each credit."""
    words = F.array_distinct(text.words(text.lower_case("primary_title")))
    return (
        catalog["contents"]
        .select("content_id", F.explode(words).alias("word"))
        .selectExpr("content_id", "xxhash64('word', word) AS clue")
        .union(
            catalog["person_content"].selectExpr(
                "content_id", "xxhash64('person', person_id)"
            )
        )
    )


def predict_title_genre(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a genre model, predict every title's genre and evaluate on held-out titles.

    Titles whose key ends in 0 or 5 are held out as `test`. The predictions are most useful for
    `unlabelled` titles. `genre_evaluation` compares the hit rate with a most-common-genre baseline.
    """
    catalog = read_catalog(spark, data_dir)
    output = open_parquet_target(spark, output_dir)
    titles = (
        catalog["contents"]
        .select("content_id", "tconst")
        .join(views.collect_genre_lists(catalog), "content_id", "left")
        .withColumn("split", split(F.col("genres").isNotNull(), "unlabelled"))
    )
    (titles, metrics), features = run_concurrently(
        spark,
        lambda: materialise_with_metrics(titles, examples="count_if(split = 'train')"),
        lambda: materialise(extract_title_features(catalog)),
    )
    examples = titles.filter("split = 'train'")
    model = GenreModel.train(
        examples, metrics["examples"], features, f"{output.path}/genre_model"
    )

    predictions = output.overwrite("genre_predictions", model.predict(titles, features))
    output.overwrite(
        "genre_evaluation", _evaluate_predictions(predictions, model.commonest_genre)
    )
    return predictions.select("tconst", "split", "predicted_genre")


def _evaluate_predictions(predictions: DataFrame, baseline: str | None) -> DataFrame:
    def hit_rate(prediction: Column) -> Column:
        return F.avg(F.array_contains("genres", prediction).cast("int"))

    return predictions.filter("split = 'test'").agg(
        F.count("*").alias("test_rows"),
        hit_rate(F.col("predicted_genre")).alias("hit_rate"),
        hit_rate(F.lit(baseline).cast("string")).alias("baseline_hit_rate"),
    )
