"""Predict a title's rating with ridge regression on type, genres, runtime, votes and crew."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.learning.splits import split
from creditroll.operators.joins import lookup_join
from creditroll.plans.catalog import views
from creditroll.runtime.scratch import materialise, materialise_with_metrics
from creditroll.runtime.session import run_concurrently
from creditroll.sources.tables import Catalog, read_catalog
from creditroll.sources.targets import ParquetTarget, open_parquet_target

LOWEST_RATING, HIGHEST_RATING = 1.0, 10.0
# Smooth each person's mean rating as if it also included this many average titles.
PRIOR_TITLES = 3
# Types and genres are hashed into this many features.
TAG_FEATURES = 512

_MIDDLE_RATING = (LOWEST_RATING + HIGHEST_RATING) / 2
_NUMERIC_FEATURES = {
    "log_votes": "log1p(greatest(num_votes, 0))",
    "log_runtime": "log1p(greatest(runtime_minutes, 0))",
    "lacks_runtime": "double(runtime_minutes IS NULL)",
    "crew_rating": "coalesce(crew_rating, 0)",
    "crew_trust": "coalesce(crew_trust, 0)",
}


@dataclass(frozen=True)
class RatingModel:
    """A fitted regression pipeline, with the count and sum of training ratings per person."""

    regression: PipelineModel
    track_records: DataFrame

    def save(self, path: str) -> None:
        self.regression.write().overwrite().save(f"{path}/regression")
        ParquetTarget(self.track_records.sparkSession, path).overwrite(
            "track_records", self.track_records
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatingModel":
        person_ratings = ParquetTarget(spark, path).read("track_records")
        return cls(PipelineModel.load(f"{path}/regression"), person_ratings)

    def predict(self, catalog: Catalog) -> DataFrame:
        """Return the contents with a `predicted_rating`. Intended for titles not seen in training."""
        titles = catalog["contents"].withColumn("label", F.lit(None).cast("double"))
        return self.apply(_build_features(catalog, titles, self.track_records))

    def apply(self, features: DataFrame) -> DataFrame:
        prediction = F.round("prediction", 4)
        clamped = F.least(
            F.lit(HIGHEST_RATING), F.greatest(F.lit(LOWEST_RATING), prediction)
        )
        return self.regression.transform(features).withColumn(
            "predicted_rating", clamped
        )


def predict_title_rating(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a rating model, predict every title's rating and evaluate on held-out titles.

    Titles whose key ends in 0 or 5 are held out as `test`. The predictions are most useful for
    `unrated` titles. `rating_evaluation` compares the RMSE with a baseline that predicts the mean.
    """
    catalog = read_catalog(spark, data_dir)
    titles = _get_labelled_titles(catalog)
    person_ratings = materialise(_aggregate_person_ratings(catalog, titles))
    features, metrics = materialise_with_metrics(
        _build_features(catalog, titles, person_ratings),
        examples="count(label)",
        mean="avg(label)",
    )
    if metrics["examples"]:
        examples = features.filter("label IS NOT NULL")
        baseline = metrics["mean"]
    else:
        examples = _create_fallback_example(spark)
        baseline = _MIDDLE_RATING
    model = RatingModel(_build_regression_pipeline().fit(examples), person_ratings)

    output = open_parquet_target(spark, output_dir)
    scored = model.apply(features).select(
        "tconst", "split", "average_rating", "predicted_rating"
    )
    predictions, _ = run_concurrently(
        spark,
        lambda: output.overwrite("rating_predictions", scored),
        lambda: model.save(f"{output.path}/rating_model"),
    )
    output.overwrite("rating_evaluation", _evaluate_predictions(predictions, baseline))
    return predictions


def _get_labelled_titles(catalog: Catalog) -> DataFrame:
    """Return the contents with their `split` and `label`, which is null outside the training set."""
    return (
        catalog["contents"]
        .drop("primary_title", "original_title")
        .withColumn("split", split(F.isnotnull("average_rating"), "unrated"))
        .withColumn("label", F.when(F.col("split") == "train", F.col("average_rating")))
    )


def _get_labelled_credits(catalog: Catalog, titles: DataFrame) -> DataFrame:
    credits = catalog["person_content"].select("person_id", "content_id")
    return views.join_contents(catalog, credits, titles.select("content_id", "label"))


def _aggregate_person_ratings(catalog: Catalog, titles: DataFrame) -> DataFrame:
    return (
        _get_labelled_credits(catalog, titles.filter("label IS NOT NULL"))
        .groupBy("person_id")
        .agg(F.count("*").alias("rated"), F.sum("label").alias("rating_sum"))
    )


def _build_features(
    catalog: Catalog, titles: DataFrame, person_ratings: DataFrame
) -> DataFrame:
    """Build title features, using leave-one-out crew ratings to avoid target leakage."""
    other_title_count = F.expr("rated - nvl2(label, 1, 0)")
    centred_sum = (
        F.expr("rating_sum - coalesce(label, 0)") - other_title_count * _MIDDLE_RATING
    )
    credits = _get_labelled_credits(catalog, titles)
    crew_features = (
        lookup_join(
            credits,
            person_ratings,
            "person_id",
            "left",
            skew_of=catalog["person_content"],
        )
        .fillna(0, ["rated", "rating_sum"])
        .groupBy("content_id")
        .agg(
            F.avg(centred_sum / (other_title_count + PRIOR_TITLES)).alias(
                "crew_rating"
            ),
            F.avg(other_title_count / (other_title_count + PRIOR_TITLES)).alias(
                "crew_trust"
            ),
        )
    )
    genre_tag = F.expr(f"concat('genre:', pmod(genre_id, {TAG_FEATURES}))")
    genres = catalog["content_genre"].groupBy("content_id")
    genres = genres.agg(F.collect_set(genre_tag).alias("tags"))
    return (
        titles.join(crew_features, "content_id", "left")
        .join(genres, "content_id", "left")
        .withColumn(
            "tags", F.expr("array_append(coalesce(tags, array()), 'type:' || type)")
        )
        .withColumns(
            {name: F.expr(expression) for name, expression in _NUMERIC_FEATURES.items()}
        )
    )


def _build_regression_pipeline() -> Pipeline:
    """Build the pipeline, with few enough features for the single-pass normal equation solver."""
    return Pipeline(
        stages=[
            HashingTF(
                inputCol="tags", outputCol="tag_vector", numFeatures=TAG_FEATURES
            ),
            VectorAssembler(
                inputCols=["tag_vector", *_NUMERIC_FEATURES], outputCol="features"
            ),
            LinearRegression(solver="normal", regParam=0.001),
        ]
    )


def _create_fallback_example(spark: SparkSession) -> DataFrame:
    """Create a single row for fitting a constant model when there is no training data."""
    zeros = (F.lit(0.0).alias(name) for name in _NUMERIC_FEATURES)
    label = F.lit(_MIDDLE_RATING).alias("label")
    tags = F.lit([""]).alias("tags")
    return spark.range(1).select(label, tags, *zeros)


def _evaluate_predictions(predictions: DataFrame, baseline: float) -> DataFrame:
    def rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg((prediction - F.col("average_rating")) ** 2))

    return predictions.filter("split = 'test'").agg(
        F.count("*").alias("test_rows"),
        rmse(F.col("predicted_rating")).alias("rmse"),
        rmse(F.lit(baseline)).alias("baseline_rmse"),
    )
