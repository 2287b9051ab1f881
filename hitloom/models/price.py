"""Predict a request's price from its browser family and position."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.functions.browsers import case_by_family
from hitloom.functions.geo import clamped_position
from hitloom.models.holdout import train_test_split
from hitloom.models.saving import JsonModelMixin
from hitloom.sources.datasets import write_parquet

# L2 penalty added to the variances of latitude and longitude, in square degrees. It keeps the
# slopes near zero when all training requests come from one location.
_RIDGE = 1.0


@dataclass(frozen=True)
class PriceModel(JsonModelMixin):
    """A linear model with one intercept per family, and slopes for latitude and longitude."""

    intercepts: dict[str, float]
    unseen_intercept: float
    latitude_slope: float
    longitude_slope: float

    @classmethod
    def fit(cls, training: DataFrame) -> "PriceModel":
        """Fit a ridge regression from per-family means and covariances, in a single pass."""
        variables = (*clamped_position(), F.col("price"))
        covariances = (
            F.array(*(F.covar_pop(a, b) for b in variables)) for a in variables[:2]
        )
        moments = training.groupBy("family").agg(
            F.count("*"), F.array(*map(F.avg, variables)), F.array(*covariances)
        )
        family_stats = sorted(moments.collect())
        if not family_stats:
            return cls({}, 0.0, 0.0, 0.0)
        names, counts, means, covariances = zip(*family_stats)
        pooled_cov = np.average(covariances, axis=0, weights=counts)
        slopes = np.linalg.solve(
            pooled_cov[:, :2] + _RIDGE * np.eye(2), pooled_cov[:, 2]
        )
        intercepts = np.array(means) @ np.append(-slopes, 1.0)
        mean_intercept = float(np.average(intercepts, weights=counts))
        return cls(
            dict(zip(names, intercepts.tolist())), mean_intercept, *slopes.tolist()
        )

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add ``predicted_price``. Families unseen in training use the weighted mean intercept."""
        latitude, longitude = clamped_position()
        intercept = case_by_family(
            F.col("family"),
            lambda family: self.intercepts.get(family.name, self.unseen_intercept),
        )
        price = (
            intercept
            + latitude * self.latitude_slope
            + longitude * self.longitude_slope
        )
        return requests.withColumn("predicted_price", price)


def train_and_evaluate(requests: DataFrame, output: str) -> DataFrame:
    """Fit a model and return its predictions for the test set.

    Writes ``model.json``, the ``predictions`` and their RMSE per family (``errors``) to the new
    directory ``output``. The row with a null family holds the overall RMSE.
    """
    train_df, test_df = train_test_split(requests)
    model = PriceModel.fit(train_df)
    model.save(requests.sparkSession, f"{output}/model.json")

    scored = model.predict(test_df).select("uuid", "family", "price", "predicted_price")
    predictions = write_parquet(scored, f"{output}/predictions")
    rmse = F.sqrt(F.avg((F.col("price") - F.col("predicted_price")) ** 2)).alias("rmse")
    errors = predictions.rollup("family").agg(F.count("*").alias("count"), rmse)
    write_parquet(errors, f"{output}/errors")
    return predictions
