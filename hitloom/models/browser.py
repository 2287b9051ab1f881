"""Predict a request's browser family from its price and position."""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitloom.functions.browsers import FAMILY_NAMES, OTHER, case_by_family
from hitloom.functions.geo import clamped_position
from hitloom.models.holdout import train_test_split
from hitloom.sources.datasets import write_parquet
from hitloom.sources.scratch import checkpoint_dataframe

_log = logging.getLogger(__name__)

_FEATURES = ("price_step", "latitude_step", "longitude_step")
# This metadata saves MLlib a scan of the data to infer the number of classes and features.
_LABEL_METADATA = {"ml_attr": {"type": "nominal", "vals": list(FAMILY_NAMES)}}
_FEATURE_METADATA = {"ml_attr": {"num_attrs": len(_FEATURES)}}
_GRID_PARTITIONS = 4


@dataclass(frozen=True)
class BrowserModel:
    """A decision tree over binned price (2%), latitude (5 degrees) and longitude (30 degrees)."""

    tree: DecisionTreeClassificationModel

    @classmethod
    def fit(cls, training: DataFrame, seed: int = 0) -> "BrowserModel":
        """Train a classifier for ``family`` on ``price``, ``latitude`` and ``longitude``.

        Tree training scans its input once per level, so the examples are first counted per feature
        bin in a single pass, and the tree is fitted on that weighted grid. The grid is partitioned
        and sorted deterministically, so the model does not depend on input order or partitioning.
        """
        label = case_by_family(
            F.col("family"), lambda family: FAMILY_NAMES.index(family.name)
        )
        counts = training.groupBy(*_steps(), label.alias("label")).count()
        grid = checkpoint_dataframe(
            counts.repartition(_GRID_PARTITIONS, *_FEATURES).sortWithinPartitions(
                *counts.columns
            )
        )
        if grid.isEmpty():
            _log.warning(
                "without training requests, the model always predicts %r", OTHER.name
            )
            placeholder_row = (0, 0, 0, FAMILY_NAMES.index(OTHER.name), 1)
            grid = training.sparkSession.createDataFrame([placeholder_row], grid.schema)
        classifier = DecisionTreeClassifier(
            weightCol="count",
            maxDepth=5,
            maxBins=128,
            minWeightFractionPerNode=0.002,
            seed=seed,
        )
        labelled = grid.withMetadata("label", _LABEL_METADATA)
        return cls(
            classifier.fit(
                labelled.select("label", "count", _feature_vector(*_FEATURES))
            )
        )

    @classmethod
    def load(cls, path: str) -> "BrowserModel":
        return cls(DecisionTreeClassificationModel.load(path))

    def save(self, path: str) -> None:
        self.tree.save(path)

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add the ``predicted`` family and its probability as ``confidence``. Supports streams."""
        scored = self.tree.transform(requests.select("*", _feature_vector(*_steps())))
        return scored.select(
            *requests.columns,
            F.get(F.lit(list(FAMILY_NAMES)), F.col("prediction").cast("int")).alias(
                "predicted"
            ),
            F.array_max(vector_to_array("probability")).alias("confidence"),
        )


def train_and_evaluate(requests: DataFrame, output: str) -> DataFrame:
    """Fit a model and return its predictions for the test set.

    Writes the ``model``, the ``predictions``, their counts per true and predicted family
    (``confusion``) and their ``accuracy`` to the new directory ``output``.
    """
    train_df, test_df = train_test_split(requests)
    model = BrowserModel.fit(train_df)
    model.save(f"{output}/model")

    scored = model.predict(test_df).select("uuid", "family", "predicted", "confidence")
    predictions = write_parquet(scored, f"{output}/predictions")
    confusion = predictions.groupBy("family", "predicted").count()
    confusion = write_parquet(confusion, f"{output}/confusion")
    correct = F.sum(
        F.when(F.col("family") == F.col("predicted"), F.col("count")).otherwise(0)
    )
    total = F.sum("count")
    accuracy = confusion.agg(total.alias("count"), (correct / total).alias("accuracy"))
    write_parquet(accuracy, f"{output}/accuracy")
    return predictions


def _steps() -> list[Column]:
    latitude, longitude = clamped_position()
    log_price = F.signum("price") * F.log1p(F.abs("price"))
    scaled = (log_price * 50, latitude / 5, longitude / 30)
    return [F.floor(value).alias(name) for value, name in zip(scaled, _FEATURES)]


def _feature_vector(*features: Column | str) -> Column:
    values = F.array(*features).cast("array<double>")
    return array_to_vector(values).alias("features", metadata=_FEATURE_METADATA)
