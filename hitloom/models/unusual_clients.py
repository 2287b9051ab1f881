"""Anomaly scoring of client IP addresses to detect automated traffic.

There are no labels, so the model learns a baseline of typical clients. For each feature it stores
the median and the spread above it, both of which are robust to a few crawlers. A client's score is
the Euclidean norm of its positive robust z-scores across all features.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.functions.geo import EARTH_RADIUS_KM, has_valid_coordinates, unit_vector
from hitloom.functions.urls import search_term
from hitloom.models.saving import JsonModelMixin
from hitloom.operators.dedupe import deduplicate_requests
from hitloom.operators.rates import rolling_request_counts
from hitloom.sources.scratch import materialize

CLIENT_FEATURES = (
    "requests",
    "peak_load",
    "busiest_second",
    "agents",
    "searches",
    "roaming_km",
)
ANOMALY_THRESHOLD = 4.0

# Features are compared on a log scale. The spread is floored at a factor of about 1.4, so that a
# small difference doesn't get an infinite score when nearly all clients have the same value.
_MIN_SPREAD = 0.35
# On a log scale, approximate distinct counts of agents and searches suffice, which saves two wide
# shuffles.
_APPROX_DISTINCT_RSD = 0.1
# The median, and the quantile that lies one standard deviation above it in a normal distribution.
_QUANTILES = [0.5, 0.8413]


def compute_client_features(requests: DataFrame) -> DataFrame:
    """Compute per-IP request volume, peak rates, distinct agents and searches, and movement.

    ``roaming_km`` is the root mean square distance of the client's positions from their centroid.
    """
    deduplicated = materialize(
        deduplicate_requests(
            requests,
            *("ip", "timestamp", "latitude", "longitude"),
            F.when(F.col("user_agent").isNotNull(), F.xxhash64("user_agent")).alias(
                "agent"
            ),
            search_term(F.col("origin")).alias("term"),
        ).drop("uuid")
    )
    position_variance = sum(
        F.var_pop(F.when(has_valid_coordinates(), axis)) for axis in unit_vector()
    )
    behaviour_features = deduplicated.groupBy("ip").agg(
        F.approx_count_distinct("agent", _APPROX_DISTINCT_RSD).alias("agents"),
        F.approx_count_distinct("term", _APPROX_DISTINCT_RSD).alias("searches"),
        F.coalesce(F.sqrt(position_variance) * EARTH_RADIUS_KM, F.lit(0.0)).alias(
            "roaming_km"
        ),
    )
    rate_features = (
        rolling_request_counts(deduplicated)
        .groupBy("ip")
        .agg(
            F.sum("count").alias("requests"),
            F.max("load").alias("peak_load"),
            F.max("count").alias("busiest_second"),
        )
    )
    return rate_features.join(behaviour_features, "ip").select("ip", *CLIENT_FEATURES)


@dataclass(frozen=True)
class ClientBaseline(JsonModelMixin):
    """The median and spread of each log-transformed feature."""

    medians: dict[str, float]
    spreads: dict[str, float]

    @classmethod
    def fit(cls, features: DataFrame) -> "ClientBaseline":
        quantiles = features.agg(
            *(
                F.percentile_approx(F.log1p(name), _QUANTILES)
                for name in CLIENT_FEATURES
            )
        )
        medians, spreads = {}, {}
        for name, feature_quantiles in zip(CLIENT_FEATURES, quantiles.first()):
            median, upper = feature_quantiles or (0.0, 0.0)
            medians[name], spreads[name] = median, max(upper - median, _MIN_SPREAD)
        return cls(medians, spreads)

    def score(
        self, features: DataFrame, threshold: float = ANOMALY_THRESHOLD
    ) -> DataFrame:
        """Add ``score``, an ``unusual`` flag and, if flagged, the top feature as ``reason``.

        Only values above the median contribute, since low activity does not indicate automation.
        """
        z_scores = {
            name: F.greatest(F.log1p(name) - self.medians[name], F.lit(0))
            / self.spreads[name]
            for name in CLIENT_FEATURES
        }
        score = F.sqrt(sum(z**2 for z in z_scores.values()))
        top_feature = F.greatest(
            *(
                F.struct(z.alias("by"), F.lit(name).alias("trait"))
                for name, z in z_scores.items()
            )
        )
        is_unusual = score >= threshold
        return features.withColumns(
            {
                "score": score,
                "unusual": is_unusual,
                "reason": F.when(is_unusual, top_feature["trait"]),
            }
        )


def score_clients(requests: DataFrame, output: str) -> DataFrame:
    """Fit a baseline on all clients and score them. Writes ``model.json`` to ``output``."""
    features = materialize(compute_client_features(requests))
    baseline = ClientBaseline.fit(features)
    baseline.save(requests.sparkSession, f"{output}/model.json")
    return baseline.score(features)
