"""Test the holdout accuracy of supervised models and the invariants of clustering results."""

import random

import numpy as np
import pandas as pd
import pytest

from hitloom.functions.browsers import browser_family
from hitloom.models import browser, price
from hitloom.models.centres import find_traffic_centres
from hitloom.models.segments import SegmentModel, segment_requests
from hitloom.models.unusual_clients import (
    ClientBaseline,
    compute_client_features,
    score_clients,
)
from hitloom.plans.prices import browser_scoring_stream
from hitloom.plans.shared_sql import CSV_REQUESTS
from hitloom.schema import CSV_RECORD_SCHEMA
from hitloom.sources.datasets import read_table, stream_parquet
from hitloom.streaming.runner import StreamConfig
from hitloom.streaming.scoring import open_scores_table, start_scoring
from tests.odd_data import make_edge_case_requests
from tests.plain_codecs import to_csv
from tests.support import (
    ARROW_SCHEMAS,
    MIDNIGHT,
    Request,
    assert_same_rows,
    deliver,
    make_requests_df,
    collect_tuples,
    run_sql,
    read_stored_rows,
)


@pytest.fixture(scope="module")
def salted(sample_dir):
    return [Request(**row) for row in read_stored_rows(sample_dir, "salted_requests")]


def to_pandas(df):
    return df.toArrow().to_pandas()


def get_family_by_price(prices):
    bin_edges = [-np.inf, 90, 180, 270, np.inf]
    return pd.cut(
        prices, bin_edges, right=False, labels=["other", "Firefox", "Chrome", "Opera"]
    )


def test_classifier_accuracy_is_close_to_price_rule_baseline(spark, salted, tmp_path):
    predictions = to_pandas(
        browser.train_and_evaluate(make_requests_df(spark, salted), str(tmp_path))
    )
    holdout_prices = {
        request.uuid: request.price for request in salted if request.uuid[-1] in "0123"
    }
    assert sorted(predictions.uuid) == sorted(holdout_prices)

    accuracy = (predictions.predicted == predictions.family).mean()
    assert (
        accuracy
        >= (
            get_family_by_price(predictions.uuid.map(holdout_prices))
            == predictions.family
        ).mean()
        - 0.03
    )
    assert predictions.confidence.between(0.25, 1).all()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/accuracy"),
        [(len(predictions), float(accuracy))],
    )


@pytest.mark.parametrize("module", [browser, price])
def test_training_is_independent_of_holdout_rows_and_row_order(
    spark, salted, tmp_path, module
):
    mislabeled_holdout = [
        Request(f"{i}-0", user_agent="Opera", price=i % 90.0) for i in range(3_000)
    ]
    expected_df = module.train_and_evaluate(
        make_requests_df(spark, salted), f"{tmp_path}/a"
    )
    perturbed_df = make_requests_df(
        spark, mislabeled_holdout + salted[::-1]
    ).repartition(5)
    actual_df = module.train_and_evaluate(perturbed_df, f"{tmp_path}/b")
    assert_same_rows(
        actual_df.join(expected_df, "uuid", "left_semi"), collect_tuples(expected_df)
    )


def test_classifier_predicts_only_families_seen_in_training(spark, tmp_path):
    requests = [
        Request("x", user_agent="Firefox"),
        Request("0", user_agent="Opera", price=-1e300),
    ]
    predictions_df = browser.train_and_evaluate(
        make_requests_df(spark, requests), str(tmp_path)
    )
    assert collect_tuples(predictions_df) == [("0", "Opera", "Firefox", 1.0)]


def test_csv_scoring_accuracy_is_close_to_price_rule_baseline(spark, sample_dir):
    scores = to_pandas(browser_scoring_stream(spark, sample_dir))
    prices = dict(
        run_sql(sample_dir, f"SELECT record_id, price FROM {CSV_REQUESTS}")[1]
    )
    assert sorted(scores.record_id) == sorted(prices)
    baseline_accuracy = (
        get_family_by_price(scores.record_id.map(prices)) == scores.family
    ).mean()
    assert 1 - scores.mismatch.mean() >= baseline_accuracy - 0.03


def test_streaming_scores_match_batch_scores_across_restart(
    spark, sample_dir, tmp_path
):
    train_df = read_table(spark, sample_dir, "salted_requests").select(
        "*", browser_family()
    )
    model = browser.BrowserModel.fit(train_df)
    requests = make_edge_case_requests(100, seed=1)
    model.save(f"{tmp_path}/model")
    records = [
        (i, "made-up.csv", to_csv(request)) for i, request in enumerate(requests)
    ]
    for batch in (records[:50], [*records[50:], (-1, "made-up.csv", "broken")]):
        deliver(tmp_path / "records", batch, ARROW_SCHEMAS["salted_csv"])
        stream_df = stream_parquet(spark, f"{tmp_path}/records", CSV_RECORD_SCHEMA)
        config = StreamConfig(f"{tmp_path}/checkpoint")
        start_scoring(
            stream_df, f"{tmp_path}/model", f"{tmp_path}/scores", config
        ).wait()

    expected = enumerate(
        to_pandas(model.predict(make_requests_df(spark, requests))).predicted
    )
    scores_df = open_scores_table(spark, f"{tmp_path}/scores").read()
    assert_same_rows(scores_df.select("record_id", "predicted"), expected)


def test_regression_rmse_is_close_to_family_mean_baseline(spark, salted, tmp_path):
    requests_df = make_requests_df(spark, salted)
    predictions = to_pandas(price.train_and_evaluate(requests_df, str(tmp_path)))
    all_requests = to_pandas(requests_df.distinct().select("*", browser_family()))
    family_means = (
        all_requests[~all_requests.uuid.isin(predictions.uuid)]
        .groupby("family")
        .price.mean()
    )

    def rmse(predicted):
        return np.sqrt(((predictions.price - predicted) ** 2).mean())

    assert rmse(predictions.predicted_price) <= 1.02 * rmse(
        predictions.family.map(family_means)
    )
    overall_metrics = (
        spark.read.parquet(f"{tmp_path}/errors").where("family IS NULL").first()
    )
    assert overall_metrics.rmse == pytest.approx(rmse(predictions.predicted_price))


def test_regression_recovers_slopes_and_handles_unseen_families(spark, tmp_path):
    requests = [
        Request(f"{lat},{lon}x", latitude=lat, longitude=lon, price=500 + 2 * lat - lon)
        for lat in range(-80, 81, 20)
        for lon in range(-160, 161, 40)
    ]
    requests.append(Request("0", user_agent="Opera", latitude=0.0, longitude=0.0))
    (prediction,) = price.train_and_evaluate(
        make_requests_df(spark, requests), str(tmp_path)
    ).collect()
    model = price.PriceModel.load(spark, f"{tmp_path}/model.json")
    assert prediction.predicted_price == pytest.approx(500)
    assert (model.latitude_slope, model.longitude_slope) == pytest.approx(
        (2, -1), rel=0.001
    )


def make_point_datasets():
    rng = np.random.default_rng(0)
    return {
        "uniform": rng.uniform(-89, 89, (2_000, 2)),
        "one spot holds most": np.vstack(
            [np.full((900, 2), 0.1), rng.normal(0, 20, (100, 2))]
        ),
        "one town": rng.normal(48, 0.01, (300, 2)),
        "one stray": np.vstack([rng.normal(0, 1e-4, (1_000, 2)), [[80, 80]]]),
        "a line": np.column_stack([rng.random(200), np.full(200, 0.1)]),
        "three points": np.array(
            [[0.1, 0.2], [0.0, 7.0], [-0.0, 7.0], [50.0, 7.0]] * 5
        ),
        "one point": np.full((3, 2), 0.1),
    }


@pytest.mark.parametrize("name", [*make_point_datasets(), "sample"])
def test_segments_converge_and_are_no_worse_than_quadrant_split(
    spark, salted, tmp_path, name
):
    points = make_point_datasets().get(
        name, np.array([(r.price, r.latitude) for r in salted])
    )
    requests = [Request(str(i), price=x, latitude=y) for i, (x, y) in enumerate(points)]
    segments_pdf = to_pandas(
        segment_requests(make_requests_df(spark, requests * 2), str(tmp_path))
    )
    assignments = (
        segments_pdf.set_index(segments_pdf.uuid.astype(int))
        .sort_index()
        .segment.to_numpy()
    )

    has_variance = np.ptp(points, axis=0) > 0
    standardized = (points - points.mean(axis=0)) / np.where(
        has_variance, points.std(axis=0), np.inf
    )
    segment_ids = list(range(1, min(4, len(np.unique(points, axis=0))) + 1))
    assert sorted(set(assignments)) == segment_ids
    centroids = np.array(
        [
            standardized[assignments == segment_id].mean(axis=0)
            for segment_id in segment_ids
        ]
    )
    assert (np.diff(centroids[:, 0]) >= 0).all()
    assert np.allclose(
        SegmentModel.load(spark, f"{tmp_path}/model.json").means, centroids
    )
    nearest = (
        np.linalg.norm(standardized[:, None] - centroids, axis=2).argmin(axis=1) + 1
    )
    assert (nearest == assignments).mean() >= 0.99

    def inertia(labels):
        clusters = (standardized[labels == label] for label in set(labels))
        return sum(cluster.var(axis=0).sum() * len(cluster) for cluster in clusters)

    assert inertia(assignments) <= inertia((standardized >= 0) @ [1, 2]) + 1e-9


@pytest.mark.parametrize("name", [*make_point_datasets(), "date line", "sample"])
def test_traffic_centres_are_close_to_cluster_centroids(spark, sample_dir, name):
    sample_points = [
        (row["latitude"], row["longitude"])
        for row in read_stored_rows(sample_dir, "requests")
    ]
    date_line_points = [
        (lat, lon) for lat in (-40.0, 40.0) for lon in (-179.0, -90.0, 0.0, 90.0, 178.0)
    ]
    points = np.array(
        {
            **make_point_datasets(),
            "date line": date_line_points,
            "sample": sample_points,
        }[name]
    )
    requests = [
        Request(str(i), latitude=lat, longitude=lon)
        for i, (lat, lon) in enumerate(points)
    ]
    centres_pdf = to_pandas(
        find_traffic_centres(make_requests_df(spark, requests * 2)).orderBy("centre")
    )

    def to_unit_vectors(degrees):
        lat, lon = np.radians(np.asarray(degrees)).T
        return np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    def great_circle_km(chords):
        return 2 * 6371 * np.arcsin(np.minimum(np.linalg.norm(chords, axis=-1) / 2, 1))

    points = points[(np.abs(points) <= [89, 179]).all(axis=1)]
    assert list(centres_pdf.centre) == list(
        range(1, min(8, len(np.unique(points, axis=0))) + 1)
    )
    assert centres_pdf.equals(centres_pdf.sort_values(["longitude", "latitude"]))
    centres = to_unit_vectors(centres_pdf[["latitude", "longitude"]])
    distances = great_circle_km(to_unit_vectors(points)[:, None] - centres)
    for i, row in centres_pdf.iterrows():
        in_cluster = distances.argmin(axis=1) == i
        vector_sum = to_unit_vectors(points[in_cluster]).sum(axis=0)
        assert in_cluster.sum() == row["count"] > 0
        assert distances[in_cluster, i].mean() == pytest.approx(row.mean_km, abs=1e-5)
        assert (
            great_circle_km(vector_sum / np.linalg.norm(vector_sum) - centres[i]) <= 10
        )
    if name == "sample":
        reordered_df = make_requests_df(spark, requests[::-1]).repartition(5)
        assert_same_rows(
            find_traffic_centres(reordered_df), centres_pdf.astype(object).to_numpy()
        )


def test_flags_only_injected_crawlers_as_anomalies(spark, tmp_path):
    # The visitors and the three crawler types are synthetic.
    rng, requests = random.Random(0), []

    def add_request(ip, offset_seconds, term=1, latitude=48.0, agent="Firefox"):
        origin = f"http://shop.example/?q={term}"
        requests.append(
            Request(
                str(len(requests)),
                origin,
                ip,
                agent,
                MIDNIGHT + offset_seconds,
                latitude,
            )
        )

    for visitor in range(200):
        for _ in range(rng.randrange(1, 15)):
            jittered_latitude = rng.gauss(48, 0.02)
            add_request(
                f"10.0.0.{visitor}",
                rng.randrange(40_000),
                rng.randrange(6),
                jittered_latitude,
            )
    for i in range(14):
        add_request("burst", 0)
        add_request("changes agents", i * 3_000, agent=f"Agent {i}")
        add_request("everywhere", i * 3_000, latitude=i * 10.0 - 70)

    requests_df = make_requests_df(spark, requests)
    scores_df = score_clients(requests_df, str(tmp_path))
    assert dict(scores_df.where("unusual").select("ip", "reason").collect()) == {
        "burst": "busiest_second",
        "changes agents": "agents",
        "everywhere": "roaming_km",
    }
    baseline = ClientBaseline.load(spark, f"{tmp_path}/model.json")
    assert_same_rows(
        baseline.score(compute_client_features(requests_df)), collect_tuples(scores_df)
    )
