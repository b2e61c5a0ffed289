"""Validate estimates and models against brute force, synthetic ground truth or held-out data."""

import math
import random
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    parse_utc,
    create_df,
    readings,
    collect_rows,
    collect_sorted_rows,
)
from tests.comparison import assert_matches_sql, assert_same_table
from wattline import schemas
from wattline.jobs.summaries import store_load_clusters, store_meter_sketches
from wattline.models import baselines, faults, forecast, profiles, regimes, voltage
from wattline.operators import demand, fleet
from wattline.periods import DAY, HOUR, SECOND
from wattline.plans.components import connected_components
from wattline.plans.neighbours import find_nearest_neighbours
from wattline.queries import health, models
from wattline.queries.plain_sql import load_query_sql
from wattline.sources.dataset import Dataset

MONDAY = parse_utc("2024-01-01")


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, sample_dir, odd_dir):
    return sample_dir if request.param == "sample" else odd_dir


def read_readings_as_pandas(data_dir):
    """Load readings with Arrow string IDs, since pandas truncates object keys at NUL in groupby."""
    readings_pdf = pd.read_parquet(f"{data_dir}/meter_readings.parquet")
    return readings_pdf.astype({"meter_id": "string[pyarrow]"})


def reference_profiles(data_dir):
    readings_pdf = read_readings_as_pandas(data_dir)
    means = (
        readings_pdf.groupby(["meter_id", readings_pdf["ts"].dt.hour])["power"]
        .mean()
        .unstack()
        .dropna()
    )
    means.index = means.index.astype(object)
    return means.div(np.linalg.norm(means, axis=1), axis=0).dropna()


def compute_neighbour_recall(neighbours, points, count):
    """Validate (id, rank, peer, distance) rows and return recall against a brute-force search."""
    peers_by_id = defaultdict(list)
    for id_, rank, peer, distance in sorted(neighbours):
        peers_by_id[id_].append((distance, peer))
        assert rank == len(peers_by_id[id_])
    assert peers_by_id.keys() == set(points.index)
    hits = []
    for id_, peers in peers_by_id.items():
        distances = ((points.drop(id_) - points.loc[id_]) ** 2).sum(axis=1) ** 0.5
        assert peers == sorted(peers)
        assert len({peer for _, peer in peers}) == min(count, len(distances))
        assert all(
            distance == pytest.approx(distances[peer]) for distance, peer in peers
        )
        radius = np.sort(distances)[:count][-1]
        hits += [distance <= radius + 1e-12 for distance, _ in peers]
    return np.mean(hits)


def test_similar_meters_match_exact_nearest_neighbours(spark, data_dir):
    neighbours = collect_rows(models.similar_meters(spark, data_dir))
    assert compute_neighbour_recall(neighbours, reference_profiles(data_dir), 5) == 1


def test_similar_meters_have_high_recall_across_blocks(spark, data_root):
    dataset_dir = str(data_root / "sf0.1")
    neighbours = collect_rows(models.similar_meters(spark, dataset_dir))
    assert (
        compute_neighbour_recall(neighbours, reference_profiles(dataset_dir), 5) >= 0.95
    )


def test_similar_meters_return_all_valid_peers_when_profiles_are_few(spark):
    load_shapes = {"flat": lambda hour: 1.0, "ramp": float, "idle": lambda hour: 0.0}
    rows = [
        (id_, MONDAY + hour * HOUR, load_shapes[id_](hour))
        for id_ in load_shapes
        for hour in range(24)
    ]
    peers_df = profiles.find_similar_meters(
        readings(spark, [*rows, ("patchy", MONDAY, 1.0)])
    )
    assert collect_sorted_rows(peers_df, "meter_id", "peer_id") == [
        ("flat", "ramp"),
        ("ramp", "flat"),
    ]


def test_blocked_search_has_high_recall_with_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(5, 12))[rng.integers(5, size=1500)] + rng.normal(
        size=(1500, 12)
    )
    vectors[:500] = vectors[0]
    points = pd.DataFrame(vectors, index=[f"p{i}" for i in range(len(vectors))])
    rows = zip(points.index, vectors.tolist(), strict=True)
    vectors_df = create_df(spark, "id string, vector array<double>", rows)
    neighbours = collect_rows(
        find_nearest_neighbours(vectors_df, 5, block_size=48),
        "id",
        "rank",
        "peer",
        "distance",
    )
    assert compute_neighbour_recall(neighbours, points, 5) > 0.93


def test_clusters_have_low_inertia_and_centroids_are_stored(
    spark, sample_dir, tmp_path
):
    readings_df = Dataset(spark, sample_dir)["meter_readings"]
    points = reference_profiles(sample_dir)
    result_df = store_load_clusters(readings_df, str(tmp_path))
    assignments = result_df.toPandas().set_index("meter_id").sort_index()
    centroids = points.groupby(assignments["cluster_id"]).mean()
    centroid_distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert assignments.index.equals(points.index)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assignments["peak_hour"] == points.idxmax(axis=1)).all()
    assert np.allclose(assignments["distance"], centroid_distances.min(axis=1))
    total_sum_of_squares = ((points - points.mean()) ** 2).to_numpy().sum()
    assert (assignments["distance"] ** 2).sum() <= 0.3 * total_sum_of_squares
    stored = collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "cluster_id", "mean_profile"
    )
    assert np.allclose([profile for _, profile in stored], centroids)


def test_identical_profiles_form_one_cluster(spark, tmp_path):
    rows = [(id_, MONDAY + hour * HOUR, 5.0) for id_ in "abc" for hour in range(24)]
    assignments_df = store_load_clusters(readings(spark, rows), str(tmp_path))
    assert collect_rows(assignments_df, "cluster_id", "peak_hour") == [(0, 0)] * 3


def test_forecast_beats_naive_baseline_without_data_leakage(spark, sample_dir):
    readings_df = Dataset(spark, sample_dir)["meter_readings"]
    result_df = models.load_forecast(spark, sample_dir)
    result_pdf = result_df.toPandas()
    assert np.isfinite(result_pdf["forecast_power"]).all()
    assert set(result_pdf.groupby("meter_id")["bucket"].nunique()) == {24}
    errors = result_pdf.dropna()[["forecast_power", "naive_power"]].sub(
        result_pdf["actual_power"], axis=0
    )
    assert (
        errors["forecast_power"].abs().sum() <= 0.9 * errors["naive_power"].abs().sum()
    )

    history_only_df = forecast.forecast_load(
        readings_df.where(F.col("ts") < parse_utc("2024-01-29")), date(2024, 1, 29)
    )
    assert_same_table(
        history_only_df.drop("actual_power").toArrow(),
        result_df.drop("actual_power").toArrow(),
    )


def test_forecast_covers_eligible_meters_with_actual_and_naive_power(spark):
    forecast_day = parse_utc("2024-04-01")

    def make_history(meter_id, lags):
        return [(meter_id, forecast_day - lag * DAY, -float(lag)) for lag in lags]

    rows = [
        *make_history("midnights", range(1, 73)),
        *make_history("too new", range(1, 72)),
        *make_history("silent", range(2, 90)),
        ("midnights", forecast_day + HOUR, 8.0),
    ]
    result = collect_sorted_rows(
        forecast.forecast_load(readings(spark, rows), forecast_day.date())
    )
    assert [row[:2] for row in result] == [
        ("midnights", forecast_day + hour * HOUR) for hour in range(24)
    ]
    assert all(math.isfinite(row[2]) for row in result)
    assert [row[3:] for row in result[:3]] == [(None, -1.0), (8.0, None), (None, None)]


def test_fault_scores_rank_held_out_meters_without_label_leakage(spark, data_root):
    dataset = Dataset(spark, str(data_root / "sf0.1"))

    def compute_scores(meters_df):
        result_df = faults.score_meter_faults(dataset["meter_readings"], meters_df)
        return result_df.toPandas().set_index("meter_id").sort_index()

    scored = compute_scores(dataset["meters"])
    test_split = scored[scored["data_split"] == "test"].astype({"found_faulty": bool})
    healthy_scores, faulty_scores = (
        group.to_numpy()
        for _, group in test_split.groupby("found_faulty")["fault_score"]
    )
    assert len(scored) == dataset["meters"].count()
    assert scored["fault_score"].between(0, 1).all()
    assert set(test_split.index.str[-1]) == set("012")
    assert (np.sign(faulty_scores[:, None] - healthy_scores).mean() + 1) / 2 >= 0.8

    flipped_label = F.col("found_faulty") != F.col("meter_id").rlike("[012]$")
    rescored = compute_scores(
        dataset["meters"].withColumn("found_faulty", flipped_label)
    )
    assert np.allclose(
        rescored["fault_score"], scored["fault_score"], rtol=0, atol=1e-9
    )


def test_fault_scores_are_constant_with_single_class_training_data(spark):
    labels = [("5", True), ("1", False), ("", None)]
    meters_df = create_df(spark, "meter_id string, found_faulty boolean", labels)
    scores_df = faults.score_meter_faults(readings(spark, [("5", MONDAY)]), meters_df)
    assert collect_sorted_rows(scores_df, "data_split", "fault_score") == [
        ("test", 0.5),
        ("train", 0.5),
        ("unlabelled", 0.5),
    ]


def test_regime_detection_ignores_transient_and_fleet_wide_changes(spark):
    rng = random.Random(2)
    change_hour = 17 * 24 + 9

    def weekend_factor(hour):
        return 0.4 if hour // 24 % 7 >= 5 else 1

    load_patterns = {
        "up": lambda hour: 1.7 if hour >= change_hour else 1,
        "office, down": lambda hour: weekend_factor(hour)
        * (0.5 if hour >= change_hour + 48 else 1),
        "office": weekend_factor,
        "spiky": lambda hour: 8 if rng.random() < 0.04 else 1,
        "long weekend away": lambda hour: (
            0.2 if change_hour <= hour < change_hour + 72 else 1
        ),
        "holiday": lambda hour: 0.3 if 10 * 24 <= hour < 22 * 24 else 1,
        "too soon to tell": lambda hour: 2 if hour >= 34 * 24 else 1,
        "exporting": lambda hour: -1,
        **{f"steady {i}": lambda hour: 1 for i in range(8)},
    }

    def simulate_power(load_pattern, hour):
        weather_factor = 1.6 if hour >= 25 * 24 else 1
        daily_shape = 1.5 + math.sin(hour * math.tau / 24)
        return (
            400
            * daily_shape
            * weather_factor
            * load_pattern(hour)
            * rng.lognormvariate(0, 0.1)
        )

    rows = [
        (
            id_,
            MONDAY + hour * HOUR,
            simulate_power(load_pattern, hour) if rng.random() < 0.97 else None,
        )
        for id_, load_pattern in load_patterns.items()
        for hour in range(35 * 24)
    ]
    down, up = collect_sorted_rows(
        regimes.detect_load_regime_changes(readings(spark, rows))
    )
    assert (down[0], down[2], up[0], up[2]) == ("office, down", "down", "up", "up")
    assert abs(up[1] - (MONDAY + change_hour * HOUR)) <= 2 * HOUR
    assert abs(down[1] - (MONDAY + (change_hour + 48) * HOUR)) <= 2 * HOUR
    assert (down[-1], up[-1]) == pytest.approx((-50, 70), abs=8)


def make_hourly_loads(spark, load_patterns):
    """Generate eight weeks of readings with daily seasonality and a cold spell from week six."""
    rng = random.Random(3)

    def simulate_power(load_pattern, hour):
        baseline = (
            400
            * (1.5 + math.sin(hour * math.tau / 24))
            * (1.6 if hour >= 40 * 24 else 1)
        )
        return baseline * load_pattern(hour // 24) * rng.lognormvariate(0, 0.1)

    hours = range(56 * 24)
    rows = [
        (id_, MONDAY + h * HOUR, simulate_power(load_patterns[id_], h))
        for id_ in load_patterns
        for h in hours
    ]
    return readings(spark, rows)


def test_regime_detection_handles_zero_load_export_and_post_holiday_changes(spark):
    load_patterns = {
        "vacated": lambda day: float(day < 20),
        "moved in": lambda day: float(day >= 24),
        "solar": lambda day: 1 if day < 30 else -0.5,
        "halved after a holiday": lambda day: 0.5 if 9 <= day < 21 or day >= 36 else 1,
        "away and unplugged": lambda day: float(not 14 <= day < 26),
        "idle": lambda day: 0,
        **{f"steady {i}": lambda day: 1 for i in range(5)},
    }
    changes_df = regimes.detect_load_regime_changes(
        make_hourly_loads(spark, load_patterns)
    )
    changes = collect_sorted_rows(
        changes_df, "meter_id", "changed_at", "direction", "change_pct"
    )
    assert [
        (id_, round((changed_at - MONDAY) / DAY), *rest)
        for id_, changed_at, *rest in changes
    ] == [
        ("halved after a holiday", 36, "down", pytest.approx(-50, abs=5)),
        ("moved in", 24, "up", None),
        ("solar", 30, "down", pytest.approx(-150, abs=5)),
        ("vacated", 20, "down", pytest.approx(-100, abs=1)),
    ]


@pytest.mark.parametrize("meters", [2, 4, 5])
def test_regime_detection_ignores_weather_in_small_fleets(spark, meters):
    steady_df = make_hourly_loads(spark, {str(i): lambda day: 1 for i in range(meters)})
    assert regimes.detect_load_regime_changes(steady_df).isEmpty()


def test_phase_groups_are_independent_of_block_size_and_period(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    groups_df = voltage.voltage_phase_groups(
        dataset["meter_readings"], dataset["meters"], block_size=2, period_hours=100
    )
    assert_matches_sql(
        groups_df.toArrow(), load_query_sql("voltage_phase_groups"), sample_dir
    )


def test_phase_links_require_overlapping_hours_with_voltage_variance(spark):
    hours = {"a": range(24), "b": range(48), "c": range(24, 48), "brief": range(23)}
    rows = [
        (id_, MONDAY + h * HOUR, None, 230.0 + h % 5)
        for id_ in hours
        for h in hours[id_]
    ]
    rows += [
        (id_, MONDAY + h * HOUR, None, 230.1)
        for id_ in ("flat", "level")
        for h in range(48)
    ]
    rows.append(("flat", MONDAY + 99 * HOUR, None, 240.0))
    meters_df = create_df(
        spark, schemas.METERS, [(id_, 1) for id_ in [*hours, "flat", "level"]]
    )
    groups_df = voltage.voltage_phase_groups(readings(spark, rows), meters_df).where(
        "link_count > 0"
    )
    assert collect_sorted_rows(groups_df) == [
        ("a", 1, "a", 3, 1),
        ("b", 1, "a", 3, 2),
        ("c", 1, "a", 3, 1),
    ]


def test_connected_components_handle_long_chains(spark):
    nodes = list(range(120))
    random.Random(4).shuffle(nodes)
    chains = [nodes[:100], nodes[100:119], nodes[119:] * 2]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:], strict=False)]
    roots_df = connected_components(create_df(spark, "a int, b int", edges))
    expected = {
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    }
    assert collect_sorted_rows(roots_df) == sorted(expected)


@pytest.mark.parametrize("is_crowded", [False, True])
def test_sigma_clipping_stops_at_max_passes(spark, request, is_crowded):
    if is_crowded:
        request.getfixturevalue("tiny_groups")
    powers = {"spiky": [0.1] * 30 + [100.0**n for n in range(1, 6)], "flat": [0.1] * 30}
    rows = [
        (id_, MONDAY + n * SECOND, p)
        for id_ in powers
        for n, p in enumerate(powers[id_])
    ]
    result_df = baselines.compute_sigma_clipped_baseline(
        readings(spark, rows), max_passes=3
    )
    assert collect_sorted_rows(
        result_df, "meter_id", "value_count", "kept_count", "rounds", "max_kept"
    ) == [
        ("flat", 30, 30, 0, 0.1),
        ("spiky", 35, 32, 3, 10_000.0),
    ]


def test_active_meter_estimates_are_within_tolerance(spark, data_dir):
    readings_pdf = read_readings_as_pandas(data_dir)
    ids_by_region_day = dict(
        list(
            readings_pdf.groupby(
                [readings_pdf["meter_id"].str[:1], readings_pdf["ts"].dt.date]
            )["meter_id"]
        )
    )
    estimates = collect_rows(health.approx_active_meters(spark, data_dir))
    assert sorted(row[:2] for row in estimates) == sorted(ids_by_region_day)
    for region, day, reading_count, day_meters, week_meters in estimates:
        week_ids = {
            id_
            for lag in range(7)
            for id_ in ids_by_region_day.get((region, day - lag * DAY), [])
        }
        assert reading_count == len(ids_by_region_day[region, day])
        assert day_meters == pytest.approx(
            ids_by_region_day[region, day].nunique(), rel=0.05, abs=2
        )
        assert week_meters == pytest.approx(len(week_ids), rel=0.05, abs=2)


def test_large_fleet_sketches_stay_small_and_merge_across_days(spark, tmp_path):
    for day in range(2):
        meters_df = spark.range(day * 100_000, day * 100_000 + 200_000)
        readings_df = meters_df.select(
            F.concat(F.lit("1"), "id"), F.lit(MONDAY + day * DAY)
        )
        sketches_df = store_meter_sketches(
            readings_df.toDF("meter_id", "ts"), str(tmp_path)
        )
    assert all(
        len(sketch) < 20_000 for (sketch,) in collect_rows(sketches_df, "sketch")
    )
    weekly_estimates = [
        row[-1]
        for row in collect_sorted_rows(fleet.estimate_active_meters(sketches_df))
    ]
    assert weekly_estimates == pytest.approx([200_000, 300_000], rel=0.05)


def test_percentile_estimates_have_bounded_rank_error(spark, data_dir):
    readings_pdf = read_readings_as_pandas(data_dir).dropna(subset="power")
    powers_by_region_day = dict(
        list(
            readings_pdf.groupby(
                [readings_pdf["meter_id"].str[:1], readings_pdf["ts"].dt.date]
            )["power"]
        )
    )
    estimates = collect_rows(
        demand.estimate_power_percentiles(Dataset(spark, data_dir)["meter_readings"])
    )
    assert sorted(row[:2] for row in estimates) == sorted(powers_by_region_day)
    for region, day, count, *percentiles in estimates:
        powers = powers_by_region_day[region, day]
        assert count == len(powers)
        assert percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            assert (powers < estimate).sum() <= (quantile + 0.005) * count + 1
            assert (powers <= estimate).sum() >= (quantile - 0.005) * count - 1
