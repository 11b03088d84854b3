"""Tests for model accuracy on held-out data and behaviour on edge-case or minimal input."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from deadhead import DispatchTables
from deadhead.models.distance import lane_distance_model
from deadhead.models.hotspots import ConvergenceError, gap_hotspots
from deadhead.operators.audit_sql import audit
from deadhead.sample_runs import branch_gap_forecast, gap_risk_model
from tests.builders import ALTON, BEXLEY, leg, values, write_tables
from tests.comparison import assert_same_rows, run_sql

SINGLE_GAP_LEGS = [
    leg(1, "A", "2024-03-11 08:00", ALTON, BEXLEY),
    leg(2, "A", "2024-03-12 08:00", ALTON, BEXLEY),
]


@pytest.fixture
def sample(sample_tables):
    return sample_tables / "sf0.01"


def test_risk_model_meets_auc_threshold_on_held_out_legs(spark, sample):
    scored = gap_risk_model(spark, sample).toArrow()
    held_out_sql = f"WITH {audit()} SELECT leg_number, is_gap FROM paired WHERE is_gap NOTNULL AND week_start >= '2024-02-18'"
    assert_same_rows(scored.drop_columns("risk"), run_sql(held_out_sql, sample))
    scored = scored.to_pandas()
    n_positive = scored.is_gap.sum()
    n_negative = (~scored.is_gap).sum()
    roc_auc = (
        scored.risk.rank()[scored.is_gap].sum() - n_positive * (n_positive + 1) / 2
    ) / (n_positive * n_negative)
    assert roc_auc > 0.62


def test_risk_model_does_not_leak_future_data(spark, awkward_tables):
    tables = DispatchTables.from_folder(spark, awkward_tables)
    truncated_tables = tables.replacing(
        legheader=tables["legheader"].where(F.to_date("lgh_startdate") < "2024-03-11")
    )
    full_scores, truncated_scores = (
        dict(values(gap_risk_model(spark, source), "leg_number", "risk"))
        for source in (tables, truncated_tables)
    )
    assert 0 < len(truncated_scores) < len(full_scores) and all(
        0 < risk < 1 for risk in full_scores.values()
    )
    assert truncated_scores == pytest.approx(
        {number: full_scores[number] for number in truncated_scores}, abs=1e-6
    )


def test_distance_model_is_accurate_on_held_out_lanes(spark, sample):
    lanes = lane_distance_model(spark, sample).toArrow().to_pandas()
    held_out = lanes[lanes.kind == "test"]
    assert (held_out.predicted_miles / held_out.actual_miles - 1).abs().median() < 0.06


def test_distance_model_predicts_held_out_lanes_and_gaps_without_mileage(
    spark, awkward_tables
):
    expected_sql = f"""WITH {audit()},
        ends AS (
            SELECT label, min(cty_code) AS code FROM labels
            WHERE isfinite(cty_latitude) AND isfinite(cty_longitude) GROUP BY label
        ),
        lanes AS (
            SELECT origin, destination, 'test' AS kind, miles AS actual_miles
            FROM lane_miles JOIN ends ON label = origin WHERE miles > 0 AND code % 5 = 0
            UNION
            SELECT missing_start, missing_end, 'gap', NULL FROM gaps WHERE miles IS NULL OR miles <= 0
        )
        SELECT * FROM lanes WHERE origin IN (SELECT label FROM ends) AND destination IN (SELECT label FROM ends)"""
    lanes = lane_distance_model(spark, awkward_tables).toArrow()
    assert_same_rows(
        lanes.drop_columns("predicted_miles"), run_sql(expected_sql, awkward_tables)
    )
    assert all(0 < miles < math.inf for miles in lanes["predicted_miles"].to_pylist())


def test_forecast_is_accurate_on_held_out_week(spark, sample):
    forecast_df = branch_gap_forecast(spark, sample)
    actuals_sql = f"""WITH {audit(week="2024-03-10")}
        SELECT tractor_branch, lgh_startdate::DATE AS start_day, count(*) AS actual_gaps FROM gaps GROUP BY ALL"""
    assert_same_rows(
        forecast_df.where("actual_gaps > 0").drop("forecast_gaps"),
        run_sql(actuals_sql, sample),
    )
    forecast_df = forecast_df.toArrow().to_pandas()
    # Even with the true daily rates, the total absolute error over 49 Poisson counts is about 5.6 * sqrt(total count).
    assert (
        forecast_df.forecast_gaps - forecast_df.actual_gaps
    ).abs().sum() < 7 * math.sqrt(forecast_df.actual_gaps.sum())


def test_forecast_extends_constant_history_and_ignores_target_week_actuals(
    spark, tmp_path
):
    days = ["2024-02-20", "2024-02-27", "2024-03-05", "2024-03-14"]
    legs = [
        leg(2 * n + step, "A", f"{day} 0{step}:00", ALTON, BEXLEY)
        for n, day in enumerate(days)
        for step in (1, 2)
    ]
    forecast = values(
        branch_gap_forecast(spark, write_tables(tmp_path, legheader=legs))
    )
    assert len(forecast) == 49
    assert [row for row in forecast if any(row[2:])] == [
        ("570", date(2024, 3, 12), 0, pytest.approx(1.0)),
        ("570", date(2024, 3, 14), 1, 0.0),
    ]


@pytest.mark.together
@pytest.mark.parametrize("which", ["sample", "awkward"])
def test_hotspot_clusters_are_compact_and_converged(
    spark, sample, awkward_tables, which
):
    input_dir = sample if which == "sample" else awkward_tables
    gap_cities = f"""WITH {audit()}
        SELECT cty_code, count(*) AS gap_count, cty_latitude, cty_longitude
        FROM gaps JOIN city ON cty_code = lgh_endcity
        WHERE isfinite(cty_latitude) AND isfinite(cty_longitude) GROUP BY ALL"""
    gap_cities = run_sql(gap_cities, input_dir)
    hotspots = gap_hotspots(spark, input_dir).toArrow()
    assert_same_rows(hotspots.select([0, 1]), gap_cities.select([0, 1]))

    cities = hotspots.to_pandas().merge(gap_cities.to_pandas())
    points = cities[["cty_latitude", "cty_longitude"]].to_numpy()
    weights = cities.gap_count.to_numpy()
    centers = cities[["center_latitude", "center_longitude"]].to_numpy()
    assert cities.region_no.nunique() <= 12
    for members in cities.groupby("region_no").indices.values():
        assert np.allclose(
            centers[members],
            np.average(points[members], 0, weights[members]),
            rtol=0,
            atol=0.01,
        )
    sq_dist_to_centers = ((points[:, None] - centers[None]) ** 2).sum(2)
    assert np.allclose(sq_dist_to_centers.diagonal(), sq_dist_to_centers.min(1))
    sq_dist_to_mean = ((points - np.average(points, 0, weights)) ** 2).sum(1)
    assert weights @ sq_dist_to_centers.diagonal() < 0.1 * weights @ sq_dist_to_mean


def test_hotspot_clustering_raises_if_not_converged(spark, sample):
    with pytest.raises(ConvergenceError):
        gap_hotspots(spark, sample, max_steps=1)


def test_models_handle_single_gap_without_history(spark, tmp_path):
    input_dir = write_tables(tmp_path, legheader=SINGLE_GAP_LEGS)
    assert values(gap_risk_model(spark, input_dir)) == [(1, True, 0.5)]
    assert values(gap_hotspots(spark, input_dir)) == [(BEXLEY, 1, 0, 34.0, -81.0)]
    assert values(lane_distance_model(spark, input_dir)) == [
        ("Bexley, SC", "Alton, GA", "gap", None, pytest.approx(150))
    ]
