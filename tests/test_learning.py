"""Tests for the learned models: accuracy on held-out data and absence of data leakage."""

import datetime as dt
import json
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from freshet.learning import ungauged
from freshet.operators.stations import get_station_positions
from freshet.plans.inputs import TABLES
from freshet.queries import learning
from freshet.queries.history import OBSERVED_DAYS_SQL
from tests.compare import assert_same_rows, get_data_folder, run_sql
from tests.tables import (
    make_inputs,
    collect_sorted_rows,
    make_history_rows,
    make_ensemble_row,
)


def collect_non_null_rows(df, column="obs_cms"):
    return df.toArrow().to_pandas().dropna(subset=column)


def mean_absolute_log_error(pdf, column):
    return (
        (np.log1p(pdf[column].clip(0)) - np.log1p(pdf["obs_cms"].clip(0))).abs().mean()
    )


def test_learned_correction_outperforms_raw_forecast(spark):
    pdf = collect_non_null_rows(
        learning.learned_forecast_correction(spark, get_data_folder("sf0.1"))
    )
    assert np.isfinite(pdf["predicted_cms"]).all() and (pdf["predicted_cms"] >= 0).all()
    assert mean_absolute_log_error(
        pdf, "predicted_cms"
    ) < 0.8 * mean_absolute_log_error(pdf, "raw_cms")


def test_intervals_have_80_percent_coverage_and_are_narrower_than_climatology(spark):
    folder = get_data_folder("sf0.1")
    climatology = run_sql(
        folder,
        f"""SELECT station_id, quantile_cont(greatest(obs_cms, 0), 0.95)
                               - quantile_cont(greatest(obs_cms, 0), 0.05) AS width
            FROM ({OBSERVED_DAYS_SQL}) WHERE flow_date < '{learning.TRAINING_CUT}' GROUP BY 1""",
    )
    pdf = collect_non_null_rows(learning.learned_flow_intervals(spark, folder)).merge(
        climatology.to_pandas()
    )
    assert pdf["low_cms"].between(0, pdf["high_cms"]).all()
    assert (
        0.74
        < pdf["obs_cms"].clip(0).between(pdf["low_cms"], pdf["high_cms"]).mean()
        < 0.86
    )
    assert (pdf["high_cms"] - pdf["low_cms"]).mean() < pdf["width"].mean()


def test_high_flow_probabilities_outperform_base_rate_and_are_calibrated(spark):
    pdf = collect_non_null_rows(
        learning.learned_high_flow_probability(spark, get_data_folder("sf0.1")),
        "was_high",
    )
    probabilities = pdf["probability"]
    labels = pdf["was_high"].astype(float)
    assert probabilities.between(0, 1).all()
    assert ((probabilities - labels) ** 2).mean() < 0.8 * ((0.1 - labels) ** 2).mean()
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.04)


def test_history_extension_outperforms_simulation_in_held_out_year(spark):
    extended_df = learning.learned_history_extension(spark, get_data_folder("sf0.01"))
    pdf = collect_non_null_rows(
        extended_df.where(f"year(flow_date) = {learning.HELD_OUT_YEAR}")
    )
    assert mean_absolute_log_error(
        pdf, "estimated_cms"
    ) < 0.6 * mean_absolute_log_error(pdf, "sim_cms")


def copy_tables_with_changes(source, target, **replacements):
    """Copy the input tables to `target`, replacing one column in each table named in `replacements`."""
    for name, _ in TABLES.values():
        shutil.copyfile(f"{source}/{name}.parquet", target / f"{name}.parquet")
    for name, column_expr in replacements.items():
        table = run_sql(source, f"SELECT * REPLACE ({column_expr}) FROM {name}")
        pq.write_table(table, target / f"{name}.parquet")
    return str(target)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (learning.learned_forecast_correction, ["predicted_cms"]),
        (learning.learned_flow_intervals, ["low_cms", "high_cms"]),
        (learning.learned_high_flow_probability, ["level_cms", "probability"]),
    ],
)
def test_future_data_does_not_leak_into_predictions_at_training_cutoff(
    spark, tmp_path, query, columns
):
    folder = get_data_folder("sf0.001")
    cutoff = f"DATE '{learning.TRAINING_CUT}'"
    modified_folder = copy_tables_with_changes(
        folder,
        tmp_path,
        observed_flows=f"if(flow_date < {cutoff}, flow_cmd, 1e7) AS flow_cmd",
        simulated_flows=f"if(flow_date < {cutoff}, flow_cms, NULL) AS flow_cms",
        stats_raw=f"if(issue_date > {cutoff}, 0, flow_avg) AS flow_avg",
        ensemble_raw=f"if(issue_date > {cutoff}, [0], flows) AS flows",
    )
    baseline_df, modified_df = (
        query(spark, input_folder)
        .where(f"issue_date = {cutoff}")
        .select("station_id", "flow_date", *columns)
        for input_folder in (folder, modified_folder)
    )
    assert not baseline_df.isEmpty()
    assert_same_rows(baseline_df, modified_df)


def test_held_out_year_does_not_leak_into_estimates(spark, tmp_path):
    folder = get_data_folder("sf0.001")
    masked_flow_expr = (
        f"if(year(flow_date) = {learning.HELD_OUT_YEAR}, NULL, flow_cmd) AS flow_cmd"
    )
    baseline_df, modified_df = (
        learning.learned_history_extension(spark, input_folder).drop("obs_cms")
        for input_folder in (
            folder,
            copy_tables_with_changes(folder, tmp_path, observed_flows=masked_flow_expr),
        )
    )
    assert_same_rows(baseline_df, modified_df)


def evaluate_ungauged_correction(spark, folder, get_bias_factor):
    """Return the correction ratios of three ungauged stations and the score on held-out gauges."""
    start_date = dt.date(2023, 1, 1)
    flows = 1 + np.arange(365) % 30
    gauged_stations = [(f"G{reach}{n}", reach) for reach in range(8) for n in range(8)]
    inputs = make_inputs(
        spark,
        registry=[*gauged_stations, ("LOW", 0), ("HIGH", 1), ("UNSIMULATED", 99)],
        simulated=[
            row
            for reach in range(8)
            for row in make_history_rows(reach, start_date, flows)
        ],
        observed=[
            row
            for station, reach in gauged_stations
            for row in make_history_rows(
                f"{station}_FLOW_cmd.csv",
                start_date,
                86400 * get_bias_factor(reach) * flows,
            )
        ],
        ensembles=[make_ensemble_row(0, [10.0, 20.0], reach) for reach in (0, 1, 99)],
    )
    positions_df = get_station_positions(inputs["catalogue"])
    curves_df = ungauged.fit_ungauged_curves(
        inputs.stations,
        positions_df,
        inputs.observations,
        inputs.simulation,
        str(folder),
    )
    corrected_df = ungauged.correct_ungauged(
        inputs["ensembles"], inputs.stations, inputs.observations, curves_df
    )
    ratios_df = corrected_df.selectExpr(
        "station_id", "corrected_cmd / raw_cmd AS ratio", "bias_corrected"
    )
    return collect_sorted_rows(ratios_df), json.loads(
        (folder / ungauged.SCORE_FILE).read_text()
    )


def test_ungauged_correction_learns_bias_from_similar_stations(spark, tmp_path):
    ratios, score = evaluate_ungauged_correction(
        spark, tmp_path, lambda reach: 2.0 if reach % 2 else 0.5
    )
    assert ratios == [
        ("HIGH", pytest.approx(2, rel=0.1), True),
        ("LOW", pytest.approx(0.5, rel=0.1), True),
        ("UNSIMULATED", 1, False),
    ]
    assert score["corrected_error"] < 0.2 * score["raw_error"]


def test_forecasts_stay_uncorrected_when_held_out_error_does_not_improve(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    ratios, score = evaluate_ungauged_correction(
        spark, tmp_path, lambda reach: np.exp(rng.normal())
    )
    assert {row[1:] for row in ratios} == {(1, False)}
    assert score["n_stations"] > 5 and not score["beats_raw"]
