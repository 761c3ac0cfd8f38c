"""Tests for regional correction factors, including the exclusion of held-out gauges from training."""

import datetime as dt

import numpy as np
import pytest

from freshet.learning import regional
from freshet.operators.stations import get_station_positions
from freshet.queries import learning
from tests.compare import get_data_folder
from tests.tables import NAN, make_inputs, collect_sorted_rows, make_history_rows

START = dt.date(2023, 1, 1)
FLOWS = 1.0 + np.arange(365) % 30


def site(station, structure="channel", drainage=100.0, held_out=False):
    return station, structure, drainage, 100.0, 0.2, 0.2, 50.0, held_out


def compute_january_factors(spark, folder, sites, gauge_ratios, longitudes=()):
    """Return January factors by station (one reach each), given each gauge's observed/simulated ratio."""
    inputs = make_inputs(
        spark,
        registry=[
            (row[0], reach) for reach, row in enumerate([*sites, site("UNDESCRIBED")])
        ],
        catalogue=[
            (src_order, station, "SW", 0.0, lon, "", "")
            for src_order, (station, lon) in enumerate(longitudes)
        ],
        traits=sites,
        simulated=[
            row
            for reach in range(len(sites))
            for row in make_history_rows(reach, START, FLOWS)
        ],
        network=[
            row
            for station, ratio in gauge_ratios.items()
            for row in make_history_rows(station, START, ratio * FLOWS)
        ],
    )
    paired_flows_df = regional.pair_daily_flows(
        inputs["network"], inputs.simulation, inputs.stations
    )
    positions_df = get_station_positions(inputs["catalogue"])
    factors_df = regional.fit_correction_factors(
        inputs.stations, inputs["traits"], positions_df, paired_flows_df, str(folder)
    )
    return dict(
        collect_sorted_rows(factors_df.where("cal_month = 1"), "station_id", "factor")
    )


def test_falls_back_to_drainage_area_ratio_without_training_gauges(spark, tmp_path):
    sites = [
        site("HALF", drainage=50.0, held_out=True),
        site("NEGATIVE", drainage=-999.0),
        site("UNKNOWN", None, NAN),
    ]
    factors = compute_january_factors(spark, tmp_path, sites, {"HALF": 9})
    assert factors == pytest.approx(
        {"HALF": 0.5, "NEGATIVE": 1, "UNKNOWN": 1, "UNDESCRIBED": 1}
    )


def test_ungauged_bias_is_learned_from_structure_type_and_neighbours(spark, tmp_path):
    sites = []
    gauge_ratios = {}
    longitudes = []
    expected = {}
    for structure, structure_factor in (("channel", 1.0), ("PUMP", 0.5)):
        for longitude, location_factor in ((10.0, 1.0), (40.0, 3.0)):
            ungauged_id, *gauged_ids = station_ids = [
                f"{structure} {longitude} {n}" for n in range(11)
            ]
            sites += [site(station, structure) for station in station_ids]
            longitudes += [(station, longitude) for station in station_ids]
            gauge_ratios |= dict.fromkeys(
                gauged_ids, structure_factor * location_factor
            )
            expected[ungauged_id] = structure_factor * location_factor
    factors = compute_january_factors(spark, tmp_path, sites, gauge_ratios, longitudes)
    assert {station: factors[station] for station in expected} == pytest.approx(
        expected, rel=0.1
    )


def test_correction_reduces_error_on_held_out_gauges(spark):
    skill_pdf = learning.regional_correction_skill(
        spark, get_data_folder("sf0.1")
    ).toPandas()
    assert skill_pdf["corrected_error"].mean() < 0.8 * skill_pdf["raw_error"].mean()
