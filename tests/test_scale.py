"""Tests for query plan properties that matter on a cluster, such as shuffles, pushdown and skew."""

import contextlib
import io
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from freshet import session
from freshet.operators import bias, daily, high_flow, joins
from freshet.operators import verification as scores
from freshet.operators.boundary import rejects
from freshet.operators.history import get_valid_simulation
from freshet.operators.stations import group_stations_into_sites
from freshet.plans.inputs import TABLES, Inputs
from freshet.queries import boundary, verification
from tests.compare import assert_same_rows, get_data_folder, run_sql
from tests.tables import ISSUE_DATE, make_dataframe


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@pytest.fixture
def inputs(spark, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    return Inputs(spark, get_data_folder("sf0.001"))


def test_loads_are_partially_aggregated_before_first_shuffle_without_python_udfs(
    inputs,
):
    for daily_df in (
        daily.member_days(inputs["ensembles"]),
        daily.compute_daily_stats(inputs["stats"]),
    ):
        plan = get_query_plan(daily_df)
        assert plan.count("Exchange") == 2
        assert "partial_max_by" in plan.rpartition("Exchange")[2]
        assert "Python" not in plan


def test_filter_is_pushed_down_to_scan(inputs):
    plan = get_query_plan(
        daily.compute_daily_stats(inputs["stats"]).filter(
            "issue_date = DATE '2024-02-29'"
        )
    )
    assert "EqualTo(issue_date,2024-02-29)" in plan
    assert "high_res" not in plan


def test_top_reaches_apply_partial_limit_before_shuffle(inputs):
    top_reaches_df = high_flow.rank_top_reaches(
        daily.compute_daily_stats(inputs["stats"]),
        get_valid_simulation(inputs["simulated"]),
    )
    assert "row_number(), 5, Partial" in get_query_plan(top_reaches_df)


@pytest.mark.parametrize("max_salted", [1, 100])
def test_skewed_reach_is_salted_across_partitions(
    spark, settings, monkeypatch, max_salted
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", max_salted)
    stations_df = spark.range(6000).selectExpr(
        "string(id) AS station_id", "if(id < 4000, 0, id % 20 + 1) AS reach_id"
    )
    joined_df = joins.fan_out_to_stations(spark.range(30).toDF("reach_id"), stations_df)
    assert_same_rows(joined_df.select(*stations_df.columns), stations_df)
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 6000 / 4


def test_lookup_join_salts_skewed_key_when_too_large_to_broadcast(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(600_000).selectExpr(
        "id", "if(id < 400000, 0, id % 5) AS key"
    )
    lookup_df = spark.range(4).selectExpr("id AS key", "id + 1 AS value")
    joined_df = joins.lookup_join(
        skewed_df, lookup_df, "key", joins.MAX_BROADCAST_ROWS + 1, "id"
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("value").alias("count")
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 600_000 / 3


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (boundary.corrected_boundary_run, boundary.CORRECTED_BOUNDARY_RUN_SQL),
        (boundary.station_rejects, boundary.STATION_REJECTS_SQL),
        (verification.high_flow_reliability, verification.HIGH_FLOW_RELIABILITY_SQL),
    ],
    ids=["boundary", "rejects", "reliability"],
)
def test_results_are_unchanged_when_stations_exceed_broadcast_limit(
    spark, settings, monkeypatch, awkward_folder, query, sql
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    plan = get_query_plan(Inputs(spark, awkward_folder).history)
    assert plan.count("BroadcastExchange") == plan.count(
        f"(limit={joins.MAX_SALTED_KEYS},"
    )
    assert_same_rows(query(spark, awkward_folder), run_sql(awkward_folder, sql))


@pytest.mark.parametrize("table", ["stats", "simulated"])
def test_served_rows_are_independent_of_station_count(inputs, monkeypatch, table):
    reach_id = inputs[table].first().reach_id
    registry_df = make_dataframe(inputs.spark, "registry", [("A", reach_id)])
    inputs = inputs.serving(["A"]).replacing(registry=registry_df)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(
        inputs.served(table), inputs[table].filter(f"reach_id = {reach_id}")
    )


def test_complete_registry_avoids_scanning_catalogue_and_reaches(spark):
    def make_failing_df(table_name):
        error_expr = f"CAST(raise_error(string(id)) AS STRUCT<{TABLES[table_name][1]}>)"
        return spark.range(1).selectExpr(f"inline(array({error_expr}))")

    inputs = Inputs(
        spark,
        catalogue=make_failing_df("catalogue"),
        reaches=make_failing_df("reaches"),
    )
    assert inputs.stations.count() == 29


def build_skewed_joins(spark):
    """Return join builders over 3000 stations, of which a third share a reach and a third have none."""
    placements_df = spark.range(3000).selectExpr(
        "string(id) AS station_id",
        "CASE WHEN id < 1000 THEN 0 WHEN id < 2000 THEN id END AS reach_id",
        "if(id < 2000, NULL, 'no_reach') AS reason",
    )
    stations_df = placements_df.filter("reason IS NULL").drop("reason")
    flow_date_expr = f"DATE '{ISSUE_DATE}' AS flow_date"
    observed_df = stations_df.selectExpr(
        "*", flow_date_expr, "'f' AS file_name", "1D AS obs_cms"
    )
    reaches_df = stations_df.select("reach_id").distinct()
    simulated_df = reaches_df.selectExpr("*", flow_date_expr, "1D AS sim_cms")
    forecasts_df = reaches_df.selectExpr(
        "*", flow_date_expr, "flow_date AS issue_date", "'day_mismatch' AS reason"
    )
    catalogue_df = stations_df.selectExpr(
        "*",
        "0L AS src_order",
        "'SW' AS category",
        "reach_id / 50 AS latitude",
        "0D AS longitude",
    )
    return {
        "cases": lambda: scores._build_verification_cases(
            forecasts_df, observed_df, stations_df
        ),
        "curves": lambda: bias.fit_curves(
            observed_df, simulated_df, stations_df, segments=1, min_sample=1
        ),
        "rejects": lambda: rejects(placements_df, forecasts_df, [ISSUE_DATE]),
        "sites": lambda: group_stations_into_sites(catalogue_df),
    }


@pytest.mark.parametrize("join", ["cases", "curves", "rejects", "sites"])
def test_stations_on_skewed_reach_are_spread_across_partitions(
    spark, settings, monkeypatch, join
):
    monkeypatch.setattr(joins, "_LOOKUPS_PER_SHARD", joins.STATIONS_PER_SHARD)
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    partition_counts_df = (
        build_skewed_joins(spark)[join]()
        .checkpoint()
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 600


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
