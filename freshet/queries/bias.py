"""Queries that fit, refresh and apply bias correction curves, and find donor gauges."""

from pyspark.sql import DataFrame, SparkSession

from freshet.functions.dates import in_month
from freshet.operators import bias, stations
from freshet.plans import curves
from freshet.plans.inputs import Inputs
from freshet.queries.daily import CURRENT_ENSEMBLES_SQL, CURRENT_STATS_SQL
from freshet.queries.history import (
    MATCH_HISTORY_FILES_SQL,
    OBSERVED_DAYS_SQL,
    SIMULATION_SQL,
)
from freshet.queries.sql import great_circle_km, nan_as_null, with_ctes
from freshet.queries.stations import RESOLVE_STATION_REACHES_SQL, VALID_POSITIONS_SQL
from freshet.session import new_scratch_path

STATION_SIMULATION_SQL = f"SELECT * FROM ({RESOLVE_STATION_REACHES_SQL}) JOIN ({SIMULATION_SQL}) USING (reach_id)"


def knots_sql(
    observed_sql: str, simulated_sql: str, key_col: str = "station_id"
) -> str:
    """Build SQL for quantile mapping knots per key and month, merging tied simulated flows."""

    def percentiles_sql(source_sql: str, value_col: str) -> str:
        return f"""
        SELECT {key_col}, cal_month, i,
               v[pos // 100 + 1]
                   + (v[(pos + 99) // 100 + 1] - v[pos // 100 + 1]) * (pos % 100 / 100)
                   AS {value_col}
        FROM (SELECT *, (len(v) - 1) * i AS pos
              FROM (SELECT {key_col}, month(flow_date)::INT AS cal_month,
                           list({value_col} ORDER BY {value_col}) AS v
                    FROM ({source_sql}) GROUP BY ALL HAVING count(*) >= 30), range(101) r(i))"""

    return f"""
    SELECT {key_col}, cal_month, min(i)::INT AS knot, sim_cms, avg(obs_cms) AS obs_cms
    FROM ({percentiles_sql(observed_sql, "obs_cms")})
    JOIN ({percentiles_sql(simulated_sql, "sim_cms")}) USING ({key_col}, cal_month, i)
    GROUP BY {key_col}, cal_month, sim_cms"""


def quantile_mapping_sql(
    flows_sql: str, curves_sql: str, key_col: str = "station_id"
) -> str:
    """Build SQL that applies quantile mapping to ``cms`` and adds the result as ``mapped``."""
    return with_ctes(
        """
        SELECT *, lowest IS NOT NULL AS bias_corrected,
               CASE WHEN cms IS NULL OR lowest IS NULL THEN cms
                    WHEN s IS NULL THEN lowest
                    WHEN s.x1 IS NOT NULL THEN s.y0 + (s.y1 - s.y0) * (cms - s.x0) / (s.x1 - s.x0)
                    WHEN s.x0 = 0 THEN s.y0
                    ELSE cms * s.y0 / s.x0 END AS mapped
        FROM among_knots WHERE segment IS NULL""",
        segments=f"""
            SELECT {key_col}, cal_month, sim_cms AS cms,
                   struct_pack(x0 := sim_cms, x1 := lead(sim_cms) OVER w,
                               y0 := obs_cms, y1 := lead(obs_cms) OVER w) AS segment
            FROM ({curves_sql}) WINDOW w AS (PARTITION BY {key_col}, cal_month ORDER BY knot)""",
        among_knots=f"""
            SELECT *, min(segment.y0) OVER curve AS lowest,
                   last_value(segment IGNORE NULLS) OVER (curve ORDER BY cms) AS s
            FROM (SELECT *, month(flow_date) AS cal_month FROM ({flows_sql})
                  UNION ALL BY NAME SELECT * FROM segments)
            WINDOW curve AS (PARTITION BY {key_col}, cal_month)""",
    )


def fit_bias_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Fit simulated-to-observed quantile mappings per station and month; return their knots."""
    curves_df = curves.store_curves(
        Inputs(spark, folder), new_scratch_path(spark, "curves")
    )
    return bias.explode_knots(curves_df)


FIT_BIAS_CURVES_SQL = knots_sql(OBSERVED_DAYS_SQL, STATION_SIMULATION_SQL)


def refresh_bias_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Fit curves without the latest monthly load, then refresh them incrementally with it."""
    inputs = Inputs(spark, folder)
    path = new_scratch_path(spark, "curves")
    month = curves.get_latest_load_month(inputs)
    if month is not None:
        is_prior = f"NOT {in_month('loaded_at', month)}"
        prior_tables = {
            name: inputs[name].filter(is_prior) for name in ("observed", "simulated")
        }
        curves.store_curves(inputs.replacing(**prior_tables), path)
        curves.refresh_curves(inputs, path, month)
    return bias.explode_knots(curves.read_curves(spark, path), "refitted")


REFRESH_BIAS_CURVES_SQL = with_ctes(
    f"""
    SELECT c.*, t.station_id IS NOT NULL AS refitted
    FROM ({FIT_BIAS_CURVES_SQL}) c
    LEFT JOIN touched t ON t.station_id = c.station_id AND t.cal_month = c.cal_month""",
    newest="""
        SELECT date_trunc('month', max(loaded_at)) AS since
        FROM (SELECT loaded_at FROM observed_flows UNION SELECT loaded_at FROM simulated_flows)""",
    touched=f"""
        SELECT station_id, month(flow_date) AS cal_month
        FROM observed_flows JOIN ({MATCH_HISTORY_FILES_SQL}) USING (file_name)
        WHERE loaded_at >= (SELECT since FROM newest)
        UNION
        SELECT station_id, month(flow_date)
        FROM simulated_flows JOIN ({RESOLVE_STATION_REACHES_SQL}) USING (reach_id)
        WHERE loaded_at >= (SELECT since FROM newest)""",
)


def corrected_lists_sql(steps_sql: str) -> str:
    """Build SQL that bias-corrects every element of ``flows`` per station and timestep."""
    exploded_sql = f"""
        SELECT station_id, issue_date, ts, ts::DATE AS flow_date, place, {nan_as_null("raw")} AS cms
        FROM (SELECT *, generate_subscripts(flows, 1) AS place, unnest(flows) AS raw FROM steps)"""
    return with_ctes(
        """
        SELECT station_id, issue_date, ts, coalesce(mapped, flows) AS flows,
               EXISTS (SELECT 1 FROM curves c
                       WHERE c.station_id = steps.station_id AND c.cal_month = month(steps.ts))
                   AS bias_corrected
        FROM steps LEFT JOIN lists USING (station_id, issue_date, ts)""",
        curves=FIT_BIAS_CURVES_SQL,
        steps=f"SELECT * FROM ({RESOLVE_STATION_REACHES_SQL}) JOIN ({steps_sql}) USING (reach_id)",
        lists=f"""
            SELECT station_id, issue_date, ts, list(mapped ORDER BY place) AS mapped
            FROM ({quantile_mapping_sql(exploded_sql, "SELECT * FROM curves")}) GROUP BY ALL""",
    )


def correct_ensembles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's raw member values, bias-corrected where a curve exists."""
    inputs = Inputs(spark, folder)
    return bias.correct_ensembles(
        inputs.served("ensembles"), inputs.stations, inputs.curves
    )


CORRECT_ENSEMBLES_SQL = corrected_lists_sql(CURRENT_ENSEMBLES_SQL)


def correct_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's raw statistics, bias-corrected where a curve exists."""
    inputs = Inputs(spark, folder)
    return bias.correct_stats(inputs.served("stats"), inputs.stations, inputs.curves)


CORRECT_STATS_SQL = with_ctes(
    """
    SELECT station_id, issue_date, ts, flows[1] AS flow_max, flows[2] AS flow_p75,
           flows[3] AS flow_avg, flows[4] AS flow_p25, flows[5] AS flow_min, flows[6] AS high_res,
           bias_corrected
    FROM corrected""",
    corrected=corrected_lists_sql(f"""
        SELECT *, [flow_max, flow_p75, flow_avg, flow_p25, flow_min, high_res] AS flows
        FROM ({CURRENT_STATS_SQL})"""),
)


def nearest_donor_gauge(spark: SparkSession, folder: str) -> DataFrame:
    """For each station without a curve, find the nearest station within 50 km that has one."""
    inputs = Inputs(spark, folder)
    return stations.find_nearest_donors(
        inputs.stations, inputs.curves, inputs["catalogue"]
    )


NEAREST_DONOR_GAUGE_SQL = with_ctes(
    """
    SELECT station_id, donor_id, distance_km, donor_months, same_reach
    FROM network LEFT JOIN best USING (station_id) WHERE n_curves = 0""",
    network=f"""
        SELECT station_id, reach_id, count(DISTINCT cal_month) AS n_curves
        FROM ({RESOLVE_STATION_REACHES_SQL}) LEFT JOIN ({FIT_BIAS_CURVES_SQL}) USING (station_id)
        GROUP BY ALL""",
    located=f"SELECT * FROM network JOIN ({VALID_POSITIONS_SQL}) USING (station_id)",
    best=f"""
        SELECT t.station_id, d.station_id AS donor_id, {great_circle_km("t", "d")} AS distance_km,
               d.n_curves AS donor_months, t.reach_id = d.reach_id AS same_reach
        FROM located t JOIN located d ON d.latitude BETWEEN t.latitude - 0.5 AND t.latitude + 0.5
        WHERE t.n_curves = 0 AND d.n_curves > 0 AND distance_km <= 50
        QUALIFY row_number() OVER (
            PARTITION BY t.station_id ORDER BY round(distance_km, 9), d.station_id) = 1""",
)
