"""The transformations shared by all boundary jobs, up to but excluding the write step."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from freshet.functions.dates import date_array, in_dates
from freshet.operators import bias, boundary
from freshet.operators.joins import fan_out_to_stations
from freshet.operators.series import collect_distinct_periods
from freshet.plans.inputs import Inputs
from freshet.schemas import FORECAST_KEY, STATION_FORECAST_KEY
from freshet.session import materialize


class Boundaries:
    """The boundaries and rejects of all requested stations for the given issue dates.

    The raw forecasts are read once into a reach-level checkpoint that is reused for rows, files and
    rejects. Without ``curves``, forecasts are also aggregated and formatted per reach, then fanned
    out to stations. With ``curves``, each station's timesteps are bias-corrected before aggregation.
    """

    def __init__(
        self,
        inputs: Inputs,
        issue_dates: Sequence[dt.date],
        curves: DataFrame | None = None,
        average: str = "sum",
    ):
        self.issue_dates = list(issue_dates)
        self._inputs = inputs
        self._curves = curves
        self._average = average
        date_filter = in_dates("issue_date", self.issue_dates)
        daily_df = boundary.with_reject_reason(
            boundary.pair_timesteps(
                inputs.served("ensembles").filter(date_filter),
                inputs.served("stats").filter(date_filter),
            )
        )
        if curves is None:
            daily_df = boundary.aggregate_daily(daily_df, average).selectExpr(
                "*", "false AS bias_corrected"
            )
        self._days = materialize(daily_df)
        self._deliverable = self._days.filter("reason IS NULL")

    def wanted(self) -> DataFrame:
        """Return one row per requested station and issue date, with the station's reach if any."""
        issue_date_expr = f"explode({date_array(self.issue_dates)}) AS issue_date"
        return self._inputs.placed.selectExpr("station_id", issue_date_expr, "reach_id")

    def table(self) -> DataFrame:
        """Return one wide-format row per station, issue date and day."""
        if self._curves is None:
            return boundary.to_wide(
                fan_out_to_stations(self._deliverable, self._inputs.stations)
            )
        return boundary.to_wide(self._corrected_days())

    def bodies(self) -> DataFrame:
        """Return one CSV body per station and issue date."""
        if self._curves is None:
            reach_bodies = boundary.to_csv(self._deliverable, FORECAST_KEY)
            return fan_out_to_stations(reach_bodies, self._inputs.stations).drop(
                "reach_id"
            )
        return boundary.to_csv(self._corrected_days(), STATION_FORECAST_KEY)

    def rejects(self) -> DataFrame:
        """Return each requested station and issue date that has no boundary, with the reason."""
        forecasts = self._days.select(*FORECAST_KEY, "reason").distinct()
        return boundary.rejects(self._inputs.placed, forecasts, self.issue_dates)

    def _corrected_days(self) -> DataFrame:
        # The filter is pushed down to the history scans, so only the forecast months are fitted.
        months = collect_distinct_periods(self._deliverable, bias.CAL_MONTH)
        curves = self._curves.filter(self._curves["cal_month"].isin(months))
        stations = self._inputs.stations
        corrected = bias.correct_days(
            self._deliverable, stations, curves, "members", "stats"
        )
        return boundary.aggregate_daily(corrected, self._average)
