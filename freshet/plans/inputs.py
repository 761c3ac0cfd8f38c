"""The input tables of a run, and the derived views shared by most jobs."""

import datetime as dt
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from freshet import schemas
from freshet.operators import bias, daily, history, landing, stations
from freshet.operators.joins import can_broadcast, semi_join
from freshet.operators.series import collect_distinct_periods
from freshet.session import create_empty_df, materialize
from freshet.sources.landing import PRODUCTS, get_raw_table
from freshet.sources.locations import Location
from freshet.sources.stations import read_catalogue, read_registry, station_list

# Each input's file name and declared schema.
TABLES = {
    "requested": ("requested_stations", schemas.REQUESTED),
    "registry": ("station_registry", schemas.REGISTRY),
    "catalogue": ("station_meta", schemas.CATALOGUE),
    "reaches": ("reaches", schemas.REACHES),
    "ensembles": ("ensemble_raw", schemas.ENSEMBLES),
    "stats": ("stats_raw", schemas.STATS),
    "observed": ("observed_flows", schemas.OBSERVED),
    "simulated": ("simulated_flows", schemas.SIMULATED),
    "network": ("network_flows", schemas.NETWORK),
    "traits": ("station_traits", schemas.TRAITS),
    "landing": ("landing_files", schemas.LANDING),
    "archive": ("archive_files", schemas.FILES),
}
_STATION_TABLES = ("requested", "registry", "catalogue", "reaches")


class Inputs:
    """Input tables read from a folder of ``{name}.parquet``, with optional keyword overrides.

    Tables are loaded lazily. Forecasts may also come from the raw tables that were ingested into
    the folder. The station tables are optional: without them, a run processes all stations in the
    built-in registry and resolves none by coordinates.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ):
        if unknown := tables.keys() - TABLES.keys():
            raise ValueError(f"unknown input tables: {sorted(unknown)}")
        self.spark = spark
        self._folder = None if folder is None else Location(spark, folder)
        self._given = tables
        self._same_stations_as: Inputs | None = None
        if self._folder and not self._folder.exists():
            raise FileNotFoundError(self._folder.uri)

    def replacing(self, **tables: DataFrame) -> "Inputs":
        """Return a copy with the given tables overridden, reusing resolved stations if unchanged."""
        updated = Inputs(
            self.spark, self._folder and self._folder.uri, **(self._given | tables)
        )
        if tables.keys().isdisjoint(_STATION_TABLES):
            updated._same_stations_as = self
        return updated

    def serving(
        self,
        station_ids: Iterable[str] | None = None,
        registry_csv: str | None = None,
        catalogue_csv: str | None = None,
        encoding: str = "UTF-8",
    ) -> "Inputs":
        """Return these inputs with the station list, registry and catalogue overridden if given."""
        overrides = {}
        if station_ids is not None:
            overrides["requested"] = station_list(self.spark, station_ids)
        if registry_csv is not None:
            overrides["registry"] = read_registry(self.spark, registry_csv)
        if catalogue_csv is not None:
            overrides["catalogue"] = read_catalogue(self.spark, catalogue_csv, encoding)
        return self.replacing(**overrides) if overrides else self

    def __getitem__(self, table: str) -> DataFrame:
        if table in self._given:
            return self._given[table]
        name, schema = TABLES[table]
        if self._folder and self._folder.exists(f"{name}.parquet"):
            return self.spark.read.schema(schema).parquet(
                f"{self._folder.uri}/{name}.parquet"
            )
        if table in PRODUCTS and self._folder and self._folder.exists(table):
            return landing.to_raw_table(
                get_raw_table(self.spark, self._folder.uri, table).read()
            )
        if table == "registry":
            return read_registry(self.spark)
        if table == "requested":
            return self["registry"].select("station_id")
        if table in ("catalogue", "reaches"):
            return create_empty_df(self.spark, schema)
        raise FileNotFoundError(f"this job needs the table {name}")

    def served(self, table: str) -> DataFrame:
        """Filter a table keyed by reach to the reaches of the requested stations."""
        reach_ids = self.stations.select("reach_id")
        time_col = "flow_date" if table == "simulated" else "ts"
        return semi_join(
            self[table], reach_ids, self._n_stations, f"{time_col}, loaded_at"
        )

    @cached_property
    def _n_stations(self) -> int:
        if self._same_stations_as:
            return self._same_stations_as._n_stations
        return self.stations.count()

    @cached_property
    def placed(self) -> DataFrame:
        """Every requested station, with its reach or the reason it could not be resolved."""
        if self._same_stations_as:
            return self._same_stations_as.placed
        return materialize(
            stations.resolve_stations(*(self[name] for name in _STATION_TABLES))
        )

    @cached_property
    def stations(self) -> DataFrame:
        """The requested stations that resolved to a reach."""
        return stations.filter_resolved(self.placed)

    @cached_property
    def issue_dates(self) -> list[dt.date]:
        """The distinct issue dates present in either forecast table."""
        ensembles, stats = (
            self[name].select("issue_date") for name in ("ensembles", "stats")
        )
        return collect_distinct_periods(ensembles.union(stats), "issue_date")

    @cached_property
    def member_days(self) -> DataFrame:
        """The daily ensemble member flows of the stations' reaches."""
        return daily.member_days(self.served("ensembles"))

    @cached_property
    def stat_days(self) -> DataFrame:
        """The daily statistics of the stations' reaches."""
        return daily.compute_daily_stats(self.served("stats"))

    @cached_property
    def gauges(self) -> DataFrame:
        """Each station with its matched history file, if any."""
        return history.match_history_files(self.stations, self["observed"])

    @cached_property
    def observations(self) -> DataFrame:
        """The valid daily observations of each station."""
        use_broadcast = can_broadcast(self._n_stations)
        gauges = self.gauges.hint("broadcast" if use_broadcast else "merge")
        return history.get_station_observations(
            gauges, self["observed"], match_first=use_broadcast
        )

    @cached_property
    def simulation(self) -> DataFrame:
        """The valid daily simulated flows of the stations' reaches."""
        return history.get_valid_simulation(self.served("simulated"))

    @cached_property
    def history(self) -> DataFrame:
        """Each station's daily observations joined with its reach's simulated flows."""
        return history.build_station_history(self.observations, self.simulation)

    @cached_property
    def curves(self) -> DataFrame:
        """Bias curves fitted on the full history."""
        return bias.fit_curves(self.observations, self.simulation, self.stations)
