"""The monthly job: merge new gauge and simulation downloads and refresh the curves for daily runs."""

import datetime as dt

from pyspark.sql import DataFrame

from freshet.plans import curves, history
from freshet.plans.inputs import Inputs
from freshet.sources.store import DEFAULT_BUCKETS

# Maps each input table to its series spec and storage subfolder.
_STORED_SERIES = {
    "observed": (history.OBSERVED, "history"),
    "simulated": (history.SIMULATED, "simulation"),
}


def run_monthly(
    inputs: Inputs, folder: str, n_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Merge the downloads in ``inputs`` into ``folder``, and return its refreshed ``curves`` table.

    The downloads may be full or incremental, since curves are fitted from the stored history. The
    curve table tracks which load months have been applied, so all pending months are processed
    after an interrupted or missed run.
    """
    curves_path = f"{folder}/curves"
    applied = curves.get_curve_table(inputs.spark, curves_path).progress
    stored, progress, pending = {}, {}, set()
    for name, (spec, subfolder) in _STORED_SERIES.items():
        table = spec.table(inputs.spark, f"{folder}/{subfolder}", n_buckets)
        spec.merge(inputs[name], table)
        stored[name], progress[name] = (
            table.read().select(*inputs[name].columns),
            table.progress,
        )
        pending |= {
            month for month, _ in progress[name].items() - applied.get(name, {}).items()
        }
    history.sync_simulation_cache(inputs["simulated"], f"{folder}/cache")
    load_months = map(dt.date.fromisoformat, sorted(pending))
    return curves.refresh_curves(
        inputs.replacing(**stored), curves_path, *load_months, progress=progress
    )
