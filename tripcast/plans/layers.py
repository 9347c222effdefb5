"""One run over a folder of landed tables, building each layer at most once.

Layers (bronze, silver, weather, history, features) are written to a fresh folder under
the shared checkpoint location and read back, which cuts the lineage: later steps, and
a retried task after a lost executor, read stored Parquet instead of recomputing the
whole chain from raw files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators import features as FE
from tripcast.operators import history
from tripcast.plans import build as B
from tripcast.workspace import new_run_folder, temporary_folder


class Layers:
    def __init__(self, spark: SparkSession, folder: str, name: str = "run", keep: bool = False,
                 months: list[dt.date] | None = None, **ready: DataFrame):
        """``keep`` leaves the run's folder in place when the application ends, for runs whose
        tables, logs or models are results. ``months`` names the pickup months whose trips the job
        reads, if not all: silver and features then hold no others, while history still comes from
        all trips. ``ready`` gives layers to build on by their names, such
        as ``silver`` for other trips than all valid ones, or a ready-made ``calendar``."""
        self.spark = spark
        self.folder = folder
        self.root = (new_run_folder if keep else temporary_folder)(spark, name)
        self.months = months
        self._done: dict[str, DataFrame] = dict(ready)
        self._ready = ready

    def path(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def _once(self, layer: str, make) -> DataFrame:
        if layer not in self._done:
            self._done[layer] = make()
        return self._done[layer]

    # inputs
    def trusted_trips(self) -> DataFrame:
        return B.trips(self.spark, self.folder, "trusted")

    def zones(self) -> DataFrame:
        return B.zone_lookup(self.spark, self.folder)

    def holidays(self) -> DataFrame:
        return B.holidays(self.spark, self.folder)

    def weather_docs(self) -> DataFrame:
        return B.weather_docs(self.spark, self.folder)

    def _read_months(self, trips: DataFrame) -> DataFrame:
        return FE.picked_up_in(trips, self.months) if self.months else trips

    # stored layers
    def silver(self) -> DataFrame:
        def make():
            valid = B.warehouse_silver(self.trusted_trips(), self.zones())
            return B.write_by_pickup_month(self._read_months(valid), self.path("silver"))
        return self._once("silver", make)

    def model_trips(self) -> DataFrame:
        """Silver with values only in the columns that the models' inputs follow from; the others are
        null and take no space. Silver itself, if it is there already."""
        if "silver" in self._done:
            return self.silver()

        def make():
            valid = self._read_months(B.warehouse_silver(self.trusted_trips(), self.zones()))
            stored = B.write_by_pickup_month(valid.select(*FE.MODEL_TRIP_COLUMNS), self.path("model_trips"))
            unused = [F.lit(None).cast(f.dataType).alias(f.name) for f in valid.schema if f.name not in FE.MODEL_TRIP_COLUMNS]
            return stored.select("*", *unused)
        return self._once("model_trips", make)

    def lean(self) -> DataFrame:
        def make():
            B.write_by_pickup_month(B.lean_silver(self.trusted_trips(), self.zones()), self.path("lean"))
            return self.spark.read.parquet(self.path("lean")).select(*B.LEAN_COLUMNS)
        return self._once("lean", make)

    def weather(self) -> DataFrame:
        def make():
            B.save_table(B.weather_features(self.weather_docs()), self.path("weather"), mode="replace")
            return self.spark.read.parquet(self.path("weather"))
        return self._once("weather", make)

    def calendar(self) -> DataFrame:
        return self._once("calendar", lambda: B.trip_calendar(self.spark, self.holidays()))

    def history(self) -> DataFrame:
        def make():
            # Trips are read once and reduced to sums; silver is not stored for this alone.
            whole = self._ready if self.months else self._done
            trips = whole.get("silver", B.warehouse_silver(self.trusted_trips(), self.zones()))
            sums = history.route_months(trips).checkpoint()
            B.write_history(history.history_from_sums(sums, history.months_with_trips(sums)), self.path("history"))
            return self.spark.read.parquet(self.path("history"))
        return self._once("history", make)

    def _stored_features(self, name: str, wanted, source=None) -> DataFrame:
        def make():
            trips, hist = self._read_months((source or self.silver)()), self.history()
            if self.months:
                hist = hist.filter(F.col("snapshot_month").isin(self.months))
            return B.store_features(trips, self.calendar(), self.weather(), hist, self.path(name), wanted)
        return self._once(name, make)

    def features(self) -> DataFrame:
        return self._stored_features("features", lambda feats: feats)

    def trip_columns(self) -> DataFrame:
        """The feature table without what is attached to trips; only these columns are stored."""
        return self._stored_features("trip_columns", lambda feats: feats.select(*FE.trip_columns(feats)))

    def complete(self, columns: list[str] | None = None) -> DataFrame:
        """The feature rows the models can use. Given ``columns``, these are stored without the others."""
        if columns is None:
            return FE.complete_cases(self.features())
        of_models = {*columns} <= {*FE.MODEL_COLUMNS, *FE.MODEL_TRIP_COLUMNS}
        return self._stored_features("complete", lambda feats: FE.complete_cases(feats).select(*columns, B.PICKUP_MONTH),
                                     self.model_trips if of_models else self.silver)
