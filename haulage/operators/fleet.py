"""How the fleet is used: spells in which a vehicle works, and the time it stands idle between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulage.config import DEFAULT_AS_OF
from haulage.functions import as_of_literal, broadcast_if_bounded
from haulage.operators.linehaul import trip_headers


def vehicle_work_spells(
    trips: DataFrame, runs: DataFrame, vehicles: DataFrame, as_of=DEFAULT_AS_OF, idle_after_hours: int = 120
) -> DataFrame:
    """One row for each spell in which a vehicle kept setting out, on linehaul trips or local runs.

    A spell ends when the vehicle doesn't set out again within
    ``idle_after_hours``. ``idle_hours`` runs from its last start to the
    next spell, or to ``as_of`` after the last one, so long values point to
    vehicles that could be let go. Starts after ``as_of``, and those without
    a vehicle or a time, are left out; a repeated trip header or run counts
    once. Vehicles that never set out have no row.
    """
    clock = as_of_literal(as_of)
    starts = trip_headers(trips).select("vehicle_number_id", F.col("departure_time").alias("at"), F.lit(1).alias("trip"))
    local = runs.dropDuplicates(["run_id"]).select("vehicle_number_id", F.col("started_on").alias("at"), F.lit(0).alias("trip"))
    starts = starts.unionByName(local).where(F.col("vehicle_number_id").isNotNull() & (F.col("at") <= clock))
    spells = starts.groupBy("vehicle_number_id", F.session_window("at", f"{idle_after_hours} hours")).agg(
        F.min("at").alias("spell_start"),
        F.max("at").alias("last_start"),
        F.sum("trip").alias("trips"),
        F.sum(1 - F.col("trip")).alias("local_runs"),
    )
    following = F.lead("spell_start").over(Window.partitionBy("vehicle_number_id").orderBy("spell_start"))
    idle = F.timestamp_diff("SECOND", F.col("last_start"), F.coalesce(following, clock)) / 3600
    names = broadcast_if_bounded(vehicles.select(F.col("id").alias("vehicle_number_id"), "vehicle_no"))
    return (
        spells.withColumn("idle_hours", idle)
        .join(names, "vehicle_number_id", "left")
        .select("vehicle_number_id", "vehicle_no", "spell_start", "last_start", "trips", "local_runs", "idle_hours")
    )
