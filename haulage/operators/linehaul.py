"""Linehaul operations: trips, legs, lanes between branches, vehicles and checks.

Trip headers are reduced to one row per (fyear, trip_id) first; repeated
headers are identical copies, so a grouped ``max`` of each column is exact
and stays a partial aggregate. Loading lines are reduced per (trip, docket)
by ``trip_shipment_weight`` before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.functions import broadcast_if_bounded, month_start, zero_if_null
from haulage.operators.allocation import (
    TRIP_KEYS,
    line_weight,
    trip_cost_share_frame,
    trip_shipment_weight,
    trip_totals,
)

MONEY = "decimal(18,2)"
WEIGHT = "decimal(18,3)"
HEADER_FIELDS = ("origin_branch_id", "dest_branch_id", "vehicle_number_id", "departure_time", "hire_amount")


def trip_headers(trips: DataFrame) -> DataFrame:
    """One row per trip key with its header fields and ``header_rows``."""
    return trips.groupBy(*TRIP_KEYS).agg(
        *[F.max(c).alias(c) for c in HEADER_FIELDS],
        F.count(F.lit(1)).alias("header_rows"),
    )


def _trip_weights(manifest: DataFrame) -> DataFrame:
    return trip_totals(trip_shipment_weight(manifest))


def _ratio(num, den) -> F.Column:
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def trip_cost_reconciliation(manifest: DataFrame, trips: DataFrame) -> DataFrame:
    """Hire charged per trip against what the allocation handed to dockets."""
    shares = trip_cost_share_frame(manifest, trips).groupBy(*TRIP_KEYS).agg(
        F.sum(F.when(F.col("shipment_no").isNotNull(), F.col("share"))).alias("_known"),
        F.sum(F.when(F.col("shipment_no").isNull(), F.col("share"))).alias("_unknown"),
    )
    h = trip_headers(trips).select(*TRIP_KEYS, "header_rows", "hire_amount")
    out = h.join(shares, TRIP_KEYS, "left").select(
        *TRIP_KEYS,
        "header_rows",
        zero_if_null("hire_amount").cast(MONEY).alias("hire_amount"),
        (zero_if_null("hire_amount") * F.col("header_rows")).cast(MONEY).alias("charged_hire"),
        F.round(zero_if_null("_known"), 2).cast(MONEY).alias("allocated_to_shipments"),
        F.round(zero_if_null("_unknown"), 2).cast(MONEY).alias("allocated_to_unknown"),
    )
    return out.withColumn(
        "unallocated",
        (F.col("charged_hire") - F.col("allocated_to_shipments") - F.col("allocated_to_unknown")).cast(
            MONEY
        ),
    )


def trip_utilization(manifest: DataFrame, trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Load against vehicle capacity, and hire per loaded kilogram, per trip."""
    cap = broadcast_if_bounded(
        vehicles.select(F.col("id").alias("vehicle_number_id"), "loading_capacity_kg")
    )
    t = (
        trip_headers(trips)
        .join(_trip_weights(manifest), TRIP_KEYS, "left")
        .join(cap, "vehicle_number_id", "left")
    )
    loaded = zero_if_null("trip_total_weight_kg").cast(WEIGHT)
    return t.select(
        *TRIP_KEYS,
        "vehicle_number_id",
        "departure_time",
        "hire_amount",
        "loading_capacity_kg",
        loaded.alias("loaded_weight_kg"),
        zero_if_null("trip_shipment_count").cast("bigint").alias("shipment_count"),
        _ratio(loaded, F.col("loading_capacity_kg")).alias("utilization"),
        F.when(F.col("hire_amount").isNotNull(), _ratio(F.col("hire_amount"), loaded)).alias(
            "cost_per_kg"
        ),
    )


def shipment_linehaul_legs(manifest: DataFrame, trips: DataFrame) -> DataFrame:
    """Each docket's trips in departure order, with its end branches.

    A docket rides a handful of trips, so its sorted list is small; the
    grouping itself is a shuffle on the docket number.
    """
    legs = (
        manifest.where(
            F.col("shipment_no").isNotNull() & F.col("fyear").isNotNull() & F.col("trip_id").isNotNull()
        )
        .select("shipment_no", *TRIP_KEYS)
        .distinct()
        .join(trip_headers(trips).withColumn("_has", F.lit(True)), TRIP_KEYS, "left")
    )
    leg = F.struct(
        F.col("_has").isNull().alias("no_header"),
        F.col("departure_time").alias("departure_time"),
        F.col("fyear").alias("fyear"),
        F.col("trip_id").alias("trip_id"),
        F.col("origin_branch_id").alias("origin"),
        F.col("dest_branch_id").alias("dest"),
    )
    g = legs.groupBy("shipment_no").agg(
        F.count(F.lit(1)).alias("legs"),
        F.array_sort(F.collect_list(leg)).alias("_legs"),
        F.min("departure_time").alias("first_departure"),
        F.max("departure_time").alias("last_departure"),
    )
    return g.select(
        "shipment_no",
        "legs",
        F.transform("_legs", lambda x: x["trip_id"]).alias("trip_ids"),
        "first_departure",
        "last_departure",
        F.get(F.col("_legs"), 0)["origin"].alias("first_origin_branch_id"),
        F.element_at(F.col("_legs"), -1)["dest"].alias("last_dest_branch_id"),
    )


def branch_pair_linehaul_summary(manifest: DataFrame, trips: DataFrame) -> DataFrame:
    """Trips, hire, weight and dockets per (origin, destination) branch pair."""
    pair = ["origin_branch_id", "dest_branch_id"]
    h = trip_headers(trips)
    per_pair = (
        h.join(_trip_weights(manifest), TRIP_KEYS, "left")
        .groupBy(*pair)
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum(zero_if_null("hire_amount")).cast(MONEY).alias("hire_amount"),
            F.sum(zero_if_null("trip_total_weight_kg")).cast(WEIGHT).alias("loaded_weight_kg"),
        )
    )
    dockets = (
        manifest.where(F.col("shipment_no").isNotNull())
        .select(*TRIP_KEYS, "shipment_no")
        .join(h.select(*TRIP_KEYS, *pair), TRIP_KEYS, "inner")
        .groupBy(*pair)
        .agg(F.count_distinct("shipment_no").alias("dockets"))
    )
    cond = [per_pair[c].eqNullSafe(dockets[c]) for c in pair]
    return per_pair.join(dockets, cond, "left").select(
        *[per_pair[c] for c in pair],
        "trips",
        "hire_amount",
        "loaded_weight_kg",
        zero_if_null(dockets["dockets"]).cast("bigint").alias("dockets"),
    )


def vehicle_load_factor_monthly(manifest: DataFrame, trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Trips, weight and load factor per vehicle and departure month."""
    cap = broadcast_if_bounded(
        vehicles.select(F.col("id").alias("vehicle_number_id"), F.col("loading_capacity_kg").alias("capacity_kg"))
    )
    t = (
        trip_headers(trips)
        .where(F.col("vehicle_number_id").isNotNull())
        .join(_trip_weights(manifest), TRIP_KEYS, "left")
    )
    agg = t.groupBy("vehicle_number_id", month_start("departure_time").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(zero_if_null("trip_total_weight_kg")).cast(WEIGHT).alias("loaded_weight_kg"),
    )
    return agg.join(cap, "vehicle_number_id", "left").select(
        "vehicle_number_id",
        "month",
        "trips",
        "loaded_weight_kg",
        "capacity_kg",
        _ratio(F.col("loaded_weight_kg"), F.col("capacity_kg") * F.col("trips")).alias("load_factor"),
    )


def manifest_weight_variance(manifest: DataFrame, shipments: DataFrame) -> DataFrame:
    """Loaded weight per (trip, docket) against the docket's booked weight."""
    booked = shipments.groupBy("shipment_no").agg(F.max("actual_weight").alias("booked_weight_kg"))
    groups = trip_shipment_weight(manifest).where(F.col("shipment_no").isNotNull())
    return (
        groups.join(booked.where(F.col("booked_weight_kg") > 0), "shipment_no", "inner")
        .select(
            *TRIP_KEYS,
            "shipment_no",
            F.col("shipment_linehaul_weight_kg").alias("loaded_weight_kg"),
            F.col("booked_weight_kg").cast(WEIGHT).alias("booked_weight_kg"),
        )
        .withColumn("ratio", _ratio(F.col("loaded_weight_kg"), F.col("booked_weight_kg")))
    )


def _key_item(a: str, b: str) -> F.Column:
    return F.concat(F.col(a).cast("string"), F.lit("/"), F.col(b).cast("string"))


def check_rows(df: DataFrame, name: str, item: F.Column, n: F.Column) -> DataFrame:
    return df.select(F.lit(name).alias("check"), item.alias("item"), n.cast("bigint").alias("n"))


def _totals_check(row: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row frame of whole-table counts into (check, 'all', n) rows."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return row.select(
        F.expr(f"stack({len(names)}, {pairs}) as (check, n)")
    ).select("check", F.lit("all").alias("item"), F.col("n").cast("bigint").alias("n"))


def linehaul_integrity(manifest: DataFrame, trips: DataFrame, shipments: DataFrame) -> DataFrame:
    """Broken or suspicious linehaul records, as (check, item, n) rows with n > 0."""
    header_keys = trips.groupBy(*TRIP_KEYS).agg(F.count(F.lit(1)).alias("rows"))
    keyed = manifest.where(F.col("fyear").isNotNull() & F.col("trip_id").isNotNull())
    line_keys = keyed.groupBy(*TRIP_KEYS).agg(F.count(F.lit(1)).alias("lines"))
    docket_lines = manifest.where(F.col("shipment_no").isNotNull()).groupBy("shipment_no").agg(
        F.count(F.lit(1)).alias("lines")
    )
    known = shipments.select("shipment_no").distinct()
    totals = manifest.agg(
        F.count_if(F.col("trip_id").isNull()).alias("line_missing_trip"),
        F.count_if(F.col("fyear").isNull()).alias("line_missing_fyear"),
        F.count_if(F.col("shipment_no").isNull()).alias("line_missing_shipment"),
        F.count_if(line_weight() < 0).alias("negative_weight"),
    )
    copies = manifest.groupBy(*manifest.columns).agg(F.count(F.lit(1)).alias("c")).agg(
        F.sum(F.col("c") - 1).alias("line_repeated")
    )
    parts = [
        check_rows(
            line_keys.join(header_keys, TRIP_KEYS, "left_anti"),
            "trip_without_header",
            _key_item("fyear", "trip_id"),
            F.col("lines"),
        ),
        check_rows(
            header_keys.where(F.col("rows") >= 2), "header_repeated", _key_item("fyear", "trip_id"), F.col("rows")
        ),
        check_rows(
            header_keys.join(line_keys, TRIP_KEYS, "left_anti"),
            "trip_without_lines",
            _key_item("fyear", "trip_id"),
            F.col("rows"),
        ),
        _totals_check(totals, ["line_missing_trip", "line_missing_fyear", "line_missing_shipment"]),
        check_rows(
            docket_lines.join(known, "shipment_no", "left_anti"),
            "line_unknown_shipment",
            F.col("shipment_no"),
            F.col("lines"),
        ),
        _totals_check(totals, ["negative_weight"]),
        _totals_check(copies, ["line_repeated"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("n") > 0)
