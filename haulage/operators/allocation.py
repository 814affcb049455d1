"""Linehaul cost allocation: each trip's truck hire split over its dockets.

Plan shape: loading lines are reduced to one weight per (trip, docket)
with a partial aggregate, trip totals and header totals are grouped
aggregates too, and shares come from joining the per-trip rows back onto
the docket groups. No step holds a whole trip in one task except the
cent-exact split, which must rank a trip's dockets.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulage.functions import div_half_up, zero_if_null

TRIP_KEYS = ["fyear", "trip_id"]


def line_weight() -> F.Column:
    """A loading line's weight: total_weight if positive, else wtloaded, else 0."""
    return F.when(F.col("total_weight") > 0, F.col("total_weight")).otherwise(
        zero_if_null("wtloaded")
    )


def trip_shipment_weight(manifest: DataFrame) -> DataFrame:
    """Weight of each docket on each trip; lines without a trip are ignored."""
    return (
        manifest.where(F.col("trip_id").isNotNull())
        .groupBy("fyear", "trip_id", "shipment_no")
        .agg(F.sum(line_weight()).cast("decimal(18,3)").alias("shipment_linehaul_weight_kg"))
    )


def trip_totals(groups: DataFrame, weight: str = "shipment_linehaul_weight_kg") -> DataFrame:
    """Per trip: total weight of its docket groups and count of named dockets."""
    return groups.groupBy(*TRIP_KEYS).agg(
        F.sum(zero_if_null(weight)).cast("decimal(18,3)").alias("trip_total_weight_kg"),
        F.count("shipment_no").alias("trip_shipment_count"),
    )


def trip_hire(trips: DataFrame, keys=TRIP_KEYS) -> DataFrame:
    """Per trip header key: summed hire (NULL as 0) and number of header rows."""
    return trips.groupBy(*keys).agg(
        F.sum(zero_if_null("hire_amount")).cast("decimal(20,2)").alias("hire_total"),
        F.count(F.lit(1)).alias("header_rows"),
    )


def cost_shares(groups: DataFrame, weight: str, hire: DataFrame, keys=TRIP_KEYS) -> DataFrame:
    """Attach trip weight W, docket count C, hire H and the 6-place share.

    share = H*w/W when W > 0, else H/C when C > 0, else 0. Groups whose key
    has a NULL part match no trip, so W, C and H are 0 for them.
    """
    totals = groups.groupBy(*keys).agg(
        F.sum(zero_if_null(weight)).cast("decimal(20,3)").alias("W"),
        F.count("shipment_no").alias("C"),
        F.count(F.lit(1)).alias("G"),
    )
    w = zero_if_null(weight).cast("decimal(20,3)")
    big_w = zero_if_null("W").cast("decimal(20,3)")
    c = zero_if_null("C")
    h = zero_if_null("hire_total").cast("decimal(20,2)")
    # Both quotients have result type decimal(38,6): the division itself
    # rounds half up to 6 places, from an exact quotient.
    by_weight = F.try_divide(h * w, big_w)
    by_count = F.try_divide(h.cast("decimal(38,2)"), c)
    # Null-safe keys keep filters out of the totals' side, so that both sides read one shuffle of the groups.
    totals = totals.withColumnsRenamed({key: f"_{key}" for key in keys})
    same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    has_key = reduce(and_, (F.col(key).isNotNull() for key in keys))
    return (
        groups.join(totals, same, "left")
        .drop(*(f"_{key}" for key in keys))
        .withColumns({name: F.when(has_key, F.col(name)) for name in ("W", "C", "G")})
        .join(hire, list(keys), "left")
        .withColumn(
            "share",
            F.when(big_w > 0, by_weight)
            .when(c > 0, by_count)
            .otherwise(F.lit(0))
            .cast("decimal(24,6)"),
        )
        .withColumn("header_rows", zero_if_null("header_rows"))
    )


def trip_cost_share_frame(manifest: DataFrame, trips: DataFrame) -> DataFrame:
    """Docket groups with W, C, G, H, header count and share (internal columns)."""
    groups = trip_shipment_weight(manifest)
    return cost_shares(groups, "shipment_linehaul_weight_kg", trip_hire(trips))


def trip_cost_shares(manifest: DataFrame, trips: DataFrame) -> DataFrame:
    """Each docket's share of each trip's hire, to 6 places."""
    f = trip_cost_share_frame(manifest, trips)
    return f.select(
        "fyear",
        "trip_id",
        "shipment_no",
        F.col("shipment_linehaul_weight_kg").alias("shipment_weight_kg"),
        zero_if_null("W").cast("decimal(18,3)").alias("trip_weight_kg"),
        zero_if_null("C").cast("bigint").alias("trip_shipment_count"),
        zero_if_null("hire_total").cast("decimal(18,2)").alias("hire_amount"),
        "share",
    )


def shipment_linehaul_cost(manifest: DataFrame, trips: DataFrame) -> DataFrame:
    """Linehaul cost per docket: its 6-place shares summed, rounded once to cents.

    Leftover cents are not redistributed. The weight total counts each group
    once per header row of its trip (once when the trip has no header).
    """
    return docket_costs(trip_cost_share_frame(manifest, trips))


def docket_costs(share_frame: DataFrame) -> DataFrame:
    """Per docket: summed shares rounded once, and weight counted per header row."""
    # The group without a docket leaves by its count: a filter on the docket would reach the manifest on one side only.
    return (
        share_frame.groupBy("shipment_no")
        .agg(
            F.round(F.sum("share"), 2).cast("decimal(18,2)").alias("allocated_linehaul_cost"),
            F.sum(
                F.col("shipment_linehaul_weight_kg") * F.greatest(F.col("header_rows"), F.lit(1))
            )
            .cast("decimal(18,3)")
            .alias("total_linehaul_weight_kg"),
            F.count("shipment_no").alias("named"),
        )
        .where(F.col("named") > 0)
        .drop("named")
    )


def _floor_div(n, d) -> F.Column:
    """Floor of n / d for whole-number decimals with d > 0."""
    return ((n - F.pmod(n, d)) / d).cast("decimal(38,0)")


def trip_cost_shares_cent_exact(manifest: DataFrame, trips: DataFrame) -> DataFrame:
    """Whole-cent shares whose sum per trip equals the trip's rounded total.

    Largest-remainder method: every group gets its exact share rounded down
    to the cent; the cents still missing from the trip total go one each to
    the groups with the largest remainders (ties by docket, NULL last).
    """
    f = trip_cost_share_frame(manifest, trips)
    hc = (zero_if_null("hire_total") * 100).cast("decimal(38,0)")
    wg = (zero_if_null("shipment_linehaul_weight_kg") * 1000).cast("decimal(38,0)")
    big_wg = (zero_if_null("W") * 1000).cast("decimal(38,0)")
    c = zero_if_null("C").cast("decimal(38,0)")
    g = zero_if_null("G").cast("decimal(38,0)")
    by_weight = F.col("W") > 0
    by_count = ~by_weight & (F.col("C") > 0)
    num = F.when(by_weight, hc * wg).when(by_count, hc).otherwise(F.lit(0)).cast("decimal(38,0)")
    den = F.when(by_weight, big_wg).when(by_count, c).otherwise(F.lit(1)).cast("decimal(38,0)")
    # Trip total in cents: the whole hire when split by weight, else the
    # rounded sum of the G equal shares.
    total = F.when(by_weight, hc).when(
        by_count, div_half_up(hc * g, c, 0, den_scale=0).cast("decimal(38,0)")
    ).otherwise(F.lit(0))
    trip = Window.partitionBy(*TRIP_KEYS)
    ranked = trip.orderBy(F.col("remainder").desc(), F.col("shipment_no").asc_nulls_last())
    return (
        f.withColumn("num", num)
        .withColumn("den", den)
        .withColumn("base_cents", _floor_div(F.col("num"), F.col("den")))
        .withColumn("remainder", F.pmod(F.col("num"), F.col("den")))
        .withColumn("trip_cents", total.cast("decimal(38,0)"))
        .withColumn("missing", F.col("trip_cents") - F.sum("base_cents").over(trip))
        .withColumn("pos", F.row_number().over(ranked))
        .select(
            "fyear",
            "trip_id",
            "shipment_no",
            (
                (F.col("base_cents") + F.when(F.col("pos") <= F.col("missing"), 1).otherwise(0))
                / 100
            )
            .cast("decimal(18,2)")
            .alias("share_cents"),
        )
    )


def docket_cft_weight(volumetric: DataFrame) -> DataFrame:
    """Measured volumetric weight per docket (NULL counts as 0)."""
    return volumetric.groupBy("shipment_no").agg(
        F.sum(zero_if_null("total_cft_weight")).cast("decimal(18,3)").alias("cft_weight_kg")
    )


def allocate_by_volumetric_weight(
    manifest: DataFrame, trips: DataFrame, volumetric: DataFrame
) -> DataFrame:
    """Linehaul hire split by each docket's measured volumetric weight."""
    groups = (
        manifest.where(F.col("trip_id").isNotNull())
        .select("fyear", "trip_id", "shipment_no")
        .distinct()
        .join(docket_cft_weight(volumetric), "shipment_no", "left")
        .withColumn("cft_weight_kg", zero_if_null("cft_weight_kg").cast("decimal(18,3)"))
    )
    f = cost_shares(groups, "cft_weight_kg", trip_hire(trips))
    return (
        f.where(F.col("shipment_no").isNotNull())
        .groupBy("shipment_no")
        .agg(
            F.first("cft_weight_kg").alias("cft_weight_kg"),
            F.round(F.sum("share"), 2).cast("decimal(18,2)").alias("allocated_linehaul_cost_cft"),
        )
    )


def allocate_run_cost(
    run_lines: DataFrame, run_costs: DataFrame, run_keys: list[str], weight: str
) -> DataFrame:
    """Split each run's vehicle cost over the dockets on it.

    ``run_lines`` holds one row per docket stop (``run_keys``, shipment_no,
    ``weight``); ``run_costs`` one row per run with ``hire_amount``. Shares
    follow the linehaul rule: by weight when the run has weight, else equally
    per docket. Returns one row per docket with its summed cost in cents.
    """
    groups = run_lines.groupBy(*run_keys, "shipment_no").agg(
        F.sum(zero_if_null(weight)).cast("decimal(18,3)").alias("weight_kg")
    )
    f = cost_shares(groups, "weight_kg", trip_hire(run_costs, run_keys), keys=run_keys)
    return (
        f.where(F.col("shipment_no").isNotNull())
        .groupBy("shipment_no")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.sum("weight_kg").cast("decimal(18,3)").alias("weight_kg"),
            F.round(F.sum("share"), 2).cast("decimal(18,2)").alias("allocated_cost"),
        )
    )
