"""Active shipments enriched with customer, geography, branches and lane.

Every lookup here is a dimension reduced to one row per key and broadcast
after a size check, so the booking fact is never shuffled for them and a
customer or pincode holding a large share of bookings causes no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.config import DEFAULT_RULES, Rules
from haulage.functions import is_active, pincode_key, zero_if_null
from haulage.operators.dimensions import Lookups


def active_shipments(shipments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Bookings of the reported services that are not cancelled."""
    return shipments.where(is_active(rules))


def with_pincode_keys(shipments: DataFrame) -> DataFrame:
    return shipments.withColumns(
        {"_bk_key": pincode_key("bk_pincode"), "_dl_key": pincode_key("dl_pincode")}
    )


def with_geography(shipments: DataFrame, geography: DataFrame) -> DataFrame:
    """Add origin and destination city, zone, area class and fallback branch."""
    origin = geography.select(
        F.col("pincode").alias("_bk_key"),
        F.col("city_name").alias("origin_city"),
        F.col("zone_name").alias("origin_zone"),
        F.col("surface_oda_id").alias("org_oda_type"),
        F.col("pickup_branch_id").alias("_origin_fallback"),
    )
    dest = geography.select(
        F.col("pincode").alias("_dl_key"),
        F.col("city_name").alias("dest_city"),
        F.col("zone_name").alias("dest_zone"),
        F.col("surface_oda_id").alias("dest_oda_type"),
        F.col("delivery_branch_id").alias("_dest_fallback"),
    )
    return shipments.join(origin, "_bk_key", "left").join(dest, "_dl_key", "left")


def lane_name() -> F.Column:
    """'<origin zone> to <destination zone>', NA for a missing zone."""
    return F.concat(
        F.coalesce(F.col("origin_zone"), F.lit("NA")),
        F.lit(" to "),
        F.coalesce(F.col("dest_zone"), F.lit("NA")),
    )


def with_branches(shipments: DataFrame, branch_map: DataFrame) -> DataFrame:
    """Resolve origin and destination branch; needs ``with_geography`` first.

    The branch located at the pincode wins; otherwise the pincode's pickup
    (origin) or delivery (destination) branch.
    """
    origin = branch_map.select(
        F.col("branch_pincode").alias("_bk_key"), F.col("branch_id").alias("_origin_bm")
    )
    dest = branch_map.select(
        F.col("branch_pincode").alias("_dl_key"), F.col("branch_id").alias("_dest_bm")
    )
    return (
        shipments.join(origin, "_bk_key", "left")
        .join(dest, "_dl_key", "left")
        .withColumns(
            {
                "origin_branch_id": F.coalesce("_origin_bm", "_origin_fallback"),
                "origin_branch_mapping_source": F.when(
                    F.col("_origin_bm").isNotNull(), F.lit("BranchMaster Pincode")
                )
                .when(
                    F.col("_origin_fallback").isNotNull(),
                    F.lit("Pincode PickupBranchId Fallback"),
                )
                .otherwise(F.lit("Origin Branch Not Mapped")),
                "dest_branch_id": F.coalesce("_dest_bm", "_dest_fallback"),
            }
        )
    )


def lane_shipments(
    tables, rules: Rules = DEFAULT_RULES, lookups: Lookups | None = None, bookings: DataFrame | None = None
):
    """Active bookings with geography and ``lane_name`` (no branch lookups).

    ``bookings`` are active ones to use instead of all; they keep their further columns.
    """
    lookups = lookups or Lookups(tables)
    s = with_pincode_keys(active_shipments(tables.fct_shipment, rules) if bookings is None else bookings)
    return with_geography(s, lookups.geography).withColumn("lane_name", lane_name())


def routed_shipments(
    tables, rules: Rules = DEFAULT_RULES, lookups: Lookups | None = None, bookings: DataFrame | None = None
):
    """Active bookings, or the given ones of them, with geography, lane and resolved branches."""
    lookups = lookups or Lookups(tables)
    return with_branches(lane_shipments(tables, rules, lookups, bookings), lookups.branch_map)


def shipment_branch_resolution(tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Origin and destination branch of each active booking, with the rule that fired."""
    return routed_shipments(tables, rules).select(
        F.col("id").alias("shipment_id"),
        "shipment_no",
        "origin_branch_id",
        "origin_branch_mapping_source",
        "dest_branch_id",
    )


def invoice_totals(invoices: DataFrame) -> DataFrame:
    """Goods value per docket; unreadable invoice text counts as 0."""
    from haulage.functions import parse_plain_decimal

    return invoices.groupBy("shipment_no").agg(
        F.sum(zero_if_null(parse_plain_decimal("invoice_value")))
        .cast("decimal(18,2)")
        .alias("total_invoice_value"),
        F.count(F.lit(1)).alias("invoice_rows"),
    )


def volumetric_totals(volumetric: DataFrame) -> DataFrame:
    """Measured packages and weights per (shipment_id, shipment_no); NULL as 0."""
    return volumetric.groupBy("shipment_id", "shipment_no").agg(
        F.sum(zero_if_null("pkgs")).cast("bigint").alias("cft_packages"),
        F.sum(zero_if_null("total_cft_weight")).cast("decimal(18,3)").alias("total_cft_weight"),
        F.sum(zero_if_null("total_act_weight"))
        .cast("decimal(18,3)")
        .alias("total_act_weight_from_cft"),
        F.sum(zero_if_null("selected_weight")).cast("decimal(18,3)").alias("selected_cft_weight"),
    )


def charged_weight_mt() -> F.Column:
    # kg / 1000 is exact at the division's scale, so one rounding suffices.
    return F.round(zero_if_null("charged_weight_round_off") / 1000, 3).cast("decimal(18,3)")


def base_shipments(tables, rules: Rules = DEFAULT_RULES, lookups: Lookups | None = None):
    """Active bookings with customer, geography, branches, lane, weights and goods value."""
    lookups = lookups or Lookups(tables)
    s = routed_shipments(tables, rules, lookups)
    inv = invoice_totals(tables.fct_invoices).select("shipment_no", "total_invoice_value")
    s = (
        s.join(lookups.customers, s.bill_to_id == lookups.customers.customer_id, "left")
        .drop("customer_id")
        .join(inv, "shipment_no", "left")
    )
    return s.select(
        F.col("id").alias("shipment_id"),
        "shipment_no",
        "shipment_date",
        F.col("bill_to_id").alias("customer_id"),
        "customer_name",
        "credit_days",
        "origin_city",
        "origin_zone",
        "origin_branch_id",
        "origin_branch_mapping_source",
        "org_oda_type",
        "dest_city",
        "dest_zone",
        "dest_branch_id",
        "dest_oda_type",
        "lane_name",
        "pieces",
        F.col("actual_weight").alias("actual_weight_kg"),
        F.col("charged_weight_round_off").alias("charged_weight_kg"),
        charged_weight_mt().alias("charged_weight_mt"),
        F.coalesce(F.nullif(F.col("total_invoice_value"), F.lit(0)), F.col("declared_value"))
        .cast("decimal(18,2)")
        .alias("invoice_value"),
    )
