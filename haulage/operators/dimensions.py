"""Cleaned dimensions: one row per branch pincode, pincode and customer.

Dimensions carry duplicates and dirty text. Each is reduced to one row
per key with a grouped aggregate (partial aggregation runs before the
shuffle), then broadcast to the fact side once its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.functions import broadcast_if_bounded, parse_whole_number, pincode_key, zero_if_null


def branch_per_pincode(branches: DataFrame) -> DataFrame:
    """Each usable branch pincode mapped to its lowest-id branch.

    Pincodes that are NULL, blank or '0' after trimming are not usable.
    """
    key = pincode_key("pincode")
    return (
        branches.where(F.col("pincode").isNotNull())
        .withColumn("branch_pincode", key)
        .where(~F.col("branch_pincode").isin("", "0"))
        .groupBy("branch_pincode")
        .agg(F.min(F.struct("id", "branch_name")).alias("first"))
        .select(
            "branch_pincode",
            F.col("first.id").alias("branch_id"),
            F.col("first.branch_name").alias("branch_name"),
        )
    )


GEOGRAPHY_COLUMNS = (
    "zone_name",
    "zone_id",
    "state",
    "city_name",
    "pickup_branch_id",
    "delivery_branch_id",
    "surface_oda_id",
)


def pincode_geography(pincodes: DataFrame) -> DataFrame:
    """One geography row per trimmed pincode; each column is its own maximum.

    Conflicting duplicates therefore may mix values from different rows,
    and '' and '0' stay keys like any other.
    """
    return (
        pincodes.withColumn("pincode", pincode_key("pincode"))
        .groupBy("pincode")
        .agg(*[F.max(c).alias(c) for c in GEOGRAPHY_COLUMNS])
    )


def customer_master(customers: DataFrame) -> DataFrame:
    """One row per customer: greatest name and greatest parsed credit days.

    Credit days that are not a signed whole number count as 0.
    """
    return customers.groupBy("customer_id").agg(
        F.max("customer_name").alias("customer_name"),
        F.max(zero_if_null(parse_whole_number("credit_days"))).cast("int").alias("credit_days"),
    )


class Lookups:
    """Reduced, size-checked dimension sides for the fact joins of one job."""

    def __init__(self, tables):
        self._tables = tables
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = broadcast_if_bounded(build())
        return self._cache[name]

    @property
    def geography(self) -> DataFrame:
        return self._get("geo", lambda: pincode_geography(self._tables.dim_pincode))

    @property
    def branch_map(self) -> DataFrame:
        return self._get("bpp", lambda: branch_per_pincode(self._tables.dim_branch))

    @property
    def customers(self) -> DataFrame:
        return self._get("cust", lambda: customer_master(self._tables.dim_customer))

    @property
    def branches(self) -> DataFrame:
        return self._get("branch", lambda: self._tables.dim_branch.select("id", "branch_name"))

    @property
    def vehicles(self) -> DataFrame:
        return self._get(
            "veh", lambda: self._tables.dim_vehicle.select("id", "vehicle_no", "loading_capacity_kg")
        )
