"""Freight revenue of a booking: charges, revenue before and after tax, yield."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.functions import div_half_up, round_half_up, zero_if_null

MONEY = "decimal(18,2)"


def revenue_columns() -> dict[str, F.Column]:
    """Revenue figures of one booking row; NULL amounts count as 0.

    Reported tax is total minus subtotal (so a missing total gives a
    negative tax), not the sum of the tax components, which is erp_gst.
    """
    sub = zero_if_null("sub_total")
    total = zero_if_null("shipment_total")
    weight = F.col("charged_weight_round_off")
    return {
        "rate_per_kg": zero_if_null("rate").cast(MONEY),
        "basic_freight": zero_if_null("basic_freight").cast(MONEY),
        "origin_oda_charge": zero_if_null("pickup_oda").cast(MONEY),
        "dest_oda_charge": zero_if_null("destination_oda").cast(MONEY),
        "total_oda_charge": round_half_up(
            zero_if_null("pickup_oda") + zero_if_null("destination_oda"), 2, MONEY
        ),
        "erp_gst": (zero_if_null("cgst") + zero_if_null("sgst") + zero_if_null("igst")).cast(MONEY),
        "revenue_excl_gst": round_half_up(sub, 2, MONEY),
        "gst_amount": round_half_up(total - sub, 2, MONEY),
        "revenue_incl_gst": round_half_up(total, 2, MONEY),
        # revenue / (kg / 1000) == revenue * 1000 / kg, computed exactly.
        "revenue_per_mt": F.when(
            weight > 0, div_half_up(sub * 1000, weight, 2)
        ).cast(MONEY),
    }


def with_revenue(shipments: DataFrame, names=None) -> DataFrame:
    cols = revenue_columns()
    if names is not None:
        cols = {k: v for k, v in cols.items() if k in names}
    return shipments.withColumns(cols)


def shipment_revenue(active: DataFrame) -> DataFrame:
    """Per active booking: charges, revenue, tax and revenue per tonne."""
    cols = revenue_columns()
    return active.select(
        F.col("id").alias("shipment_id"),
        "shipment_no",
        *[v.alias(k) for k, v in cols.items()],
    )
