"""Declared schemas of the twelve freight tables.

Tables are always read with these schemas, never inferred, so a drifting
extract fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
KG = DecimalType(18, 3)
TS = TimestampNTZType()


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, StructType] = {
    "fct_shipment": _struct(
        ("id", LongType()),
        ("shipment_no", StringType()),
        ("shipment_date", TS),
        ("service_type_id", IntegerType()),
        ("mode_id", IntegerType()),
        ("contract_type_id", IntegerType()),
        ("bill_to_id", LongType()),
        ("bk_pincode", StringType()),
        ("dl_pincode", StringType()),
        ("pieces", IntegerType()),
        ("packages", IntegerType()),
        ("actual_weight", KG),
        ("charged_weight_round_off", KG),
        ("volumetric_weight", KG),
        ("declared_value", MONEY),
        ("rate", MONEY),
        ("basic_freight", MONEY),
        ("pickup_oda", MONEY),
        ("destination_oda", MONEY),
        ("sub_total", MONEY),
        ("cgst", MONEY),
        ("sgst", MONEY),
        ("igst", MONEY),
        ("shipment_total", MONEY),
        ("est_dl_date", TS),
        ("delivery_date", TS),
        ("current_status", StringType()),
        ("billed", IntegerType()),
        ("vehicle_number_id", LongType()),
        ("cancel_shipment", IntegerType()),
    ),
    "fct_volumetric_data": _struct(
        ("shipment_id", LongType()),
        ("shipment_no", StringType()),
        ("pkgs", IntegerType()),
        ("total_cft_weight", KG),
        ("total_act_weight", KG),
        ("selected_weight", KG),
    ),
    "fct_invoices": _struct(
        ("shipment_no", StringType()),
        ("invoice_no", StringType()),
        ("invoice_value", StringType()),
    ),
    "fct_delivery_run_sheet": _struct(
        ("detail_id", LongType()),
        ("shipment_no", StringType()),
        ("delivery_status", StringType()),
        ("undly_reason_id", IntegerType()),
        ("delivery_date", TS),
        ("delivery_time", StringType()),
        ("delivered", IntegerType()),
        ("updated_on", TS),
    ),
    "fct_linehaul_manifest": _struct(
        ("fyear", IntegerType()),
        ("trip_id", LongType()),
        ("shipment_no", StringType()),
        ("total_weight", KG),
        ("wtloaded", KG),
        ("loaded_on", TS),
    ),
    "fct_linehaul_trips": _struct(
        ("fyear", IntegerType()),
        ("trip_id", LongType()),
        ("origin_branch_id", LongType()),
        ("dest_branch_id", LongType()),
        ("vehicle_number_id", LongType()),
        ("departure_time", TS),
        ("hire_amount", MONEY),
    ),
    "fct_billing_details": _struct(
        ("shipment_no", StringType()),
        ("bill_id", LongType()),
        ("fyear", IntegerType()),
    ),
    "fct_billing": _struct(
        ("bill_id", LongType()),
        ("fyear", IntegerType()),
        ("bill_number", StringType()),
        ("customer_id", LongType()),
        ("bill_date", TS),
        ("grand_total", StringType()),
        ("total_collected", StringType()),
        ("balance_collectable", StringType()),
        ("closing_date", TS),
    ),
    "fct_bill_followups": _struct(
        ("followup_id", LongType()),
        ("fyear", IntegerType()),
        ("bill_id", LongType()),
        ("contacted_on", TS),
        ("reply", StringType()),
        ("promised_date", TS),
    ),
    "fct_local_runs": _struct(
        ("run_id", LongType()),
        ("run_type", StringType()),
        ("branch_id", LongType()),
        ("vehicle_number_id", LongType()),
        ("started_on", TimestampNTZType()),
        ("run_cost", MONEY),
    ),
    "fct_local_run_lines": _struct(
        ("run_id", LongType()),
        ("shipment_no", StringType()),
        ("detail_id", LongType()),
        ("weight_kg", KG),
    ),
    "dim_branch": _struct(
        ("id", LongType()),
        ("branch_name", StringType()),
        ("pincode", StringType()),
    ),
    "dim_pincode": _struct(
        ("pincode", StringType()),
        ("zone_name", StringType()),
        ("zone_id", IntegerType()),
        ("state", StringType()),
        ("city_name", StringType()),
        ("pickup_branch_id", LongType()),
        ("delivery_branch_id", LongType()),
        ("surface_oda_id", IntegerType()),
    ),
    "dim_customer": _struct(
        ("customer_id", LongType()),
        ("customer_name", StringType()),
        ("credit_days", StringType()),
    ),
    "dim_vehicle": _struct(
        ("id", LongType()),
        ("vehicle_no", StringType()),
        ("loading_capacity_kg", KG),
    ),
}

# Dimension tables stop growing at a known size, so they may be broadcast
# once their row count has been checked against this bound.
DIMENSION_TABLES = ("dim_branch", "dim_pincode", "dim_customer", "dim_vehicle")
