"""Data quality on intake: per-row checks, duplicates and broken links.

Checks are column expressions evaluated in one pass over each table; the
lookups they need (known customers, pincodes, dockets) are reduced to key
sets first. A per-row list of issue names is built with ``array`` and
``filter`` so the whole check stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.functions import broadcast_if_bounded, is_active, pincode_key, zero_if_null
from haulage.operators.billing import BILL_KEYS
from haulage.operators.delivery import attempts
from haulage.operators.linehaul import check_rows

RUN_SHEET_INTAKE_COLUMNS = (
    "detail_id",
    "shipment_no",
    "status",
    "undly_reason_id",
    "attempt_date",
    "attempt_seconds",
    "delivered",
    "updated_on",
    "issues",
)
TIME_OF_DAY = r"^([0-9]|[01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"


def issue_list(checks: dict[str, F.Column]) -> F.Column:
    """Sorted names of the checks that hold (NULL counts as not holding)."""
    flags = [F.when(cond, F.lit(name)) for name, cond in checks.items()]
    return F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))


def _known_flag(df: DataFrame, keys: DataFrame, left: str, right: str, flag: str) -> DataFrame:
    """Left join a distinct key set and mark rows whose key is present."""
    k = keys.select(F.col(right).alias(left)).where(F.col(left).isNotNull()).distinct()
    return df.join(k.withColumn(flag, F.lit(True)), left, "left")


def validated_shipments(shipments: DataFrame, customers: DataFrame, pincodes: DataFrame) -> DataFrame:
    """Every booking with its ``issues`` and ``valid`` flag (all input columns kept)."""
    dup = (
        shipments.groupBy("shipment_no")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
        .select("shipment_no", F.lit(True).alias("_dup"))
    )
    cust = broadcast_if_bounded(
        customers.select(F.col("customer_id").alias("bill_to_id")).distinct().withColumn("_cust", F.lit(True))
    )
    pins = broadcast_if_bounded(pincodes.select(F.trim("pincode").alias("_pin")).distinct())
    bk = pins.select(F.col("_pin").alias("_bk_key"), F.lit(True).alias("_bk_ok"))
    dl = pins.select(F.col("_pin").alias("_dl_key"), F.lit(True).alias("_dl_ok"))
    s = (
        shipments.join(dup, "shipment_no", "left")
        .join(cust, "bill_to_id", "left")
        .withColumn("_bk_key", pincode_key("bk_pincode"))
        .withColumn("_dl_key", pincode_key("dl_pincode"))
        .join(bk, "_bk_key", "left")
        .join(dl, "_dl_key", "left")
    )

    def bad_pin(key: str, ok: str) -> F.Column:
        return F.col(key).isNull() | F.col(key).isin("", "0") | F.col(ok).isNull()

    taxes = zero_if_null("cgst") + zero_if_null("sgst") + zero_if_null("igst")
    checks = {
        "duplicate_shipment_no": F.col("_dup").isNotNull(),
        "unknown_customer": F.col("_cust").isNull(),
        "bad_bk_pincode": bad_pin("_bk_key", "_bk_ok"),
        "bad_dl_pincode": bad_pin("_dl_key", "_dl_ok"),
        "missing_charged_weight": F.col("charged_weight_round_off").isNull()
        | (F.col("charged_weight_round_off") <= 0),
        "delivered_before_booking": F.col("delivery_date") < F.col("shipment_date"),
        "total_mismatch": F.col("shipment_total").isNotNull()
        & F.col("sub_total").isNotNull()
        & (F.col("shipment_total") != F.col("sub_total") + taxes),
    }
    issues = issue_list(checks)
    return s.select(*shipments.columns, issues.alias("issues")).withColumn("valid", F.size("issues") == 0)


def shipment_duplicates(shipments: DataFrame) -> DataFrame:
    """Dockets on two or more booking rows, with their ids and dates."""
    return (
        shipments.groupBy("shipment_no")
        .agg(
            F.count(F.lit(1)).alias("booking_rows"),
            F.sort_array(F.collect_list("id")).alias("ids"),
            F.count_if(is_active()).alias("active_rows"),
            F.min("shipment_date").alias("first_booked"),
            F.max("shipment_date").alias("last_booked"),
        )
        .where(F.col("booking_rows") >= 2)
    )


def seconds_of_day(c: str) -> F.Column:
    """Seconds since midnight of a time of day written as text; NULL when it cannot be read."""
    t = F.trim(c)
    return F.when(
        t.rlike(TIME_OF_DAY),
        F.regexp_extract(t, TIME_OF_DAY, 1).cast("int") * 3600
        + F.regexp_extract(t, TIME_OF_DAY, 2).cast("int") * 60
        + F.regexp_extract(t, TIME_OF_DAY, 3).cast("int"),
    )


def run_sheet_intake(run_sheet: DataFrame, shipments: DataFrame) -> DataFrame:
    """Attempts once per entry, status and time of day normalised, issues listed."""
    a = _known_flag(attempts(run_sheet), shipments, "shipment_no", "shipment_no", "_known")
    status = F.upper(F.trim("delivery_status"))
    a = a.withColumn("status", status).withColumn("attempt_seconds", seconds_of_day("delivery_time"))
    checks = {
        "missing_date": F.col("delivery_date").isNull(),
        "bad_time": F.col("attempt_seconds").isNull(),
        "unknown_docket": F.col("_known").isNull(),
        "status_flag_mismatch": ((F.col("status") == "DELIVERED") & ~F.col("delivered").eqNullSafe(1))
        | ((F.col("delivered") == 1) & ~F.col("status").eqNullSafe("DELIVERED")),
    }
    return a.select(
        "detail_id",
        "shipment_no",
        "status",
        "undly_reason_id",
        F.col("delivery_date").alias("attempt_date"),
        "attempt_seconds",
        "delivered",
        "updated_on",
        issue_list(checks).alias("issues"),
    )


def billing_integrity(details: DataFrame, bills: DataFrame, shipments: DataFrame) -> DataFrame:
    """Broken links and repeats between bill lines, headers and bookings."""
    item = F.concat(F.col("fyear").cast("string"), F.lit("/"), F.col("bill_id").cast("string"))
    headers = bills.groupBy(*BILL_KEYS).agg(F.count(F.lit(1)).alias("rows"))
    line_keys = details.groupBy(*BILL_KEYS).agg(F.count(F.lit(1)).alias("lines"))
    per_docket = details.groupBy("shipment_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("fyear", "bill_id").alias("bills"),
    )
    known = shipments.select("shipment_no").distinct()
    copies = details.groupBy("shipment_no", *BILL_KEYS).agg(F.count(F.lit(1)).alias("copies"))
    parts = [
        check_rows(line_keys.join(headers, BILL_KEYS, "left_anti"), "line_without_header", item, F.col("lines")),
        check_rows(headers.where(F.col("rows") >= 2), "header_repeated", item, F.col("rows")),
        check_rows(headers.join(line_keys, BILL_KEYS, "left_anti"), "bill_without_lines", item, F.col("rows")),
        check_rows(
            per_docket.where(F.col("bills") >= 2), "shipment_on_several_bills", F.col("shipment_no"), F.col("bills")
        ),
        check_rows(
            per_docket.join(known, "shipment_no", "left_anti"),
            "line_unknown_shipment",
            F.col("shipment_no"),
            F.col("lines"),
        ),
        check_rows(
            copies.where(F.col("copies") > 1),
            "line_repeated",
            F.concat(F.col("shipment_no"), F.lit("|"), item),
            F.col("copies"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("n") > 0)
