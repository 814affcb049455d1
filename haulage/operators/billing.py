"""Bills of shipments: bill headers, per-docket billing and receivables ageing.

Bill headers are reduced to one row per (fyear, bill_id) before any join;
the promise that repeated headers are copies makes this lossless, and it
keeps a duplicated header from multiplying bill lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.config import DEFAULT_RULES, GAP_FREE_RULES, Rules
from haulage.functions import (
    age_bucket,
    as_of_literal,
    calendar_days,
    parse_plain_decimal,
    zero_if_null,
)
from haulage.functions.expressions import unreadable_text

BILL_KEYS = ["fyear", "bill_id"]
AMOUNTS = ("grand_total", "total_collected", "balance_collectable")


def parsed_bills(bills: DataFrame) -> DataFrame:
    """One row per (fyear, bill_id) with amounts read as decimals.

    Repeated headers are identical copies, so taking any one is exact; a
    grouped max keeps it a partial aggregate.
    """
    passthrough = ("bill_number", "customer_id", "bill_date", "closing_date")
    text = [F.max(c).alias(f"{c}_text") for c in AMOUNTS]
    return bills.groupBy(*BILL_KEYS).agg(*[F.max(c).alias(c) for c in passthrough], *text).select(
        *BILL_KEYS,
        *passthrough,
        *[parse_plain_decimal(f"{c}_text").alias(c) for c in AMOUNTS],
        *[f"{c}_text" for c in AMOUNTS],
    )


def amount_issues() -> F.Column:
    """Names of amount columns whose text is present but unreadable, in column order."""
    flags = [F.when(unreadable_text(f"{c}_text"), F.lit(c)) for c in AMOUNTS]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


INTAKE_COLUMNS = (
    *BILL_KEYS,
    "bill_number",
    "customer_id",
    "bill_date",
    "closing_date",
    *AMOUNTS,
    "amount_issues",
)


def billing_intake(bills: DataFrame) -> DataFrame:
    """Bill headers once per bill, amounts parsed, unreadable amounts listed."""
    return parsed_bills(bills).withColumn("amount_issues", amount_issues()).select(*INTAKE_COLUMNS)


def shipment_billing(
    details: DataFrame, bills: DataFrame, active_dockets: DataFrame | None = None
) -> DataFrame:
    """Per docket that reached a bill: each bill column's own maximum.

    Lines without a header are dropped by the inner join. When
    ``active_dockets`` (a one-column frame of shipment_no) is given, only
    those dockets are kept.
    """
    lines = details.select("shipment_no", *BILL_KEYS)
    if active_dockets is not None:
        lines = lines.join(active_dockets, "shipment_no", "left_semi")
    headers = parsed_bills(bills)
    return (
        lines.join(headers, BILL_KEYS, "inner")
        .groupBy("shipment_no")
        .agg(
            F.max("bill_id").alias("bill_id"),
            F.max("bill_number").alias("bill_number"),
            F.max("bill_date").alias("bill_date"),
            F.max("grand_total").alias("bill_grand_total"),
            F.max("total_collected").alias("bill_total_collected"),
            F.max("balance_collectable").alias("bill_balance_collectable"),
            F.max("closing_date").alias("bill_closing_date"),
        )
    )


def with_receivables(
    shipments: DataFrame, billing: DataFrame, as_of=None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add bill number, date, total, outstanding amount and ageing bucket.

    ``billing`` is ``shipment_billing``'s output. A docket without one is
    'Unbilled'; the bucket is decided on the balance before it defaults to 0.
    """
    b = billing.select(
        "shipment_no",
        F.col("bill_id").alias("_bill_id"),
        "bill_number",
        "bill_date",
        F.col("bill_grand_total").alias("_grand"),
        F.col("bill_balance_collectable").alias("_balance"),
    )
    age = calendar_days(as_of_literal(as_of), F.col("bill_date"))
    bucket = F.when(F.col("_bill_id").isNull(), F.lit(rules.unbilled_label)).otherwise(
        age_bucket("_balance", age, rules.ageing_buckets, rules.overdue_label, rules.closed_label)
    )
    return (
        shipments.join(b, "shipment_no", "left")
        .withColumns(
            {
                "bill_grand_total": zero_if_null("_grand").cast("decimal(18,2)"),
                "outstanding_amount": zero_if_null("_balance").cast("decimal(18,2)"),
                "pending_bill_ageing": bucket,
            }
        )
        .drop("_bill_id", "_grand", "_balance")
    )


def shipment_receivables_ageing(
    active: DataFrame, details: DataFrame, bills: DataFrame, as_of=None, rules=DEFAULT_RULES
) -> DataFrame:
    """Per active booking: its bill, total, outstanding balance and ageing bucket."""
    dockets = active.select("shipment_no")
    billing = shipment_billing(details, bills, dockets)
    return with_receivables(active, billing, as_of, rules).select(
        F.col("id").alias("shipment_id"),
        "shipment_no",
        "bill_number",
        "bill_date",
        "bill_grand_total",
        "outstanding_amount",
        "pending_bill_ageing",
    )


def bill_bucket(as_of=None, rules: Rules = GAP_FREE_RULES) -> F.Column:
    """Gap-free ageing bucket of one parsed bill row."""
    age = calendar_days(as_of_literal(as_of), F.col("bill_date"))
    return age_bucket(
        "balance_collectable", age, rules.ageing_buckets, rules.overdue_label, rules.closed_label
    )
