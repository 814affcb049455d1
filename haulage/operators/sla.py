"""Delivery deadline and SLA status of bookings from their delivery attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.config import DEFAULT_RULES, Rules
from haulage.functions import as_of_literal, calendar_days

ATTEMPT_FIELDS = ("detail_id", "delivery_status", "undly_reason_id", "delivered")


def latest_attempt(run_sheet: DataFrame) -> DataFrame:
    """Most recent attempt per docket.

    Order: delivery_date, then delivery_time as text, then detail_id, all
    descending with NULLs last. A max over a struct of those keys gives the
    same row (a NULL field sorts lowest) and aggregates partially before the
    shuffle, so a docket with very many attempts costs no single task more
    than its share.
    """
    best = F.max(
        F.struct(
            F.col("delivery_date"),
            F.col("delivery_time"),
            *[F.col(c) for c in ATTEMPT_FIELDS],
        )
    ).alias("a")
    return run_sheet.groupBy("shipment_no").agg(best).select(
        "shipment_no",
        F.col("a.detail_id").alias("detail_id"),
        F.col("a.delivery_status").alias("delivery_status"),
        F.col("a.undly_reason_id").alias("undly_reason_id"),
        F.col("a.delivery_date").alias("attempt_date"),
        F.col("a.delivery_time").alias("attempt_time"),
        F.col("a.delivered").alias("delivered"),
    )


def first_attempt(run_sheet: DataFrame) -> DataFrame:
    """Earliest attempt per docket: date, time, detail_id ascending, NULLs last."""
    first = F.min(
        F.struct(
            F.col("delivery_date").isNull().alias("d_null"),
            F.col("delivery_date"),
            F.col("delivery_time").isNull().alias("t_null"),
            F.col("delivery_time"),
            F.col("detail_id"),
            F.col("delivered"),
        )
    ).alias("a")
    return run_sheet.groupBy("shipment_no").agg(first).select(
        "shipment_no",
        F.col("a.detail_id").alias("detail_id"),
        F.col("a.delivered").alias("delivered"),
    )


def sla_rule(delivered_at, deadline, attempt_at, clock) -> F.Column:
    """First rule that holds: delivered in time; delivered late; last attempt
    after the deadline; clock past the deadline; else in transit."""
    d, e, a = F.col(delivered_at), deadline, F.col(attempt_at)
    return (
        F.when(d.isNotNull() & (d <= e), F.lit("On-Time"))
        .when(d.isNotNull() & (d > e), F.lit("SLA Breach"))
        .when(d.isNull() & a.isNotNull() & (a > e), F.lit("SLA Breach"))
        .when(d.isNull() & (clock > e), F.lit("SLA Breach"))
        .otherwise(F.lit("In-Transit"))
    )


def with_sla(
    active: DataFrame, latest: DataFrame, as_of=None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add edd, extra_tat_days, final_edd, attempt_date, sla_status, transit days.

    ``active`` must carry shipment_no, shipment_date, est_dl_date and
    delivery_date; ``latest`` is ``latest_attempt``'s output.
    """
    clock = as_of_literal(as_of)
    att = latest.select(
        "shipment_no",
        F.col("attempt_date"),
        F.col("undly_reason_id").alias("_reason"),
    )
    extra = F.when(F.col("_reason").isin(*rules.excused_reasons), rules.extension_days).otherwise(0)
    out = (
        active.join(att, "shipment_no", "left")
        .withColumn("edd", F.col("est_dl_date"))
        .withColumn("extra_tat_days", extra.cast("int"))
        .withColumn("final_edd", F.timestamp_add("DAY", F.col("extra_tat_days"), F.col("edd")))
    )
    return out.withColumns(
        {
            "sla_status": sla_rule("delivery_date", F.col("final_edd"), "attempt_date", clock),
            "actual_transit_days": calendar_days(
                F.coalesce(F.col("delivery_date"), clock), F.col("shipment_date")
            ).cast("int"),
        }
    ).drop("_reason")


def shipment_sla(active: DataFrame, run_sheet: DataFrame, as_of=None, rules=DEFAULT_RULES):
    """Per active booking: deadline after excused delays, latest attempt, status."""
    return with_sla(active, latest_attempt(run_sheet), as_of, rules).select(
        F.col("id").alias("shipment_id"),
        "shipment_no",
        "edd",
        "extra_tat_days",
        "final_edd",
        "delivery_date",
        "attempt_date",
        "sla_status",
        "actual_transit_days",
    )


def deadlines_as_known(bookings: DataFrame, attempts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per booking: the deadline by what was known when it fell due, and the attempts made until then.

    An excuse extends the deadline only if it was keyed in by the promised
    date. ``bookings`` has shipment_id, shipment_no, est_dl_date and
    delivery_date; ``attempts`` has one row per detail_id.
    """
    attempted = F.col("delivery_date").alias("day"), F.col("delivery_time").alias("clock")
    keyed = attempts.select("shipment_no", "detail_id", "updated_on", "undly_reason_id", *attempted)
    promised = F.col("est_dl_date")
    extended = F.timestamp_add("DAY", F.lit(rules.extension_days), promised)
    last = F.max(F.when(F.col("updated_on") <= promised, F.struct("day", "clock", "detail_id", "undly_reason_id")))
    booking = ("shipment_id", "shipment_no", "est_dl_date", "delivery_date")
    known = bookings.join(keyed, "shipment_no", "left").groupBy(*booking).agg(
        last.alias("last"),
        F.count_if(F.col("updated_on") <= promised).alias("by_promised"),
        F.count_if(F.col("updated_on") <= extended).alias("by_extended"),
    )
    excused = F.coalesce(F.col("last.undly_reason_id").isin(*rules.excused_reasons), F.lit(False))
    return known.select(
        *booking,
        F.when(excused, extended).otherwise(promised).alias("deadline"),
        F.when(excused, F.col("by_extended")).otherwise(F.col("by_promised")).alias("attempts_before"),
    )
