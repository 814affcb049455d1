"""Delivery performance: attempts, outcomes, SLA summaries and watch lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulage.config import DEFAULT_RULES, Rules
from haulage.functions import as_of_literal, calendar_days, month_start
from haulage.operators.shipments import active_shipments, routed_shipments
from haulage.operators.sla import first_attempt, latest_attempt, sla_rule, with_sla


def attempts(run_sheet: DataFrame) -> DataFrame:
    """One row per attempt: repeated rows share a detail_id and are copies."""
    return run_sheet.dropDuplicates(["detail_id"])


def attempts_per_shipment(run_sheet: DataFrame) -> DataFrame:
    """How many dockets needed n attempts, and how many of those were delivered."""
    per_docket = run_sheet.groupBy("shipment_no").agg(
        F.count_distinct("detail_id").alias("attempts"),
        F.max(F.when(F.col("delivered") == 1, 1).otherwise(0)).alias("_delivered"),
    )
    return per_docket.groupBy("attempts").agg(
        F.count(F.lit(1)).alias("dockets"),
        F.sum("_delivered").cast("bigint").alias("delivered_dockets"),
    )


def outcome_counts(df: DataFrame, rules: Rules = DEFAULT_RULES) -> list:
    """Aggregates of one attempt day (input holds each attempt once)."""
    failed = F.col("delivered") == 0
    return [
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("delivered") == 1).alias("deliveries"),
        F.count_if(failed).alias("failures"),
        F.count_if(failed & F.col("undly_reason_id").isin(*rules.excused_reasons)).alias(
            "excused_failures"
        ),
        F.count_distinct("shipment_no").alias("dockets"),
    ]


def daily_delivery_outcomes(run_sheet: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Attempts, deliveries, failures, excused failures and dockets per attempt day."""
    a = attempts(run_sheet).withColumn("attempt_day", F.col("delivery_date").cast("date"))
    return a.groupBy("attempt_day").agg(*outcome_counts(a, rules))


def undelivered_reason_pareto(run_sheet: DataFrame) -> DataFrame:
    """Failed attempts by reason, with share and cumulative share.

    The per-reason table has one row per failure reason, so the global
    ranking window runs over a few rows only.
    """
    failed = attempts(run_sheet).where(F.col("delivered") == 0)
    per_reason = failed.groupBy("undly_reason_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_distinct("shipment_no").alias("dockets")
    )
    everything = Window.partitionBy(F.lit(0))
    order = Window.partitionBy(F.lit(0)).orderBy(
        F.col("attempts").desc(), F.col("undly_reason_id").asc_nulls_last()
    )
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.col("attempts").cast("double") / F.sum("attempts").over(everything).cast("double")
    return (
        per_reason.withColumn("share", share)
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .withColumn("cumulative_share", F.sum("share").over(running))
        .select("undly_reason_id", "attempts", "dockets", "share", "rank", "cumulative_share")
    )


def _rate(num: str, den) -> F.Column:
    return F.when(den > 0, F.col(num).cast("double") / den.cast("double"))


def sla_frame(tables, as_of=None, rules: Rules = DEFAULT_RULES, routed: bool = False):
    """Active bookings with SLA columns (and branches when ``routed``)."""
    s = routed_shipments(tables, rules) if routed else active_shipments(tables.fct_shipment, rules)
    return with_sla(s, latest_attempt(tables.fct_delivery_run_sheet), as_of, rules)


def first_attempt_delivery_rate(tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Share of bookings delivered at their first attempt, per destination branch and month."""
    s = routed_shipments(tables, rules)
    fa = first_attempt(tables.fct_delivery_run_sheet).select(
        "shipment_no", F.col("delivered").alias("_first_delivered")
    )
    s = s.join(fa, "shipment_no", "inner")
    agg = s.groupBy("dest_branch_id", month_start("shipment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("_first_delivered") == 1).alias("first_attempt_delivered"),
    )
    return agg.withColumn("rate", _rate("first_attempt_delivered", F.col("shipments")))


def branch_sla_performance(tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """On-time performance of delivered bookings per destination branch and month."""
    s = sla_frame(tables, None, rules, routed=True).where(F.col("delivery_date").isNotNull())
    st = F.col("sla_status")
    agg = s.groupBy("dest_branch_id", month_start("shipment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(st == "On-Time").alias("on_time"),
        F.count_if(st == "SLA Breach").alias("sla_breach"),
        F.count_if(st == "In-Transit").alias("no_edd"),
    )
    return agg.withColumn("on_time_rate", _rate("on_time", F.col("on_time") + F.col("sla_breach")))


def customer_sla_scorecard(tables, as_of=None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """On time, breached and in transit bookings per customer and month."""
    s = sla_frame(tables, as_of, rules)
    st = F.col("sla_status")
    agg = s.groupBy(F.col("bill_to_id").alias("customer_id"), month_start("shipment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("delivery_date").isNotNull()).alias("delivered"),
        F.count_if(st == "On-Time").alias("on_time"),
        F.count_if(st == "SLA Breach").alias("sla_breach"),
        F.count_if(st == "In-Transit").alias("in_transit"),
    )
    return agg.withColumn("on_time_rate", _rate("on_time", F.col("on_time") + F.col("sla_breach")))


def excused_delay_impact(tables, as_of=None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Bookings per (status without the excused extension, status with it)."""
    s = sla_frame(tables, as_of, rules)
    without = sla_rule("delivery_date", F.col("edd"), "attempt_date", as_of_literal(as_of))
    return (
        s.withColumn("status_without_extension", without)
        .groupBy("status_without_extension", "sla_status")
        .agg(F.count(F.lit(1)).alias("shipments"))
    )


BACKLOG_BUCKETS = (("0-2", 2), ("3-5", 5), ("6-10", 10), ("11-30", 30))


def open_shipment_backlog(tables, as_of=None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Undelivered bookings per destination branch and age since booking."""
    clock = as_of_literal(as_of)
    s = sla_frame(tables, as_of, rules, routed=True).where(
        F.col("delivery_date").isNull() & (F.col("shipment_date") <= clock)
    )
    age = calendar_days(clock, "shipment_date")
    bucket = None
    for label, high in BACKLOG_BUCKETS:
        bucket = (F.when(age <= high, label) if bucket is None else bucket.when(age <= high, label))
    bucket = bucket.otherwise(">30")
    return (
        s.withColumn("age_bucket", bucket)
        .groupBy("dest_branch_id", "age_bucket")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.count_if(F.col("final_edd") < clock).alias("past_deadline"),
        )
    )


def sla_at_risk_watchlist(tables, as_of=None, hours: int = 24, rules: Rules = DEFAULT_RULES):
    """In-transit bookings whose deadline falls within the next ``hours`` of the clock."""
    clock = as_of_literal(as_of)
    s = sla_frame(tables, as_of, rules, routed=True)
    horizon = F.timestamp_add("HOUR", F.lit(hours), clock)
    return s.where(
        (F.col("sla_status") == "In-Transit")
        & F.col("delivery_date").isNull()
        & (F.col("final_edd") >= clock)
        & (F.col("final_edd") < horizon)
    ).select(
        F.col("id").alias("shipment_id"),
        "shipment_no",
        "dest_branch_id",
        "final_edd",
        "attempt_date",
        (F.timestamp_diff("MICROSECOND", clock, F.col("final_edd")).cast("double") / 3.6e9).alias(
            "hours_left"
        ),
    )


