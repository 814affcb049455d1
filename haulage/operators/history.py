"""What was known when: a docket's events in order, and delivery performance as each month closed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulage.config import DEFAULT_RULES, Rules
from haulage.functions import month_start, zero_if_null
from haulage.operators.billing import BILL_KEYS
from haulage.operators.quality import seconds_of_day
from haulage.operators.runs import run_type
from haulage.operators.shipments import active_shipments, lane_shipments
from haulage.operators.sla import latest_attempt, sla_rule, with_sla

#: Events of a docket, in the order that settles equal times.
EVENTS = ("BOOKED", "PICKED UP", "DEPARTED", "FAILED ATTEMPT", "DELIVERED", "BILLED", "PAID")


def hours_between(end: F.Column, start: F.Column) -> F.Column:
    """Time from ``start`` to ``end`` in hours, fractions kept; independent of the session's time zone."""
    gap = end - start
    days, hours, minutes, seconds = (F.extract(F.lit(unit), gap) for unit in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return (days * 86400 + hours * 3600 + minutes * 60 + seconds).cast("double") / 3600


def shipment_event_timeline(tables) -> DataFrame:
    """Per booked docket: its events from booking to payment, numbered by time, with the hours between them.

    Events without a time are left out, and the same event at the same time counts once.
    """
    shipments = tables.fct_shipment
    pickups = tables.fct_local_runs.where(run_type() == "PICKUP").select("run_id", "started_on")
    trips = tables.fct_linehaul_trips.select("fyear", "trip_id", "departure_time")
    failed = tables.fct_delivery_run_sheet.where(F.col("delivered") == 0)
    attempted_at = F.timestamp_add(
        "SECOND", zero_if_null(seconds_of_day("delivery_time")), F.col("delivery_date").cast("date").cast("timestamp_ntz")
    )
    bills = tables.fct_billing_details.join(tables.fct_billing.select(*BILL_KEYS, "bill_date", "closing_date"), BILL_KEYS)
    sources = (
        (shipments, F.col("shipment_date")),
        (tables.fct_local_run_lines.join(pickups, "run_id"), F.col("started_on")),
        (tables.fct_linehaul_manifest.join(trips, ["fyear", "trip_id"]), F.col("departure_time")),
        (failed, attempted_at),
        (shipments, F.col("delivery_date")),
        (bills, F.col("bill_date")),
        (bills, F.col("closing_date")),
    )
    events = reduce(
        DataFrame.unionByName,
        (df.select("shipment_no", F.lit(rank).alias("rank"), at.alias("event_time")) for rank, (df, at) in enumerate(sources)),
    )
    booked = shipments.select("shipment_no").distinct()
    docket = Window.partitionBy("shipment_no").orderBy("event_time", "rank")
    names = F.array(*(F.lit(name) for name in EVENTS))
    return (
        events.where(F.col("event_time").isNotNull())
        .distinct()
        .join(booked, "shipment_no", "left_semi")
        .select(
            "shipment_no",
            F.row_number().over(docket).alias("step"),
            names[F.col("rank")].alias("event"),
            "event_time",
            hours_between(F.col("event_time"), F.lag("event_time").over(docket)).alias("hours_since_previous"),
        )
    )


def month_end_sla_history(tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per calendar month: the month's deliveries and open bookings by SLA status, as known when it ended.

    A booking takes part from its own month to that of its delivery. Its
    attempts are first reduced to the latest one among those keyed in during
    each month, so a docket carries at most one attempt a month into the join.
    """
    booked = active_shipments(tables.fct_shipment, rules).select("shipment_no", "shipment_date", "delivery_date", "est_dl_date")
    first, last = booked.agg(month_start(F.min("shipment_date")), month_start(F.max("shipment_date"))).first()
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    monthly = F.expr("INTERVAL 1 MONTH")

    latest = F.max(F.struct("delivery_date", "delivery_time", "detail_id", "undly_reason_id"))
    keyed = tables.fct_delivery_run_sheet.where(F.col("updated_on").isNotNull())
    keyed = keyed.groupBy("shipment_no", month_start("updated_on").alias("keyed")).agg(latest.alias("attempt"))
    attempts = keyed.groupBy("shipment_no").agg(F.collect_list(F.struct("keyed", "attempt")).alias("attempts"))

    end = F.add_months("month", 1).cast("timestamp_ntz")
    known = F.filter("attempts", lambda a: a["keyed"] <= F.col("month"))
    begun = month_start("shipment_date")
    done = F.least(last, month_start("delivery_date"))  # the last month while it is open
    rows = (
        booked.join(attempts, "shipment_no", "left")
        .withColumn("month", F.explode(F.when(begun <= done, F.sequence(begun, done, monthly))))
        .withColumn("attempt", F.array_max(F.transform(known, lambda a: a["attempt"])))
        .withColumn("delivered_at", F.when(F.col("delivery_date") < end, F.col("delivery_date")))
        .withColumn("attempt_at", F.col("attempt.delivery_date"))
    )
    excused = F.coalesce(F.col("attempt.undly_reason_id").isin(*rules.excused_reasons), F.lit(False))
    deadline = F.timestamp_add("DAY", F.when(excused, rules.extension_days).otherwise(0), F.col("est_dl_date"))
    rows = rows.select("month", "delivered_at", sla_rule("delivered_at", deadline, "attempt_at", end).alias("status"))

    def count(delivered: bool, status: str) -> F.Column:
        return F.count_if((F.col("delivered_at").isNotNull() == delivered) & (F.col("status") == status))

    counts = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("workload"),
        count(True, "On-Time").alias("delivered_on_time"),
        count(True, "SLA Breach").alias("delivered_late"),
        count(True, "In-Transit").alias("delivered_no_edd"),
        count(False, "SLA Breach").alias("open_late"),
        count(False, "In-Transit").alias("open_in_time"),
    )
    months = booked.sparkSession.range(1).select(F.explode(F.sequence(first, last, monthly)).alias("month"))
    return months.join(counts, "month", "left").na.fill(0)


def late_delivery_causes(tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per lane and part of the journey: the hours that late shipments lost there.

    A part lies between two neighbouring events of a docket up to its
    delivery. What it usually takes is the median over the lane's shipments
    that came in time, or nothing if none of them has it; only time beyond
    that is lost.
    """
    bookings = with_sla(lane_shipments(tables, rules), latest_attempt(tables.fct_delivery_run_sheet), rules=rules)
    delivered = bookings.where(F.col("delivery_date").isNotNull() & F.col("sla_status").isin("On-Time", "SLA Breach"))
    delivered = delivered.select("id", "shipment_no", "lane_name", "delivery_date", (F.col("sla_status") == "SLA Breach").alias("late"))

    docket = Window.partitionBy("shipment_no").orderBy("step")
    before = F.lag(F.struct("event", "event_time")).over(docket)
    events = shipment_event_timeline(tables).where(~F.col("event").isin("BILLED", "PAID")).withColumn("before", before)
    parts = events.where(F.col("before").isNotNull()).select(
        "shipment_no",
        "event_time",
        F.concat_ws(" > ", "before.event", "event").alias("span"),
        hours_between(F.col("event_time"), F.col("before.event_time")).alias("hours"),
    )
    travelled = parts.join(delivered, "shipment_no").where(F.col("event_time") <= F.col("delivery_date"))
    usual = travelled.where(~F.col("late")).groupBy("lane_name", "span").agg(F.median("hours").alias("usual_hours"))
    return (
        travelled.where("late")
        .join(usual, ["lane_name", "span"], "left")
        .withColumn("usual_hours", F.coalesce("usual_hours", F.lit(0.0)))
        .groupBy("lane_name", "span")
        .agg(
            F.count_distinct("id").alias("late_shipments"),
            F.first("usual_hours").alias("usual_hours"),
            F.sum(F.greatest(F.col("hours") - F.col("usual_hours"), F.lit(0.0))).alias("lost_hours"),
        )
    )
