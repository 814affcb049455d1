"""Figures for planning: branch workload by day, customers' payment habits and expected transit days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.config import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from haulage.functions import as_of_literal, calendar_days, zero_if_null
from haulage.operators.billing import parsed_bills
from haulage.operators.dimensions import customer_master
from haulage.operators.shipments import lane_shipments, routed_shipments

#: Deliveries that the mean of all lanes counts for in a lane's forecast, so that small lanes lean on it.
PRIOR_DELIVERIES = 20


def branch_daily_throughput(tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per destination branch and day: bookings made for it, delivery attempts and deliveries.

    An attempt belongs to the branch of its docket's active booking (the
    least id if it was booked twice). Unknown branches and days form groups
    of their own.
    """
    booked = routed_shipments(tables, rules).select("id", "shipment_no", "dest_branch_id", "shipment_date")
    branch = booked.groupBy("shipment_no").agg(F.min_by("dest_branch_id", "id").alias("dest_branch_id"))
    attempts = tables.fct_delivery_run_sheet.dropDuplicates(["detail_id"]).join(branch, "shipment_no", "left")
    none, one = F.lit(0), F.lit(1)
    rows = booked.select("dest_branch_id", F.to_date("shipment_date").alias("day"), one.alias("b"), none.alias("a"), none.alias("d"))
    rows = rows.unionByName(
        attempts.select(
            "dest_branch_id",
            F.to_date("delivery_date").alias("day"),
            none.alias("b"),
            one.alias("a"),
            F.when(F.col("delivered") == 1, 1).otherwise(0).alias("d"),
        )
    )
    return rows.groupBy("dest_branch_id", "day").agg(
        F.sum("b").alias("bookings"), F.sum("a").alias("attempts"), F.sum("d").alias("deliveries")
    )


def customer_payment_behaviour(bills: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer: days from bill to settlement, and the share of due bills settled within the credit period."""
    known = bills.dropDuplicates(["fyear", "bill_id"]).join(customer_master(customers), "customer_id", "left")
    known = known.withColumn("credit_days", F.coalesce("credit_days", F.lit(0)))
    due_day = F.date_add(F.to_date("bill_date"), F.col("credit_days"))
    is_due = F.coalesce(due_day < F.to_date(as_of_literal(as_of)), F.lit(False))
    days = calendar_days("closing_date", "bill_date")
    return (
        known.groupBy("customer_id")
        .agg(
            F.max("customer_name").alias("customer_name"),
            F.max("credit_days").alias("credit_days"),
            F.count(F.lit(1)).alias("bills"),
            F.count(days).alias("closed_bills"),
            F.avg(days).alias("mean_days_to_close"),
            F.median(days).alias("median_days_to_close"),
            F.count_if(is_due).alias("due_bills"),
            F.count_if(is_due & (F.to_date("closing_date") <= due_day)).alias("paid_in_time"),
        )
        .withColumn("share_in_time", F.try_divide("paid_in_time", "due_bills"))
    )


def lane_transit_forecast(tables, cutoff: str = "2024-10-07 00:00:00", weeks: int = 12, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Expected mean transit days of each lane's bookings in each of the weeks from ``cutoff`` on.

    Only bookings and deliveries before the cutoff are used. A lane's mean is
    drawn towards the mean of all lanes, the more the fewer deliveries it has.
    """
    clock = as_of_literal(cutoff)
    booked = lane_shipments(tables, rules).where(F.col("shipment_date") < clock)
    days = F.when(F.col("delivery_date") < clock, calendar_days("delivery_date", "shipment_date"))
    lanes = booked.groupBy("lane_name").agg(F.sum(days).alias("days"), F.count(days).alias("deliveries"))
    total, deliveries = lanes.agg(F.sum("days"), F.sum("deliveries")).first()
    overall = (total or 0) / (deliveries or 1)
    start = dt.date.fromisoformat(cutoff[:10])
    mondays = F.array(*(F.lit(start + dt.timedelta(weeks=k)) for k in range(weeks)))
    expected = (F.coalesce("days", F.lit(0)) + overall * PRIOR_DELIVERIES) / (F.col("deliveries") + PRIOR_DELIVERIES)
    return lanes.select("lane_name", F.explode(mondays).alias("week"), expected.alias("predicted_transit_days"))


def lane_load_forecast(
    tables, cutoff: str = "2024-10-07 00:00:00", weeks: int = 12, history: int = 26, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Weight that each lane will book in each of the weeks from ``cutoff`` on, a Monday, and a safe upper value.

    Both come from the lane's last ``history`` weeks before the cutoff, or
    from those since its first booking: their mean, and the load that one
    week in ten went beyond. Weeks without bookings count as 0.
    """
    booked = lane_shipments(tables, rules).where(F.col("shipment_date") < as_of_literal(cutoff))
    weeks_ago = F.floor((calendar_days(as_of_literal(cutoff), "shipment_date") - 1) / 7)
    kg = F.greatest(F.sum(zero_if_null("actual_weight")).cast("double"), F.lit(0.0))
    weekly = booked.groupBy("lane_name", weeks_ago.alias("weeks_ago")).agg(kg.alias("kg"))
    lanes = weekly.groupBy("lane_name").agg(
        F.least(F.lit(history), F.max("weeks_ago") + 1).cast("int").alias("n"),
        F.collect_list(F.when(F.col("weeks_ago") < history, F.col("kg"))).alias("busy"),  # at most ``history`` weeks
    )
    loads = F.sort_array(F.concat("busy", F.array_repeat(F.lit(0.0), F.col("n") - F.size("busy"))))
    start = dt.date.fromisoformat(cutoff[:10])
    mondays = F.array(*(F.lit(start + dt.timedelta(weeks=k)) for k in range(weeks)))
    expected = F.aggregate("loads", F.lit(0.0), lambda total, load: total + load) / F.col("n")
    tenth = F.least(F.col("n"), F.ceil(0.9 * (F.col("n") + 1))).cast("int")
    return (
        lanes.select("lane_name", "n", loads.alias("loads"))
        .select("lane_name", expected.alias("expected_kg"), F.element_at("loads", tenth).alias("high"))
        .select("lane_name", F.explode(mondays).alias("week"), "expected_kg", F.greatest("high", "expected_kg").alias("high_kg"))
    )


def cash_collection_forecast(bills: DataFrame, cutoff: str = "2024-10-07 00:00:00", weeks: int = 12) -> DataFrame:
    """Money that the bills open at ``cutoff`` will bring in during each week from then on.

    Earlier bills tell how likely a bill of a given age is to be settled on
    that day (bills still open count until the cutoff). An open bill's amount
    is spread over the weeks by the chances it has from its own age on.
    Nothing that became known later is used.
    """
    clock = as_of_literal(cutoff)
    known = parsed_bills(bills).where(F.col("bill_date") < clock)
    closed = F.coalesce(F.col("closing_date") < clock, F.lit(False))
    age = F.greatest(calendar_days(F.when(closed, F.col("closing_date")).otherwise(clock), "bill_date"), F.lit(0))
    # One row per age in days from here on: at most as many as there are days in the data.
    ages = known.groupBy(age.alias("age")).agg(
        F.count(F.lit(1)).alias("bills"),
        F.count_if(closed).alias("settled"),
        F.sum(F.when(~closed, zero_if_null("grand_total"))).cast("double").alias("open_amount"),
    )
    rows = ages.orderBy("age").collect()
    start = dt.date.fromisoformat(cutoff[:10])
    expected = _spread_by_age(rows, weeks)
    mondays = [(start + dt.timedelta(weeks=k), amount) for k, amount in enumerate(expected)]
    return bills.sparkSession.createDataFrame(mondays, "week date, expected_amount double")


def _spread_by_age(ages: list, weeks: int) -> list[float]:
    """Expected amount per week, from the bills, settlements and open amount at each age in days."""
    horizon = (max((row.age for row in ages), default=0)) + 7 * weeks + 1
    at_risk = sum(row.bills for row in ages)
    by_age = {row.age: row for row in ages}
    still_open = [1.0]  # chance that a bill is open when it reaches an age
    for day in range(horizon):
        row = by_age.get(day)
        still_open.append(still_open[-1] * (1 - row.settled / at_risk if row else 1))
        at_risk -= row.bills if row else 0
    expected = [0.0] * weeks
    for row in ages:
        if row.open_amount and still_open[row.age] > 0:
            for week in range(weeks):
                first = row.age + 7 * week
                expected[week] += row.open_amount * (still_open[first] - still_open[first + 7]) / still_open[row.age]
    return [max(amount, 0.0) for amount in expected]
