"""Customers' accounts over time, and what collection calls lead to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulage.config import DEFAULT_AS_OF
from haulage.functions import as_of_literal, calendar_days, month_start, zero_if_null
from haulage.operators.billing import BILL_KEYS, parsed_bills

MONEY = "decimal(18,2)"
#: A balance is old once its bill is more than so many days old.
OLD_AFTER = 30


def customer_account_statements(bills: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer and month: what was owed at its start, billed, settled, and owed at its end.

    A bill is settled in full when it is closed; part payments have no date.
    Months without movement are included, from the customer's first bill to
    the month of ``as_of``. Each bill becomes at most three movements (it is
    billed, grows old, is settled), which are added up before they are
    shuffled; balances are running totals over a customer's months.
    """
    clock = as_of_literal(as_of)
    known = parsed_bills(bills).where(F.col("bill_date") < clock)
    amount = zero_if_null("grand_total")
    settled = F.when(F.col("closing_date") < clock, month_start(F.greatest("closing_date", "bill_date")))
    old_on = F.date_add(F.to_date("bill_date"), OLD_AFTER + 1)
    # A bill counts as old from the first month whose last day, or the clock's, is late enough.
    old = F.when((old_on <= F.to_date(clock)) & (settled.isNull() | (settled > month_start(old_on))), month_start(old_on))
    none = F.lit(0).cast(MONEY)
    movements = F.array(
        F.struct(month_start("bill_date").alias("month"), amount.alias("billed"), none.alias("settled"), none.alias("aged")),
        F.struct(settled.alias("month"), none.alias("billed"), amount.alias("settled"), F.when(old.isNotNull(), -amount).otherwise(none).alias("aged")),
        F.struct(old.alias("month"), none.alias("billed"), none.alias("settled"), amount.alias("aged")),
    )
    moved = known.select("customer_id", F.inline(movements)).where(F.col("month").isNotNull())
    sums = [F.sum(c).alias(c) for c in ("billed", "settled", "aged")]
    moved = moved.groupBy("customer_id", "month").agg(*sums)
    months = F.sequence(F.min("month"), month_start(clock), F.expr("INTERVAL 1 MONTH"))
    every = moved.groupBy("customer_id").agg(months.alias("months")).select("customer_id", F.explode("months").alias("month"))
    upto = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = every.join(moved, ["customer_id", "month"], "left").fillna(0, ["billed", "settled", "aged"])
    closing = F.sum(F.col("billed") - F.col("settled")).over(upto)
    return rows.select(
        "customer_id",
        "month",
        (closing - F.col("billed") + F.col("settled")).cast(MONEY).alias("opening_balance"),
        F.col("billed").cast(MONEY).alias("billed"),
        F.col("settled").cast(MONEY).alias("settled"),
        closing.cast(MONEY).alias("closing_balance"),
        F.sum("aged").over(upto).cast(MONEY).alias("over_30_days"),
    )


def followup_call_outcomes(calls: DataFrame, bills: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per reply and number of the call: how many calls were followed by payment, how soon, and which promises held.

    Payment counts for the last call before a bill was closed. Calls after
    the bill was closed, and closings not before ``as_of``, are not known yet.
    """
    clock = as_of_literal(as_of)
    closed = F.when(F.col("closing_date") < clock, F.col("closing_date"))
    known = parsed_bills(bills).select(*BILL_KEYS, "grand_total", closed.alias("closed"))
    made = calls.where(F.col("contacted_on") < clock).join(known, BILL_KEYS)
    made = made.where(F.col("closed").isNull() | (F.col("contacted_on") <= F.col("closed")))
    of_bill = Window.partitionBy(*BILL_KEYS).orderBy("contacted_on", "followup_id")  # a handful of calls each
    made = made.withColumns({"call_number": F.row_number().over(of_bill), "last": F.lead("followup_id").over(of_bill).isNull()})
    paid = F.col("last") & F.col("closed").isNotNull()
    due = F.to_date("promised_date") < F.to_date(clock)
    return made.groupBy(F.upper(F.trim("reply")).alias("reply"), "call_number").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(paid).alias("paid_next"),
        F.sum(F.when(paid, zero_if_null("grand_total")).otherwise(F.lit(0))).cast(MONEY).alias("paid_amount"),
        F.median(F.when(paid, calendar_days("closed", "contacted_on"))).alias("median_days_to_payment"),
        F.count_if(due).alias("promises_due"),
        F.count_if(due & (F.to_date("closed") <= F.to_date("promised_date"))).alias("promises_kept"),
    )
