"""The tables behind the freight dashboard, built together and published together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.config import DEFAULT_AS_OF, DEFAULT_RULES
from haulage.functions import as_of_literal, zero_if_null
from haulage.operators import commercial, receivables, report
from haulage.plans.stored_table import TableSet
from haulage.plans.workspace import source_location
from haulage.sources import Tables

#: The published tables, with the amount whose sum is a table's control total.
CONTROLS = {
    "shipment_metrics": "revenue_excl_gst",
    "lane_scorecard": "revenue_excl_gst",
    "customer_profitability_monthly": "revenue_excl_gst",
    "ageing_summary": "outstanding_amount",
}


def dashboard_tables(spark: SparkSession, root: str) -> TableSet:
    """The dashboard's tables for one source folder; ``read(name)`` gives the published one."""
    return TableSet(spark, source_location(spark, root, "dashboard"))


def check_controls(totals: dict) -> None:
    """Tables that hold the same revenue must agree on its sum."""
    revenue = {name: totals[name] for name, amount in CONTROLS.items() if amount == "revenue_excl_gst"}
    if len(set(revenue.values())) > 1:
        raise ValueError(f"the dashboard's tables disagree on revenue and were not published: {revenue}")


def dashboard_mart(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build the dashboard's tables for one clock, compare their control totals and publish them in one step.

    If the totals differ, the job fails and readers keep the previous
    tables. Returns one row per published table.
    """
    source, mart = Tables(spark, root), dashboard_tables(spark, root)
    drafts = {"shipment_metrics": mart.draft(report.shipment_metrics(source, as_of=as_of, rules=DEFAULT_RULES))}
    drafts["lane_scorecard"] = mart.draft(commercial.lane_scorecard(mart.open(drafts["shipment_metrics"])))
    drafts["customer_profitability_monthly"] = mart.draft(commercial.customer_profitability_monthly(source))
    drafts["ageing_summary"] = mart.draft(receivables.ageing_summary(source, as_of))
    summary = reduce(
        DataFrame.unionByName,
        (
            mart.open(drafts[name]).agg(
                F.lit(name).alias("table_name"),
                as_of_literal(as_of).alias("as_of"),
                F.count(F.lit(1)).alias("row_count"),
                zero_if_null(F.sum(amount)).cast("decimal(18,2)").alias("control_total"),
            )
            for name, amount in CONTROLS.items()
        ),
    )
    check_controls({row.table_name: row.control_total for row in summary.collect()})
    mart.publish(drafts)
    return summary
