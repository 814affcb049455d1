"""Learned estimates, judged on bookings held out by date."""

import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from freight_data import data_dir
from haulage.operators import models
from haulage.operators.models import PAYMENT_HORIZON_DAYS, TRAINING_CUTOFF
from haulage.plans import jobs

ROOT = data_dir("sf0.01")


def _held_out(spark):
    s = spark.read.parquet(f"{ROOT}/fct_shipment.parquet")
    days = F.datediff(F.col("delivery_date").cast("date"), F.col("shipment_date").cast("date"))
    delivered = s.where(F.col("delivery_date").isNotNull())
    train = delivered.where(F.col("shipment_date") < TRAINING_CUTOFF).select(days.alias("y"))
    test = delivered.where(F.col("shipment_date") >= TRAINING_CUTOFF).select(
        F.col("id").alias("shipment_id"), days.alias("y")
    )
    return train, test


def test_transit_days_beat_the_training_median(spark):
    pred = jobs.transit_days_model(spark, ROOT)
    train, test = _held_out(spark)
    median = float(pd.Series([r.y for r in train.collect()]).median())
    j = pred.join(test, "shipment_id")
    assert j.where("is_training").count() == 0
    r = j.agg(
        F.avg(F.abs(F.col("predicted_days") - F.col("y"))).alias("model"),
        F.avg(F.abs(F.col("y") - F.lit(median))).alias("median"),
    ).first()
    assert r.model <= 0.9 * r.median
    active = jobs.shipment_revenue(spark, ROOT).count()
    assert pred.count() == active == pred.select("shipment_id").distinct().count()


def test_breach_probability_ranks_held_out_breaches(spark):
    scores = jobs.sla_breach_risk_model(spark, ROOT)
    _, test = _held_out(spark)
    labels = jobs.shipment_sla(spark, ROOT).select(
        "shipment_id", (F.col("sla_status") == "SLA Breach").cast("double").alias("label")
    )
    j = scores.join(test.select("shipment_id"), "shipment_id").join(labels, "shipment_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="breach_probability", labelCol="label").evaluate(j)
    assert auc >= 0.6
    bounds = scores.agg(F.min("breach_probability"), F.max("breach_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    dated = jobs.shipment_sla(spark, ROOT).where(F.col("edd").isNotNull()).count()
    assert scores.count() == dated


def test_bill_risk_scores_open_bills_younger_than_the_horizon(spark):
    scores = jobs.bill_payment_risk_model(spark, ROOT)
    bills = jobs.billing_intake(spark, ROOT).toPandas()
    age = (pd.Timestamp("2025-01-10").normalize() - bills.bill_date.dt.normalize()).dt.days
    balance = bills.balance_collectable.astype(float)
    # An open bill without a date has no known outcome either, so it is scored.
    young_open = bills[(balance.isna() | (balance > 0)) & (age.isna() | (age <= PAYMENT_HORIZON_DAYS))]
    got = {(r.fyear, r.bill_id) for r in scores.select("fyear", "bill_id").collect()}
    assert got == set(zip(young_open.fyear, young_open.bill_id))
    p = [r.unpaid_probability for r in scores.collect()]
    assert all(0.0 <= x <= 1.0 for x in p)


def test_bill_risk_ranks_later_bills_better_than_their_age(spark):
    """Bills open in the middle of November, scored as of then and judged by what was paid until January."""
    then, root = "2024-11-15 00:00:00", data_dir("sf0.1")
    scores = jobs.bill_payment_risk_model(spark, root, then).where(F.col("bill_date") < then)
    paid_after = F.datediff(F.to_date("closing_date"), F.to_date("bill_date"))
    outcomes = jobs.billing_intake(spark, root).select(
        "fyear", "bill_id", F.coalesce((paid_after > PAYMENT_HORIZON_DAYS).cast("double"), F.lit(1.0)).alias("label")
    )
    judged = scores.join(outcomes, ["fyear", "bill_id"]).withColumn("age", F.col("age_days").cast("double")).cache()
    assert judged.count() > 500

    def auc(column):
        return BinaryClassificationEvaluator(rawPredictionCol=column, labelCol="label").evaluate(judged)

    assert auc("unpaid_probability") >= 0.7
    assert auc("unpaid_probability") > auc("age")


def test_trees_take_more_zones_than_they_have_bins_by_default(spark):
    rows = spark.createDataFrame([(f"z{i % 150}", "z", float(i % 7), float(i)) for i in range(600)], "origin_zone string, dest_zone string, x double, label double")
    stages = [*models._stages(["x"], models._ZONE_FEATURES), GBTRegressor(maxIter=1, maxBins=models._bins(rows))]
    assert models._fit(rows, stages).transform(rows).count() == 600


def test_boosting_rounds_take_few_tasks_however_many_parts_the_rows_come_in(spark):
    parts, tracker = 150, spark.sparkContext.statusTracker()
    x = F.col("id")
    rows = spark.range(0, 3000, 1, parts).select((x % 7).cast("double").alias("x"), (x % 5).cast("double").alias("label"))

    def tasks(rounds):
        group = f"fit with {rounds} rounds"
        spark.sparkContext.setJobGroup(group, group)
        try:
            models._fit(rows, [*models._stages(["x"], []), GBTRegressor(maxIter=rounds, maxDepth=2)])
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        stages = {s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds}
        return sum(info.numCompletedTasks for s in stages if (info := tracker.getStageInfo(s)))

    few = tasks(1)
    assert few > parts
    assert tasks(4) - few < parts
