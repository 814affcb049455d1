"""Learned estimates from booking data: transit days, SLA breach risk, and
the risk that an open bill stays unpaid.

Models are Spark ML pipelines (string indexing, vector assembly, gradient
boosted trees), so training and scoring are distributed Spark jobs over
every row. Features are only what is known when a booking is made (or,
for bills, on the day they are looked at); outcomes never leak into them.

Training rows are cached while the trees are grown, since each boosting
round passes over them. They are first dealt evenly over as few tasks as
keep the cluster busy, since every task of every round reports to the
driver; scoring is a plain map over the rows to score.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.config import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from haulage.functions import as_of_literal, calendar_days, zero_if_null
from haulage.operators.billing import BILL_KEYS, parsed_bills
from haulage.operators.dimensions import Lookups
from haulage.operators.shipments import active_shipments, with_geography, with_pincode_keys
from haulage.operators.sla import latest_attempt, with_sla

# Bookings before this instant train the booking models; later ones are held out.
TRAINING_CUTOFF = "2024-10-01 00:00:00"
# Days after which an unpaid bill counts as overdue for collections.
PAYMENT_HORIZON_DAYS = 30
# Past bills are looked at again every so many days of their age.
SNAPSHOT_DAYS = 3
SEED = 7
# Most training rows that a task passes over in a boosting round.
ROWS_PER_TASK = 250_000
# Fewer rows than this are not worth a task of their own, even if cores are idle.
WORTH_A_TASK = 10_000
MISSING = -1.0

_NUMERIC_BOOKING_FEATURES = (
    "promised_days",
    "mode_id",
    "service_type_id",
    "contract_type_id",
    "pieces",
    "packages",
    "actual_weight",
    "charged_weight_round_off",
    "volumetric_weight",
    "declared_value",
    "rate",
    "basic_freight",
    "has_pickup_oda",
    "has_dest_oda",
    "org_oda_type",
    "dest_oda_type",
    "same_zone",
    "booking_dow",
    "booking_hour",
    "booking_month",
    "credit_days",
)
_ZONE_FEATURES = ("origin_zone", "dest_zone")


def _num(c) -> F.Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(MISSING))


def booking_features(tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Active bookings with booking-time features; delivery_date is kept only as the outcome."""
    lookups = Lookups(tables)
    s = with_geography(with_pincode_keys(active_shipments(tables.fct_shipment, rules)), lookups.geography)
    s = s.join(
        lookups.customers.select(F.col("customer_id").alias("bill_to_id"), "credit_days"), "bill_to_id", "left"
    )
    derived = {
        "promised_days": calendar_days("est_dl_date", "shipment_date"),
        "has_pickup_oda": (zero_if_null("pickup_oda") > 0).cast("int"),
        "has_dest_oda": (zero_if_null("destination_oda") > 0).cast("int"),
        "same_zone": (F.col("origin_zone") == F.col("dest_zone")).cast("int"),
        "booking_dow": F.dayofweek("shipment_date"),
        "booking_hour": F.hour("shipment_date"),
        "booking_month": F.month("shipment_date"),
    }
    s = s.withColumns(derived)
    return s.select(
        "id",
        "shipment_no",
        "shipment_date",
        "est_dl_date",
        "delivery_date",
        *[F.coalesce(F.col(c), F.lit("NA")).alias(c) for c in _ZONE_FEATURES],
        *[_num(c).alias(c) for c in _NUMERIC_BOOKING_FEATURES],
    )


def _stages(numeric, categorical):
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in categorical
    ]
    assembler = VectorAssembler(
        inputCols=[*numeric, *[f"{c}_idx" for c in categorical]], outputCol="features"
    )
    return [*indexers, assembler]


def _dealt(train: DataFrame) -> DataFrame:
    """Cached rows in even partitions, as many as the rows need and not as the joins before them left.

    Rows are sorted in their partitions, since their order decides which are
    drawn to find splits.
    """
    rows, cores = train.count(), train.sparkSession.sparkContext.defaultParallelism
    parts = max(1, -(-rows // ROWS_PER_TASK), min(cores, rows // WORTH_A_TASK))
    return train.repartition(parts).sortWithinPartitions(*train.columns)


def _fit(train: DataFrame, stages) -> object:
    # Cached before they are dealt too: else each task of each round would report the metrics of every join again.
    joined = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dealt = _dealt(joined).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return Pipeline(stages=stages).fit(dealt)
        finally:
            dealt.unpersist()
    finally:
        joined.unpersist()


def _bins(train: DataFrame, categorical=_ZONE_FEATURES) -> int:
    """Trees need at least as many bins as a categorical feature has values."""
    return max(64, 2 + max(train.agg(*[F.count_distinct(c) for c in categorical]).first()))


def _is_training(cutoff: str) -> F.Column:
    return (F.col("shipment_date") < as_of_literal(cutoff)) & F.col("delivery_date").isNotNull()


def transit_days_model(tables, cutoff: str = TRAINING_CUTOFF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Predicted transit days for every active booking.

    The target is calendar days from booking to delivery. Trees are fitted
    with absolute loss, since the error that matters is the mean absolute one.
    """
    rows = booking_features(tables, rules).withColumns(
        {
            "is_training": _is_training(cutoff),
            "label": calendar_days("delivery_date", "shipment_date").cast("double"),
        }
    )
    gbt = GBTRegressor(
        labelCol="label", lossType="absolute", maxIter=40, maxDepth=5, maxBins=_bins(rows), seed=SEED
    )
    model = _fit(rows.where("is_training"), [*_stages(_NUMERIC_BOOKING_FEATURES, _ZONE_FEATURES), gbt])
    return model.transform(rows).select(
        F.col("id").alias("shipment_id"),
        "is_training",
        F.col("prediction").cast("double").alias("predicted_days"),
    )


def sla_breach_risk_model(
    tables, cutoff: str = TRAINING_CUTOFF, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Breach probability for every active booking that has a promised date.

    Labels come from the SLA rule over delivered bookings booked before the
    cutoff; attempts shape the labels only, never the features.
    """
    rows = booking_features(tables, rules).where(F.col("est_dl_date").isNotNull())
    status = with_sla(
        rows.select("id", "shipment_no", "shipment_date", "est_dl_date", "delivery_date"),
        latest_attempt(tables.fct_delivery_run_sheet),
        as_of,
        rules,
    ).select("id", (F.col("sla_status") == "SLA Breach").cast("double").alias("label"))
    rows = rows.join(status, "id", "left").withColumn("is_training", _is_training(cutoff))
    gbt = GBTClassifier(labelCol="label", maxIter=40, maxDepth=4, maxBins=_bins(rows), seed=SEED)
    model = _fit(rows.where("is_training"), [*_stages(_NUMERIC_BOOKING_FEATURES, _ZONE_FEATURES), gbt])
    return model.transform(rows).select(
        F.col("id").alias("shipment_id"),
        "is_training",
        vector_to_array("probability")[1].alias("breach_probability"),
    )


def bill_features(bills: DataFrame, details: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per bill with what is known when it is raised, and its payment outcome.

    ``is_open`` and ``stayed_unpaid`` are as known on the day of ``as_of``: a
    bill closed on a later day counts as open. stayed_unpaid is 1 for a bill still open past the
    horizon or closed after it, 0 for one closed within it, and NULL for bills
    younger than the horizon (those paid early would bias the outcome) and for
    bills closed on an unrecorded date.
    """
    clock = as_of_literal(as_of)
    b = parsed_bills(bills)
    lines = details.groupBy(*BILL_KEYS).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("shipment_no").alias("dockets")
    )
    age = calendar_days(clock, "bill_date")
    days_to_close = calendar_days("closing_date", "bill_date")
    closes_later = F.coalesce(F.to_date("closing_date") > F.to_date(clock), F.lit(False))
    open_now = (F.coalesce(F.col("balance_collectable"), F.lit(1)) > 0) | closes_later
    outcome = F.when(
        age > PAYMENT_HORIZON_DAYS,
        F.when(~open_now, (days_to_close > PAYMENT_HORIZON_DAYS).cast("double")).otherwise(1.0),
    )
    return (
        b.join(lines, BILL_KEYS, "left")
        .join(customers.select("customer_id", "credit_days"), "customer_id", "left")
        .withColumns(
            {
                "age_days": age,
                "is_open": open_now,
                "stayed_unpaid": outcome,
                "days_to_close": F.when(~open_now, days_to_close),
            }
        )
    )


def with_calls(states: DataFrame, calls: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``states`` of bills with the collection calls made up to each state.

    A state is a bill at ``age_days`` after its date. Adds the number of calls,
    the last reply, and the days since that call and until the date promised in
    it (negative once the promise is broken). Calls after ``as_of`` are not
    known; a bill without a date has no calls that could be placed.
    """
    made = calls.where(F.col("contacted_on") < as_of_literal(as_of)).select(
        *BILL_KEYS,
        F.struct("contacted_on", "followup_id", F.upper(F.trim("reply")).alias("reply"), "promised_date").alias("call"),
    )
    key = [*BILL_KEYS, "age_days"]
    called = F.date_add(F.to_date("bill_date"), F.col("age_days"))
    upto = (
        states.select(*key, called.alias("seen_on"))
        .join(made, BILL_KEYS)
        .where(F.to_date("call.contacted_on") <= F.col("seen_on"))
        .groupBy(*key, "seen_on")
        .agg(F.count(F.lit(1)).alias("calls"), F.max("call").alias("last"))
    )
    return states.join(
        upto.select(
            *key,
            "calls",
            F.col("last.reply").alias("last_reply"),
            calendar_days("seen_on", "last.contacted_on").alias("days_since_call"),
            calendar_days("last.promised_date", "seen_on").alias("days_to_promise"),
        ),
        key,
        "left",
    ).fillna({"calls": 0, "last_reply": "NONE"})


_BILL_FEATURES = (
    "age_days",
    "calls",
    "days_since_call",
    "days_to_promise",
    "grand_total",
    "lines",
    "dockets",
    "credit_days",
)


def bill_payment_risk_model(
    bills: DataFrame, details: DataFrame, customers: DataFrame, calls: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Probability that each open bill stays unpaid past the horizon.

    What a bill is worth or who owes it says little about when it is paid; how
    long it has been open and what the customer said on the phone says more.
    So the model learns from bills whose outcome is known at ``as_of`` as they
    stood every few days while they were open, and scores the open bills whose
    outcome is not known yet: those younger than the horizon, where collections
    can still act, and those without a date.
    """
    rows = bill_features(bills, details, customers, as_of)
    ages = F.array(*[F.lit(age) for age in range(0, PAYMENT_HORIZON_DAYS + 1, SNAPSHOT_DAYS)])
    past = (
        rows.where(F.col("stayed_unpaid").isNotNull())
        .withColumn("age_days", F.explode(ages))
        .where(F.col("days_to_close").isNull() | (F.col("days_to_close") > F.col("age_days")))
        .withColumnRenamed("stayed_unpaid", "label")
    )
    numbers = {f"{c}_known": _num(c) for c in _BILL_FEATURES}
    train = with_calls(past, calls, as_of).select("label", "last_reply", *[x.alias(c) for c, x in numbers.items()])
    gbt = GBTClassifier(labelCol="label", maxIter=30, maxDepth=4, maxBins=_bins(train, ["last_reply"]), seed=SEED)
    model = _fit(train, [*_stages(numbers, ["last_reply"]), gbt])
    young = with_calls(rows.where(F.col("is_open") & F.col("stayed_unpaid").isNull()), calls, as_of)
    return model.transform(young.withColumns(numbers)).select(
        "fyear",
        "bill_id",
        "bill_number",
        "customer_id",
        "bill_date",
        F.col("balance_collectable").alias("outstanding_amount"),
        "age_days",
        vector_to_array("probability")[1].alias("unpaid_probability"),
    )
