"""Forecasts are judged on the weeks after their cutoff."""

import datetime as dt
from collections import Counter

import pytest

from freight_data import data_dir

from haulage.operators import shipments
from haulage.operators.billing import parsed_bills
from haulage.operators.planning import cash_collection_forecast
from haulage.plans import jobs
from haulage.sources import Tables


def test_forecast_beats_the_overall_mean_on_later_weeks(spark):
    root = data_dir("sf0.01")
    found = {(r.lane_name, r.week): r.predicted_transit_days for r in jobs.lane_transit_forecast(spark, root).collect()}
    assert found and all(x is not None for x in found.values())
    cutoff = dt.datetime(2024, 10, 7)
    rows = shipments.lane_shipments(Tables(spark, root)).where("delivery_date IS NOT NULL")
    rows = [(r.lane_name, r.shipment_date, r.delivery_date) for r in rows.select("lane_name", "shipment_date", "delivery_date").collect()]
    known = [(b.date() - a.date()).days for _, a, b in rows if a < cutoff and b < cutoff]
    mean = sum(known) / len(known)
    weeks = {}
    for lane, a, b in rows:
        week = a.date() - dt.timedelta(days=a.weekday())
        if (lane, week) in found:
            weeks.setdefault((lane, week), []).append((b.date() - a.date()).days)
    errors = [[len(d) * abs(p - sum(d) / len(d)) for k, d in weeks.items() for p in [guess(k)]] for guess in (found.get, lambda _: mean)]
    assert weeks and sum(errors[0]) <= 1.1 * sum(errors[1])


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_load_forecast_beats_the_last_week_and_seldom_falls_short(spark, folder):
    root = data_dir(folder)
    found = jobs.lane_load_forecast(spark, root).collect()
    actual = Counter()
    for r in shipments.lane_shipments(Tables(spark, root)).select("lane_name", "shipment_date", "actual_weight").collect():
        day = r.shipment_date.date()
        actual[r.lane_name, day - dt.timedelta(days=day.weekday())] += float(r.actual_weight or 0)
    last = dt.date(2024, 9, 30)
    assert {r.week for r in found} == {last + dt.timedelta(weeks=k) for k in range(1, 13)}
    errors = [sum((guess(r) - actual[r.lane_name, r.week]) ** 2 for r in found) for guess in (lambda r: r.expected_kg, lambda r: actual[r.lane_name, last])]
    assert errors[0] <= 0.85 * errors[1]
    assert 0.80 <= sum(actual[r.lane_name, r.week] <= r.high_kg for r in found) / len(found) <= 0.97
    assert all(0 <= r.expected_kg <= r.high_kg for r in found)


def test_cash_forecast_beats_an_even_spread(spark):
    root = data_dir("sf0.1")
    rows = jobs.cash_collection_forecast(spark, root).orderBy("week").collect()
    cutoff = dt.datetime(2024, 10, 7)
    assert [r.week for r in rows] == [cutoff.date() + dt.timedelta(weeks=k) for k in range(12)]
    actual = [0.0] * 12
    for bill in parsed_bills(Tables(spark, root).fct_billing).where("closing_date IS NOT NULL").collect():
        week = (bill.closing_date - cutoff).days // 7
        if bill.bill_date and bill.bill_date < cutoff and 0 <= week < 12:
            actual[week] += float(bill.grand_total or 0)
    even = sum(actual) / 12
    error = sum(abs(r.expected_amount - a) for r, a in zip(rows, actual, strict=True))
    assert error <= 0.9 * sum(abs(even - a) for a in actual)


def test_cash_forecast_without_bills(spark):
    bills = Tables(spark, data_dir("sf0.001")).fct_billing.where("false")
    assert [r.expected_amount for r in cash_collection_forecast(bills).collect()] == [0.0] * 12
