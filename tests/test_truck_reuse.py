"""Truck reuse against a plain matching over all pairs of trips."""

from datetime import datetime, timedelta
from random import Random

import pytest

from freight_data import data_dir
from haulage.operators.truck_reuse import truck_reuse_plan
from haulage.sources import Tables

TRIPS = (
    "fyear int, trip_id long, origin_branch_id long, dest_branch_id long, vehicle_number_id long, "
    "departure_time timestamp_ntz, hire_amount decimal(18,2)"
)


def can_follow(a, b, capacity, shortest, longest):
    sizes = capacity.get(a.vehicle_number_id), capacity.get(b.vehicle_number_id)
    if None in sizes or None in (a.dest_branch_id, b.origin_branch_id, a.departure_time, b.departure_time):
        return False
    wait = b.departure_time - a.departure_time
    return (
        a.dest_branch_id == b.origin_branch_id
        and timedelta(hours=shortest) <= wait <= timedelta(hours=longest)
        and sizes[0] >= sizes[1]
    )


def most_pairs(trips, capacity, shortest, longest):
    """The size of the largest matching, by one augmenting path after another."""
    options = {b: [a for a in trips if can_follow(trips[a], trips[b], capacity, shortest, longest)] for b in trips}
    holder = {}
    for first in trips:
        came, stack, end = {}, [first], None
        while stack and end is None:
            b = stack.pop()
            for a in options[b]:
                if a not in came:
                    came[a] = b
                    if a not in holder:
                        end = a
                        break
                    stack.append(holder[a])
        while end is not None:
            b = came[end]
            before = next((a for a, h in holder.items() if h == b), None)
            holder[end] = b
            end = before
    return len(holder)


def check(trips, vehicles, shortest, longest):
    capacity = {v.id: v.loading_capacity_kg for v in vehicles.collect()}
    known = {(t.fyear, t.trip_id): t for t in trips.collect()}
    plan = {(r.fyear, r.trip_id): r for r in truck_reuse_plan(trips, vehicles, shortest, longest).collect()}
    assert plan.keys() == known.keys()
    used = [(r.previous_fyear, r.previous_trip_id) for r in plan.values() if r.previous_trip_id is not None]
    assert len(used) == len(set(used)) == most_pairs(known, capacity, shortest, longest)
    for key, row in plan.items():
        previous = plan.get((row.previous_fyear, row.previous_trip_id))
        if previous is None:
            assert (row.position, row.truck_id) == (1, known[key].vehicle_number_id)
        else:
            assert (row.position, row.truck_id) == (previous.position + 1, previous.truck_id)
            assert can_follow(known[previous.fyear, previous.trip_id], known[key], capacity, shortest, longest)
    return len(used)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_trips(spark, folder):
    tables = Tables(spark, data_dir(folder))
    check(tables.fct_linehaul_trips, tables.dim_vehicle, 24, 96)


@pytest.mark.parametrize("seed, branches, spread", [(1, 2, 700), (2, 1, 400), (3, 3, 250)])
def test_crowded_branches_over_many_slices(spark, seed, branches, spread):
    draw = Random(seed)
    day = datetime(2024, 1, 1)

    def branch():
        return draw.choice([*range(branches)] * 9 + [None])

    rows = [
        (2024, i, branch(), branch(), draw.choice([1, 2, 3, 4, 5, None]), day + timedelta(hours=draw.randrange(spread)), None)
        for i in range(500)
    ]
    trips = spark.createDataFrame(rows + rows[:20], TRIPS)
    vehicles = spark.createDataFrame([(1, 1000), (2, 5000), (3, 5000), (4, 9000), (5, None)], "id long, loading_capacity_kg int")
    assert check(trips, vehicles, 1, 4) > 100


def test_no_trips(spark):
    vehicles = spark.createDataFrame([], "id long, loading_capacity_kg int")
    assert truck_reuse_plan(spark.createDataFrame([], TRIPS), vehicles).collect() == []
