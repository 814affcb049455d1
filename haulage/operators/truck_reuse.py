"""Which linehaul trips can share a truck, so that as few trucks as possible are hired.

A truck that ends a trip at a branch can take a later one from there. Finding
the most such pairs is a matching between the trips that end at a branch and
those that start there. Each branch's time line is cut into slices, which are
matched in parallel. A starting trip stays open if its search for a truck met
the edge of its slice; open trips are tried again in slices twice as wide, with
the pairs found so far as the start. Slice borders of different widths never
lie close together, so nearly all trips are settled within a few rounds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.functions import broadcast_if_bounded
from haulage.operators.linehaul import trip_headers
from haulage.plans.workspace import cut_lineage

HOUR = 3_600_000_000
#: The first slices are this many times as long as the longest wait.
FIRST_SLICE = 8
NONE = -1
SIDES = "branch long, at long, capacity long, trip long, starts boolean, mate long, open boolean"


def match_slice(ends: dict, starts: dict, begin: int, shortest: int, longest: int) -> None:
    """Give as many open ``starts`` as possible a truck from ``ends``, in place.

    Both hold arrays ``at`` (ascending), ``capacity``, ``trip`` and ``mate``;
    ``starts`` also has ``open``. Each open start looks for a free truck
    along chains of trips that could swap theirs. One that finds none is
    settled for good, unless its search met trips outside the slice, which
    starts at ``begin``: then it stays open. Trucks seen by a search that
    failed can't help a later one, so each is looked at once.
    """
    place = {trip: i for i, trip in enumerate(starts["trip"].tolist())}
    low = np.searchsorted(ends["at"], starts["at"] - longest)
    high = np.searchsorted(ends["at"], starts["at"] - shortest, "right")
    seen = np.zeros(len(ends["at"]), bool)
    beyond = np.zeros(len(ends["at"]), bool)
    for first in np.flatnonzero(starts["open"]).tolist():
        queue, reached_from, held, met_edge, free = [first], {}, {}, False, None
        for start in queue:
            met_edge |= bool(starts["at"][start] - longest < begin)
            part = slice(low[start], high[start])
            fits = ends["capacity"][part] >= starts["capacity"][start]
            met_edge |= bool((fits & beyond[part]).any())
            found = low[start] + np.flatnonzero(fits & ~seen[part])
            idle = found[ends["mate"][found] == NONE]
            if len(idle):
                free = int(idle[np.argmin(ends["capacity"][idle])])
                reached_from[free] = start
                break
            seen[found] = True
            for end in found.tolist():
                reached_from[end] = start
                holder = place.get(int(ends["mate"][end]))
                if holder is None:
                    met_edge = True
                else:
                    held[holder] = end
                    queue.append(holder)
        visited = list(reached_from)
        if free is None:
            beyond[visited] = met_edge
            starts["open"][first] = met_edge
            continue
        seen[visited] = False
        starts["open"][first] = False
        while free is not None:
            start = reached_from[free]
            starts["mate"][start], ends["mate"][free] = ends["trip"][free], starts["trip"][start]
            free = held.get(start)


def _matched(sides: DataFrame, width: int, shortest: int, longest: int) -> DataFrame:
    """``sides`` after one round over slices of ``width``; slices without open trips pass as they are."""
    shift = 2 * (width // 3)
    cut = sides.withColumn("slice", F.expr(f"(at + {shift}) div {width}"))
    busy = cut.where("open").select("branch", "slice").distinct()

    def match(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.drop_columns(["slice"]).sort_by([("at", "ascending"), ("trip", "ascending")])
        columns = {c: table[c].to_numpy() for c in table.column_names}
        starting = columns["starts"]
        ends, starts = ({c: v[side] for c, v in columns.items()} for side in (~starting, starting))
        match_slice(ends, starts, key[1].as_py() * width - shift, shortest, longest)
        return pa.table({c: np.concatenate([ends[c], starts[c]]) for c in columns})

    worked = cut.join(busy, ["branch", "slice"], "left_semi").groupBy("branch", "slice").applyInArrow(match, SIDES)
    return worked.unionByName(cut.join(busy, ["branch", "slice"], "left_anti").drop("slice"))


def _chains(followed: DataFrame) -> DataFrame:
    """``trip, first, before``: the first trip of each trip's chain and how many trips lie before it.

    ``followed`` has ``trip`` and ``previous`` (NULL for the first). Every
    round doubles the distance that each trip looks back.
    """
    chains = cut_lineage(
        followed.select(
            "trip", F.coalesce("previous", "trip").alias("first"), F.col("previous").isNotNull().cast("int").alias("before")
        )
    )
    while True:
        back = chains.where("before > 0").select(F.col("trip").alias("first"), F.col("first").alias("root"), F.col("before").alias("more"))
        if chains.where("before > 0").join(back, "first", "left_semi").isEmpty():
            return chains
        chains = cut_lineage(
            chains.join(back, "first", "left").select(
                "trip", F.coalesce("root", "first").alias("first"), (F.col("before") + F.coalesce("more", F.lit(0))).alias("before")
            )
        )


def truck_reuse_plan(trips: DataFrame, vehicles: DataFrame, min_hours: int = 24, max_hours: int = 96) -> DataFrame:
    """The trip whose truck each trip takes over, with as many trips taking one over as possible.

    A truck can go on from the branch where its trip ended, ``min_hours`` to
    ``max_hours`` after that trip's departure, if it holds at least as much as
    the truck hired for the next trip. Trips without a branch, departure or
    known capacity keep their own truck. One row per trip: the previous trip
    (NULL if none), the trip's position in its truck's chain, and the vehicle
    that runs the chain. Repeated trip headers count once.

    A task holds one branch's trips of one slice of time. If a branch is so
    short of trucks that searches run back through its whole history, the
    last rounds hold that history in one task.
    """
    if not 0 < min_hours <= max_hours:
        raise ValueError("min_hours must be above 0 and at most max_hours")
    shortest, longest = int(min_hours * HOUR), int(max_hours * HOUR)
    capacity = broadcast_if_bounded(
        vehicles.select(F.col("id").alias("vehicle_number_id"), (F.col("loading_capacity_kg") * 1000).cast("long").alias("capacity"))
    )
    known = cut_lineage(
        trip_headers(trips)
        .join(capacity, "vehicle_number_id", "left")
        .withColumn("at", F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', departure_time)"))
        .withColumn("trip", F.monotonically_increasing_id())
    )
    begin = known.agg(F.min("at")).first()[0] or 0

    def side(branch: str, starts: bool) -> DataFrame:
        return known.select(
            F.col(branch).cast("long").alias("branch"),
            (F.col("at") - begin).alias("at"),
            "capacity",
            "trip",
            F.lit(starts).alias("starts"),
            F.lit(NONE).cast("long").alias("mate"),
            F.lit(starts).alias("open"),
        ).dropna()

    sides, width = side("dest_branch_id", False).unionByName(side("origin_branch_id", True)), FIRST_SLICE * longest
    while True:
        sides = cut_lineage(_matched(sides, width, shortest, longest))
        if sides.where("open").isEmpty():
            break
        width *= 2
    pairs = sides.where(F.col("starts") & (F.col("mate") != NONE)).select("trip", F.col("mate").alias("previous"))
    followed = known.select("trip", "fyear", "trip_id").join(pairs, "trip", "left")
    earlier = known.select(
        F.col("trip").alias("previous"), F.col("fyear").alias("previous_fyear"), F.col("trip_id").alias("previous_trip_id")
    )
    trucks = known.select(F.col("trip").alias("first"), F.col("vehicle_number_id").alias("truck_id"))
    return (
        followed.join(earlier, "previous", "left")
        .join(_chains(followed), "trip")
        .join(trucks, "first")
        .select("fyear", "trip_id", "previous_fyear", "previous_trip_id", (F.col("before") + 1).alias("position"), "truck_id")
    )
