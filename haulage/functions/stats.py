"""Exact order statistics that stay distributed.

``percentile`` aggregates hold every distinct value of a group in one
in-memory map, and a sort of a whole group runs in one task; a lane holding
a third of all bookings would fit neither. Here a first count per range of
values tells which ranges hold the wanted ranks, and only those are sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges per unit of the logarithm: values of a range lie about a thousandth apart.
RANGES = 1000


def _value_range(v: str) -> F.Column:
    """The number of a value's range; a greater value never has a smaller number."""
    return F.floor(F.signum(v) * F.log1p(F.abs(v)) * RANGES)


def exact_percentiles(
    df: DataFrame, groups: list[str], value: str, probs: dict[str, float]
) -> DataFrame:
    """Percentiles with linear interpolation between closest ranks.

    For sorted values x1..xn the p-percentile is the value at position
    1 + p(n - 1). NULL values are ignored. Returns one row per group with
    ``n`` and one double column per entry of ``probs``.
    """
    v = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("_v"))
    counted = v.groupBy(*groups, _value_range("_v").alias("_range"), "_v").agg(F.count(F.lit(1)).alias("_c"))

    group = Window.partitionBy(*groups)
    ranges = counted.groupBy(*groups, "_range").agg(F.sum("_c").alias("_in_range"))
    ranges = ranges.withColumns({"n": F.sum("_in_range").over(group), "_upto": F.sum("_in_range").over(group.orderBy("_range"))})
    position = {name: F.lit(1.0) + F.lit(float(p)) * (F.col("n") - 1) for name, p in probs.items()}
    ranks = [rank(at) for at in position.values() for rank in (F.floor, F.ceil)]
    before = F.col("_upto") - F.col("_in_range")
    wanted = ranges.where(F.exists(F.array(*ranks), lambda r: (r > before) & (r <= F.col("_upto"))))

    same = [F.col(f"v.{c}").eqNullSafe(F.col(f"r.{c}")) for c in (*groups, "_range")]
    rows = counted.alias("v").join(wanted.withColumn("_before", before).alias("r"), same).select("v.*", "n", "_before")
    upto = F.col("_before") + F.sum("_c").over(Window.partitionBy(*groups, "_range").orderBy("_v"))
    rows = rows.withColumn("_hi", upto).withColumn("_lo", F.col("_hi") - F.col("_c"))

    def at_rank(rank: F.Column) -> F.Column:
        return F.max(F.when((rank > F.col("_lo")) & (rank <= F.col("_hi")), F.col("_v")))

    found = [F.max("n").alias("_n")]
    for name, at in position.items():
        found += [at_rank(F.floor(at)).alias(f"_{name}_lo"), at_rank(F.ceil(at)).alias(f"_{name}_hi")]
        found.append(F.max(at - F.floor(at)).alias(f"_{name}_part"))
    between = [
        (F.col(f"_{name}_lo") + (F.col(f"_{name}_hi") - F.col(f"_{name}_lo")) * F.col(f"_{name}_part")).alias(name)
        for name in probs
    ]
    return rows.groupBy(*groups).agg(*found).select(*groups, F.col("_n").alias("n"), *between)
