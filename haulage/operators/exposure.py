"""Customers that are probably one company under several accounts, and what they owe together.

Names are compared as sets of three-character pieces. Two sets that share
at least ``SAME`` of their union must also share one of each set's rarest
pieces, so names meet only through those: no name is compared with all
others, and common words bring nobody together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.functions import zero_if_null
from haulage.operators.billing import parsed_bills
from haulage.operators.dimensions import customer_master
from haulage.operators.graphs import component_labels, star_edges

MONEY = "decimal(18,2)"
#: Words that name a legal form, not a company.
LEGAL_FORMS = ("pvt", "private", "ltd", "limited", "llp", "co")
#: Shared part of the union, in tenths, from which two names are taken for one company.
SAME = 8


def name_key(name: str) -> F.Column:
    """A name's letters and digits in lower case, as words without legal forms."""
    words = F.split(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", " "), " ")
    return F.array_join(F.filter(words, lambda w: (w != "") & ~w.isin(*LEGAL_FORMS)), " ")


def name_pieces(key: str) -> F.Column:
    """The distinct substrings of three characters; a shorter key is its own only piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(key) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(F.col(key), i, F.lit(3))))


def similar_names(names: DataFrame) -> DataFrame:
    """Links (a, b) between the ``node`` values of names whose pieces overlap enough; one row per distinct ``key``."""
    pieces = names.select("node", F.explode(name_pieces("key")).alias("piece"))
    common = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("names"))
    ranked = pieces.join(common, "piece").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("names", "piece"))).alias("p"))
    size = F.size("p")
    # Of n pieces at least SAME tenths are shared, so one of the first n - that many + 1 is.
    rarest = F.slice("p", F.lit(1), size - F.ceil(size * SAME / 10).cast("int") + 1)
    entries = ranked.select("node", F.col("p.piece").alias("pieces"), F.explode(rarest).alias("by"))
    a, b = entries.alias("a"), entries.alias("b")
    n, m = F.size("a.pieces"), F.size("b.pieces")
    shared = F.size(F.array_intersect("a.pieces", "b.pieces"))
    close = (n * 10 >= m * SAME) & (m * 10 >= n * SAME)
    return (
        a.join(b, (F.col("a.by") == F.col("b.by")) & (F.col("a.node") > F.col("b.node")) & close)
        .where(shared * 10 >= (n + m - shared) * SAME)
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
        .distinct()
    )


def customer_group_exposure(customers: DataFrame, bills: DataFrame) -> DataFrame:
    """Per customer of a group of two or more: the group, what the customer owes and what the group owes."""
    named = customer_master(customers).select("customer_id", name_key("customer_name").alias("key"))
    named = named.where(F.col("key") != "")
    same_key = star_edges(named, ["key"], "customer_id")
    distinct = named.groupBy("key").agg(F.min("customer_id").alias("node"))
    nodes = named.select(F.col("customer_id").alias("node"))
    labels = component_labels(nodes, same_key.unionByName(similar_names(distinct)))
    owed = parsed_bills(bills).groupBy("customer_id").agg(F.sum(zero_if_null("balance_collectable")).alias("outstanding"))
    members = labels.select(F.col("node").alias("customer_id"), F.col("label").alias("group_id")).join(owed, "customer_id", "left")
    members = members.withColumn("outstanding", zero_if_null("outstanding").cast(MONEY))
    groups = members.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_customers"), F.sum("outstanding").cast(MONEY).alias("group_outstanding")
    )
    return members.join(groups.where(F.col("group_customers") > 1), "group_id").select(
        "customer_id", "group_id", "group_customers", "outstanding", "group_outstanding"
    )
