"""Customer groups against a comparison of every pair of names."""

import re
import unicodedata
from itertools import combinations

import pytest
from freight_data import data_dir

from haulage.operators.dimensions import customer_master
from haulage.operators.exposure import customer_group_exposure
from haulage.plans import jobs
from haulage.sources import Tables


def _pieces(name):
    name = "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in (name or "").lower())
    key = " ".join(w for w in name.split(" ") if w and not re.fullmatch("pvt|private|ltd|limited|llp|co", w))
    return {key[i : i + 3] for i in range(max(len(key) - 2, 1))} if key else set()


def _groups(names):
    least = {c: c for c in names}
    pieces = {c: _pieces(n) for c, n in names.items()}
    links = [(a, b) for a, b in combinations(names, 2) if pieces[a] and 10 * len(pieces[a] & pieces[b]) >= 8 * len(pieces[a] | pieces[b])]
    while any(least[a] != least[b] for a, b in links):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    sizes = {g: list(least.values()).count(g) for g in least.values()}
    return {c: (g, sizes[g]) for c, g in least.items() if sizes[g] > 1}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_match_a_comparison_of_all_pairs(spark, folder):
    names = {r.customer_id: r.customer_name for r in customer_master(Tables(spark, data_dir(folder)).dim_customer).collect()}
    found = jobs.customer_group_exposure(spark, data_dir(folder)).collect()
    assert {r.customer_id: (r.group_id, r.group_customers) for r in found} == _groups(names)
    for r in found:
        assert r.group_outstanding == sum(s.outstanding for s in found if s.group_id == r.group_id)


def test_odd_names(spark):
    names = {1: "Ab", 2: "AB Pvt. Ltd.", 3: None, 4: "", 5: "Co", 6: "Shree Ganesh Traders", 7: "SHREE-GANESH  TRADERS LLP", 8: "Shree Ganesh Trader", 9: "Éclair"}
    customers = spark.createDataFrame([(c, n, "30") for c, n in names.items()], "customer_id long, customer_name string, credit_days string")
    text = "grand_total string, total_collected string, balance_collectable string"
    bills = spark.createDataFrame(
        [(2024, 1, "x", 2, None, None, "9", "0", "5.25"), (2024, 1, "x", 2, None, None, "9", "0", "5.25"), (2024, 2, "y", 1, None, None, "9", "0", "N/A")],
        f"fyear int, bill_id long, bill_number string, customer_id long, bill_date timestamp_ntz, closing_date timestamp_ntz, {text}",
    )
    found = {r.customer_id: (r.group_id, r.group_customers, float(r.group_outstanding)) for r in customer_group_exposure(customers, bills).collect()}
    assert found == {1: (1, 2, 5.25), 2: (1, 2, 5.25), 6: (6, 3, 0), 7: (6, 3, 0), 8: (6, 3, 0)}
