"""The dashboard's tables appear together or not at all."""

import pytest
from compare import spark_rows
from freight_data import data_dir

from haulage.plans import jobs, mart


def test_tables_are_published_together_and_kept_when_a_run_fails(spark, monkeypatch):
    root = data_dir("odd")
    summary = {r.table_name: r for r in mart.dashboard_mart(spark, root).collect()}
    assert list(summary) == list(mart.CONTROLS)
    assert len({summary[name].control_total for name in list(summary)[:3]}) == 1
    tables = mart.dashboard_tables(spark, root)
    for name in ("lane_scorecard", "customer_profitability_monthly", "ageing_summary"):
        published = spark_rows(tables.read(name))
        assert len(published) == summary[name].row_count
        assert sorted(map(str, published)) == sorted(map(str, spark_rows(getattr(jobs, name)(spark, root))))

    before = tables.current()
    whole = mart.commercial.customer_profitability_monthly
    monkeypatch.setattr(mart.commercial, "customer_profitability_monthly", lambda t: whole(t).where("revenue_excl_gst < 100000"))
    with pytest.raises(ValueError, match="disagree on revenue"):
        mart.dashboard_mart(spark, root)
    assert tables.current() == before
    monkeypatch.undo()
    mart.dashboard_mart(spark, root)
    assert tables.read("shipment_metrics").count() == summary["shipment_metrics"].row_count
