"""Where the freight tables for the tests are, as folders and as DuckDB views."""

import os

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = (
    "fct_shipment",
    "fct_volumetric_data",
    "fct_invoices",
    "fct_delivery_run_sheet",
    "fct_linehaul_manifest",
    "fct_linehaul_trips",
    "fct_billing_details",
    "fct_billing",
    "fct_bill_followups",
    "fct_local_runs",
    "fct_local_run_lines",
    "dim_branch",
    "dim_pincode",
    "dim_customer",
    "dim_vehicle",
)


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


_duck = {}


def duck(name: str):
    """A DuckDB connection with the freight tables of one folder as views."""
    if name not in _duck:
        con = duckdb.connect()
        for t in TABLES:
            path = os.path.join(data_dir(name), f"{t}.parquet")
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        _duck[name] = con
    return _duck[name]
