"""End-to-end tests for the full load, the daily run and their downstream consumers."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart.audits.sources import count_source_nulls
from starmart.cli.main import main
from starmart.plans.dimensions import catch_up_dimensions
from starmart.queries import kpis_sql, reports_sql
from starmart.queries.periods import RUN_DATE
from starmart.reports import history, inventory, purchasing
from starmart.reports.kpis import KPIS, SALES_REVENUE, UNITS_SOLD, publish_kpi_views
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.schema import CUSTOMER, LOCATION, PRODUCT, STORE
from tests.builders import write_table
from tests.comparison import assert_matches_sql

# Reports that do not depend on extracts before the run date.
SINGLE_EXTRACT_REPORTS = [
    "sales_category_rollup",
    "revenue_growth",
    "top_products",
    "product_abc",
    "product_pairs",
    "sales_channel_cube",
    "salesperson_ranking",
    "customer_rfm",
    "customer_cohorts",
    "ship_method_delivery",
    "sales_by_date_role",
    "vendor_spend",
    "sales_bridge",
]
HISTORY_REPORTS = {
    history.margin_as_of_order: reports_sql.MARGIN_AS_OF_ORDER,
    history.revenue_by_customer_history: reports_sql.REVENUE_BY_CUSTOMER_HISTORY,
    purchasing.price_variance: reports_sql.PURCHASE_PRICE_VARIANCE,
    inventory.valuation: reports_sql.INVENTORY_VALUATION,
    inventory.movements: reports_sql.INVENTORY_MOVEMENT,
    inventory.stockout_spells: reports_sql.STOCKOUT_SPELLS,
}


@pytest.fixture(scope="module")
def folder(data_folder):
    return f"{data_folder}/sf0.001"


@pytest.fixture(scope="module")
def loaded(spark, folder, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("warehouse"))
    assert (
        main(
            [
                "full-load",
                "--sources",
                folder,
                "--warehouse",
                location,
                "--run-date",
                str(RUN_DATE),
            ]
        )
        == 0
    )
    return Warehouse(spark, location)


@pytest.mark.parametrize("name", [*(kpi.name for kpi in KPIS), *SINGLE_EXTRACT_REPORTS])
def test_warehouse_reports_match_reference_sql_on_sources(
    spark, folder, loaded, tmp_path, name
):
    output_path = str(tmp_path / "report")
    assert (
        main(
            [
                "report",
                name,
                "--warehouse",
                loaded.location,
                "--run-date",
                str(RUN_DATE),
                "--output",
                output_path,
            ]
        )
        == 0
    )
    reference_sql = getattr(
        kpis_sql if name.startswith("kpi_") else reports_sql, name.upper()
    )
    assert_matches_sql(spark.read.parquet(output_path), folder, reference_sql)


def test_daily_run_fails_when_run_date_has_no_extract(spark, folder, tmp_path, capsys):
    assert (
        main(
            [
                "daily",
                "--sources",
                folder,
                "--warehouse",
                str(tmp_path),
                "--run-date",
                "2016-02-01",
            ]
        )
        == 1
    )
    assert (
        "no extract of 2016-02-01; its latest is of 2016-01-31"
        in capsys.readouterr().err
    )
    assert not list(tmp_path.iterdir())
