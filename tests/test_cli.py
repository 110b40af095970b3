"""Tests for individual CLI subcommands and input validation."""

from __future__ import annotations

import json
from pathlib import Path
from uuid import uuid4

import pytest

from starmart.cli.main import main
from starmart.streaming.totals import read_monthly_revenue
from starmart.warehouse.schema import CALENDAR, INVENTORY, SALES
from tests.builders import (
    JANUARY,
    make_extract,
    make_sales_line,
    make_order,
    stock,
    write_table,
)
from tests.comparison import collect_sorted_rows


@pytest.fixture
def load_options(make_sources, warehouse):
    sources = make_sources(
        salescustomer=make_extract(JANUARY, {"customerid": 1}),
        productinventory=make_extract(JANUARY, stock(1, 1, 5)),
        salesorderheader=[make_order()],
        salesorderdetail=[
            make_sales_line(1),
            make_sales_line(2, landedat="2011-02-01"),
        ],
    )
    return [
        "--sources",
        sources.folder,
        "--warehouse",
        warehouse.location,
        "--run-date",
        str(JANUARY),
    ]


def test_subcommands_build_and_maintain_warehouse(load_options, warehouse, capsys):
    for command in (
        ["load-dimensions"],
        ["load-facts", "sales"],
        ["load-inventory"],
        ["upsert-sales"],
    ):
        assert main([*command, *load_options]) == 0
    assert main(["repair-sales", *load_options[:4]]) == 0
    for command in (
        "create-tables",
        "compact",
        "summarise-sales",
        "export-sales",
        "retired-paths",
    ):
        assert main([command, "--warehouse", warehouse.location]) == 0
    assert collect_sorted_rows(warehouse.read(SALES), "sales_order_line_id") == [(1,)]
    assert collect_sorted_rows(warehouse.read(INVENTORY), "quantity_on_hand") == [(5,)]
    assert "Exported rows: 1" in capsys.readouterr().out


def test_stream_processes_available_files_and_stops(load_options, warehouse, tmp_path):
    write_table(
        tmp_path / "landing/salesorderdetail.parquet/first.parquet",
        "salesorderdetail",
        [make_sales_line(7)],
    )
    assert (
        main(
            [
                "stream",
                "monthly-revenue",
                "--landing",
                str(tmp_path / "landing"),
                *load_options,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(read_monthly_revenue(warehouse), "net_sales") == [(10,)]


def test_export_table_uses_jdbc_config_file(spark, warehouse, tmp_path):
    url = f"jdbc:derby:memory:test{uuid4().hex};create=true"
    config_path = Path(tmp_path, "database.json")
    config_path.write_text(json.dumps({"url": url}))
    assert (
        main(
            [
                "load-calendar",
                "--warehouse",
                warehouse.location,
                "--last-day",
                "2000-01-10",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "export-table",
                "dim_date",
                "days",
                "--warehouse",
                warehouse.location,
                "--database",
                str(config_path),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.jdbc(url, "days")) == collect_sorted_rows(
        warehouse.read(CALENDAR)
    )


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        (["report", "kpi_aov", "--warehouse"], "holds no warehouse"),
        (["compact", "--warehouse"], "holds no warehouse"),
        (["audit", "source_scan", "--sources"], "salesorderdetail is missing"),
    ],
)
def test_nonexistent_path_exits_with_error(spark, tmp_path, capsys, command, complaint):
    assert main([*command, str(tmp_path / "typo")]) == 1
    assert complaint in capsys.readouterr().err
