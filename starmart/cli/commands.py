"""CLI command handlers."""

from __future__ import annotations

import json
from argparse import Namespace
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.cli.names import (
    AUDITS,
    DATED_REPORTS,
    FACT_LOADS,
    PERIOD_REPORTS,
    REPORTS,
    STORED_TABLES,
    STREAMS,
)
from starmart.models.late_shipments import (
    score_late_shipments,
    train_late_shipment_model,
)
from starmart.models.segments import learn_segments
from starmart.plans import runs
from starmart.plans.backfill import backfill_extract
from starmart.plans.calendar import load_calendar
from starmart.plans.compaction import compact
from starmart.plans.corrections import repair_late_members, upsert_sales
from starmart.plans.dimensions import refresh_dimensions
from starmart.plans.erasure import erase_persons
from starmart.plans.export import export_sales, export_to_database
from starmart.plans.inventory import load_inventory_snapshots
from starmart.plans.lifecycle import track_orders
from starmart.plans.summaries import refresh_monthly_sales
from starmart.reports import customers
from starmart.reports.fifo import compute_fifo_costs
from starmart.reports.kpis import publish_kpi_views
from starmart.reports.star import SourceStar, StoredStar
from starmart.sources.extracts import Sources
from starmart.sources.jdbc import Database
from starmart.sources.operational import land_sources
from starmart.streaming.landing import LandingZone
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.control import read_watermark
from starmart.warehouse.schema import SALES


class Commands:
    """Each public method implements a CLI command, and its docstring is used as the help text."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self._spark = spark
        self._args = args
        self._sources = Sources(spark, getattr(args, "sources", None))
        self._warehouse = Warehouse(
            spark, getattr(args, "warehouse", None), getattr(args, "namespace", None)
        )

    def full_load(self) -> None:
        """Run a full warehouse load from the data landed through the run date."""
        self._run(partial(runs.full_load, landed_through=self._args.run_date))

    def daily(self) -> None:
        """Refresh the dimensions and incrementally load the selected facts (default: sales) through the run date."""
        self._run(
            partial(
                runs.daily_incremental,
                facts=[STORED_TABLES[name] for name in self._args.facts],
            )
        )

    def create_tables(self) -> None:
        """Create missing tables, and publish the KPI views if a namespace is set."""
        print("Created:", ", ".join(self._warehouse.create_tables()) or "nothing")
        if self._warehouse.namespace:
            publish_kpi_views(self._warehouse)

    def land(self) -> None:
        """Extract the operational database into a new source directory."""
        args, database = self._args, self._database()
        watermark = (
            read_watermark(self._loaded_warehouse(), SALES.name)
            if args.warehouse
            else None
        )
        land_sources(
            self._spark,
            database,
            args.sources,
            args.run_date,
            reads=args.connections,
            sales_watermark=watermark,
        )

    def load_calendar(self) -> None:
        """Add the missing dates in a range to the date dimension."""
        load_calendar(self._warehouse, self._args.first_day, self._args.last_day)

    def load_dimensions(self) -> None:
        """Merge the run date's extract into all dimensions."""
        refresh_dimensions(
            self._checked_sources(), self._warehouse, self._args.run_date
        )

    def backfill_extract(self) -> None:
        """Backfill the run date's extract into product and customer histories already loaded past that date."""
        backfill_extract(
            self._checked_sources(), self._loaded_warehouse(), self._args.run_date
        )

    def erase_persons(self) -> None:
        """Erase the requested persons' names and contact details, and list the superseded files pending deletion."""
        for path in erase_persons(
            self._loaded_warehouse(), self._spark.read.parquet(self._args.requests)
        ):
            print(path)

    def load_facts(self) -> None:
        """Reload the sales or purchases fact table, or append only new lines."""
        load = FACT_LOADS[self._args.name]
        load(
            self._checked_sources(),
            self._warehouse,
            self._args.run_date,
            fan_out=self._args.fan_out,
        )

    def load_inventory(self) -> None:
        """Load the inventory snapshot for the run date."""
        load_inventory_snapshots(
            self._sources, self._warehouse, [self._args.run_date], self._args.run_date
        )

    def track_orders(self) -> None:
        """Update each order's totals and status as of the run date."""
        track_orders(
            self._checked_sources(),
            self._warehouse,
            self._args.run_date,
            recheck=self._args.recheck,
        )

    def upsert_sales(self) -> None:
        """Upsert late-arriving lines and changed orders into the sales fact table."""
        changes_df = upsert_sales(
            self._checked_sources(), self._loaded_warehouse(), self._args.run_date
        )
        changes_df.groupBy("action").count().show()

    def repair_sales(self) -> None:
        """Resolve dimension keys for facts with a late-arriving product or customer."""
        print(
            "Repaired facts:",
            repair_late_members(self._sources, self._loaded_warehouse()).count(),
        )

    def compact(self) -> None:
        """Compact small files in every table that receives appends."""
        warehouse = self._loaded_warehouse()
        for name, table in STORED_TABLES.items():
            if merged_count := compact(warehouse.table(table)):
                print(f"{name}: merged {merged_count} folders")

    def summarise_sales(self) -> None:
        """Refresh the monthly sales summary for the months that changed."""
        refresh_monthly_sales(self._loaded_warehouse()).orderBy("order_month").show()

    def export_sales(self) -> None:
        """Write the denormalized sales table to the warehouse."""
        print(
            "Exported rows:",
            export_sales(StoredStar(self._loaded_warehouse()), self._warehouse).count(),
        )

    def export_table(self) -> None:
        """Overwrite a database table with a warehouse table."""
        args = self._args
        warehouse = self._loaded_warehouse()
        options = {"writers": args.connections, "text_length": args.text_length}
        export_to_database(
            warehouse,
            STORED_TABLES[args.name],
            self._database(),
            args.target,
            **options,
        )

    def retired_paths(self) -> None:
        """List the files and directories that the warehouse no longer needs."""
        for table in STORED_TABLES.values():
            for path in self._warehouse.table(table).retired_paths():
                print(path)

    def report(self) -> None:
        """Run a KPI or report against the warehouse, or directly against the sources."""
        name = self._args.name
        run_date = self._args.run_date
        if self._args.warehouse:
            star = StoredStar(self._loaded_warehouse())
        else:
            star = SourceStar(self._checked_sources(), run_date)
        if name in PERIOD_REPORTS:
            self._deliver(PERIOD_REPORTS[name](star, self._args.first_day, run_date))
        else:
            self._deliver(
                REPORTS[name](star)
                if name in REPORTS
                else DATED_REPORTS[name](star, run_date)
            )

    def cost_sales(self) -> None:
        """Compute the FIFO cost of each sales line from purchase prices."""
        self._deliver(compute_fifo_costs(self._checked_sources(), self._args.run_date))

    def audit(self) -> None:
        """Run a data quality check on the sources."""
        self._deliver(
            AUDITS[self._args.name](self._checked_sources(), self._args.run_date)
        )

    def stream(self) -> None:
        """Process the files that have landed since the streaming job last ran."""
        landing = LandingZone(
            self._args.landing, poll_interval=self._args.poll_interval
        )
        start = STREAMS[self._args.name]
        start(
            landing,
            self._args.sources or landing.folder,
            self._warehouse,
            self._args.run_date,
        ).awaitTermination()

    def train_late_shipments(self) -> None:
        """Train the late-shipment model on orders shipped before the run date."""
        train_late_shipment_model(
            self._sources.table("salesorderheader"),
            self._args.run_date,
            self._args.model,
        )

    def score_late_shipments(self) -> None:
        """Predict the late-shipment probability of orders placed on or after the run date."""
        headers_df = self._sources.table("salesorderheader")
        self._deliver(
            score_late_shipments(headers_df, self._args.run_date, self._args.model)
        )

    def segment_customers(self) -> None:
        """Train a customer segmentation model on RFM metrics from the warehouse's sales."""
        rfm_df = customers.compute_rfm_metrics(
            StoredStar(self._loaded_warehouse()), self._args.run_date
        )
        self._deliver(learn_segments(rfm_df, self._args.model))

    def _run(self, run: Callable[..., Warehouse]) -> None:
        args = self._args
        run(
            self._spark,
            args.sources,
            args.warehouse,
            args.run_date,
            namespace=args.namespace,
            fan_out=args.fan_out,
        )
        runs.table_totals(self._warehouse).show(truncate=False)

    def _checked_sources(self) -> Sources:
        run_date = self._args.run_date
        return runs.checked_sources(
            self._spark, self._args.sources, run_date
        ).landed_through(run_date)

    def _loaded_warehouse(self) -> Warehouse:
        """Return the warehouse, raising if it doesn't exist so that a mistyped location isn't treated as empty."""
        if not any(
            self._warehouse.table(table).version for table in STORED_TABLES.values()
        ):
            raise FileNotFoundError(f"{self._warehouse.location} holds no warehouse")
        return self._warehouse

    def _database(self) -> Database:
        options = json.loads(self._args.database.read_text())
        return Database(options.pop("url"), options)

    def _deliver(self, result_df: DataFrame) -> None:
        if self._args.output:
            result_df.write.parquet(self._args.output)
        else:
            result_df.orderBy(*result_df.columns).show(50, truncate=40)
