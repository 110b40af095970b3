"""Registries that map CLI names to loads, reports, audits, streams and tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.audits import constraints as constraint_audits
from starmart.audits import sales as sales_audits
from starmart.audits import sources as source_audits
from starmart.audits.watermarks import find_missed_lines
from starmart.models.demand import forecast_demand
from starmart.models.recommendations import recommend_products
from starmart.plans.export import SALES_EXPORT
from starmart.plans.lifecycle import LIFECYCLE_FEED, ORDER_LIFECYCLE
from starmart.plans.purchases import PURCHASE_FEED, append_purchases, load_purchases
from starmart.plans.sales import (
    LANDED_SALES_FEED,
    append_landed_sales,
    load_new_sales,
    load_sales,
)
from starmart.plans.summaries import MONTHLY_SALES
from starmart.reports import (
    channels,
    customers,
    delivery,
    estimates,
    history,
    inventory,
    products,
    purchasing,
)
from starmart.reports.kpis import KPIS, SALES_SCORECARD
from starmart.reports.star import Star
from starmart.sources.extracts import Sources
from starmart.streaming import loads, order_join, stock, totals
from starmart.streaming.landing import LandingZone
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.privacy import ERASED_PERSONS
from starmart.warehouse.schema import FACTS, TABLES

FACT_LOADS = {
    "sales": load_sales,
    "new-sales": load_new_sales,
    "landed-sales": append_landed_sales,
    "purchases": load_purchases,
    "new-purchases": append_purchases,
}

REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    **{kpi.name: kpi.compute for kpi in (*KPIS, SALES_SCORECARD)},
    "kpi_aov_approx": estimates.approximate_order_value,
    "order_value_percentiles": estimates.order_value_percentiles,
    "frequent_products": estimates.frequent_products,
    "sales_category_rollup": products.category_rollup,
    "revenue_growth": products.revenue_growth,
    "sales_bridge": products.sales_bridge,
    "top_products": products.top_products,
    "product_abc": products.abc_classes,
    "product_pairs": products.product_pairs,
    "product_drill_across": products.drill_across,
    "sales_channel_cube": channels.channel_cube,
    "salesperson_ranking": channels.salesperson_ranking,
    "customer_cohorts": customers.cohorts,
    "margin_as_of_order": history.margin_as_of_order,
    "revenue_by_customer_history": history.revenue_by_customer_history,
    "ship_method_delivery": delivery.ship_method_delivery,
    "sales_by_date_role": delivery.sales_by_date_role,
    "vendor_spend": purchasing.vendor_spend,
    "purchase_price_variance": purchasing.price_variance,
    "inventory_valuation": inventory.valuation,
    "inventory_movement": inventory.movements,
    "stockout_spells": inventory.stockout_spells,
    "inventory_turnover": inventory.turnover,
}
DATED_REPORTS: dict[str, Callable[[Star, date], DataFrame]] = {
    "customer_rfm": customers.rfm_scores,
    "demand_forecast": lambda star, run_date: forecast_demand(
        star, run_date + timedelta(days=1)
    ),
    "product_recommendations": lambda star, run_date: recommend_products(
        star, run_date + timedelta(days=1)
    ),
}
PERIOD_REPORTS: dict[str, Callable[[Star, date, date], DataFrame]] = {
    "order_backlog_daily": delivery.daily_backlog
}

AUDITS: dict[str, Callable[[Sources, date], DataFrame]] = {
    "source_scan": lambda sources, run_date: source_audits.count_source_nulls(sources),
    "source_deletes": source_audits.vanished_members,
    "customer_duplicates": source_audits.duplicate_customers,
    "check_unique": constraint_audits.check_unique,
    "check_foreign_keys": constraint_audits.check_foreign_keys,
    "sales_reconciliation": sales_audits.reconcile_lines,
    "allocation_residuals": sales_audits.allocation_residuals,
    "fan_out_inflation": sales_audits.fan_out_inflation,
    "watermark_missed_lines": lambda sources, run_date: find_missed_lines(
        sources, sources.between(None, run_date).extract_dates("salescustomer")
    ),
}

STREAMS: dict[str, Callable[[LandingZone, str, Warehouse, date], StreamingQuery]] = {
    "sales": loads.stream_sales,
    "monthly-revenue": totals.stream_monthly_revenue,
    "customers": lambda landing, sources, target, run_date: loads.stream_customers(
        landing, sources, target
    ),
    "landing-volume": lambda landing, sources, target, run_date: totals.stream_landing_volume(
        landing, sources, target
    ),
    "order-lines": lambda landing, sources, target, run_date: order_join.stream_order_lines(
        landing, target
    ),
    "stock-levels": lambda landing, sources, target, run_date: stock.stream_stock_levels(
        landing, target
    ),
}

STORED_TABLES = {
    table.name: table
    for table in (
        *TABLES,
        *(fact.quarantine for fact in FACTS),
        *(feed.pending for feed in (LANDED_SALES_FEED, PURCHASE_FEED, LIFECYCLE_FEED)),
        ORDER_LIFECYCLE,
        ERASED_PERSONS,
        MONTHLY_SALES,
        SALES_EXPORT,
        estimates.CUSTOMER_SKETCHES,
        totals.MONTHLY_REVENUE,
        totals.REVENUE_LINES,
        totals.LANDING_VOLUME,
        totals.LANDED_LINES,
        order_join.MATCHED_LINES,
        order_join.PENDING_LINES,
        order_join.ARRIVED_ORDERS,
        stock.STOCK_READINGS,
    )
}
