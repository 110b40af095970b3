"""The eight monthly KPIs, each defined once and exposed as both a DataFrame and a SQL view.

KPIs are grouped by order month, and months without facts have no row. Rates are fractions, even
where a name ends in ``_pct``. Delivery KPIs are averaged over order lines, not orders.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import month_from_key, year_from_key
from starmart.functions.money import MONEY_TOTAL, ratio_sql
from starmart.reports.star import EXTRA_SALES_COLUMNS, Star
from starmart.runtime import union_all
from starmart.warehouse.catalog import Warehouse
from starmart.warehouse.schema import CALENDAR, PURCHASES, SALES, TERRITORY, Fact
from starmart.warehouse.views import create_or_alter_view


@dataclass(frozen=True)
class Kpi:
    """Named SQL aggregates over one fact table, grouped by month and optionally by territory name.

    ``only_sums`` marks a KPI that only sums sales amounts, so it can use totals pre-aggregated by product and month.
    """

    name: str
    fact: Fact
    measures: Mapping[str, str]
    by_territory: bool = False
    only_sums: bool = False

    @property
    def view(self) -> str:
        """The name of the KPI's SQL view."""
        return f"v_{self.name}"

    def compute(self, star: Star) -> DataFrame:
        """Compute the KPI as a DataFrame. Months are derived from the date key, so no calendar join is needed."""
        extra_columns = [
            name
            for name in EXTRA_SALES_COLUMNS
            if any(name in measure for measure in self.measures.values())
        ]
        if self.fact is PURCHASES:
            facts = star.purchases()
        else:
            facts = (
                star.sales_amounts() if self.only_sums else star.sales(*extra_columns)
            )
        group_columns = [
            year_from_key("order_date_key"),
            month_from_key("order_date_key"),
        ]
        if self.by_territory:
            facts = star.describe(facts, TERRITORY, "name AS territory")
            group_columns.append("territory")
        return facts.groupBy(*group_columns).agg(*map(F.expr, self._aggregates()))

    def query(self, namespace: str) -> str:
        """Build the KPI's SQL query as a star join over the catalog tables in ``namespace``."""
        group_columns = ["d.year", "d.month"]
        joins = [f"JOIN {namespace}.{CALENDAR.name} d ON d.date_key = f.order_date_key"]
        if self.by_territory:
            group_columns.append("t.name AS territory")
            joins.append(
                f"LEFT JOIN {namespace}.{TERRITORY.name} t USING (territory_key)"
            )
        columns = ", ".join([*group_columns, *self._aggregates()])
        return f"SELECT {columns} FROM {namespace}.{self.fact.name} f {' '.join(joins)} GROUP BY ALL"

    def _aggregates(self) -> list[str]:
        return [f"{measure} AS {name}" for name, measure in self.measures.items()]


SALES_REVENUE = Kpi(
    "kpi_sales_revenue",
    SALES,
    {
        "total_revenue": f"CAST(sum(total_due_line) AS {MONEY_TOTAL})",
        "net_sales": f"CAST(sum(line_subtotal) AS {MONEY_TOTAL})",
        "gross_margin": f"CAST(sum(gross_margin_amount) AS {MONEY_TOTAL})",
        "gross_margin_pct": ratio_sql(
            "sum(gross_margin_amount)", "sum(line_subtotal)", otherwise=0
        ),
    },
    only_sums=True,
)
UNITS_SOLD = Kpi("kpi_units_sold", SALES, {"units_sold": "sum(order_qty)"})
AVERAGE_ORDER_VALUE = Kpi(
    "kpi_aov",
    SALES,
    {
        "avg_order_value": ratio_sql(
            "sum(total_due_line)", "count(DISTINCT sales_order_number)"
        )
    },
)
AVERAGE_DISCOUNT = Kpi(
    "kpi_avg_discount",
    SALES,
    {
        "avg_discount_pct": ratio_sql(
            "sum(unit_price_discount * line_subtotal)",
            "sum(line_subtotal)",
            otherwise=0,
        )
    },
)
SHIPPING_DAYS = Kpi(
    "kpi_shipping_days", SALES, {"avg_shipping_days": "avg(shipping_days)"}
)
ON_TIME_DELIVERY = Kpi(
    "kpi_on_time_delivery",
    SALES,
    {"on_time_rate": "count_if(on_time_delivery) / count(*)"},
)
REVENUE_BY_TERRITORY = Kpi(
    "kpi_revenue_by_territory",
    SALES,
    {"revenue": "sum(total_due_line)"},
    by_territory=True,
)
TOTAL_PURCHASES = Kpi(
    "kpi_total_purchases", PURCHASES, {"total_purchases": "sum(line_total)"}
)

KPIS = (
    SALES_REVENUE,
    UNITS_SOLD,
    AVERAGE_ORDER_VALUE,
    AVERAGE_DISCOUNT,
    SHIPPING_DAYS,
    ON_TIME_DELIVERY,
    REVENUE_BY_TERRITORY,
    TOTAL_PURCHASES,
)

# Computes all monthly sales measures in a single scan, instead of one scan per view.
SALES_SCORECARD = Kpi(
    "kpi_sales_scorecard",
    SALES,
    {
        name: measure
        for kpi in KPIS
        if kpi.fact is SALES and not kpi.by_territory
        for name, measure in kpi.measures.items()
    },
)


def publish_kpi_views(warehouse: Warehouse) -> None:
    """Create or replace the eight KPI views in the warehouse's namespace. The views are not materialized."""
    if warehouse.namespace is None:
        raise ValueError("KPI views need a warehouse with a namespace")
    warehouse.create_tables([CALENDAR, TERRITORY, SALES, PURCHASES])
    for kpi in KPIS:
        create_or_alter_view(
            warehouse.spark,
            f"{warehouse.namespace}.{kpi.view}",
            kpi.query(warehouse.namespace),
        )


def read_monthly_scorecard(spark: SparkSession, namespace: str) -> DataFrame:
    """Combine all KPI views into one row for each month present in any view.

    The territory view is aggregated to a territory count and the highest territory revenue.
    """
    views = [spark.table(f"{namespace}.{kpi.view}") for kpi in KPIS]
    monthly = union_all(
        _aggregate_across_territories(view) if kpi.by_territory else view
        for kpi, view in zip(KPIS, views)
    )
    measures = [name for name in monthly.columns if name not in ("year", "month")]
    return monthly.groupBy("year", "month").agg(
        *(F.expr(f"max({name}) AS {name}") for name in measures)
    )


def _aggregate_across_territories(revenue: DataFrame) -> DataFrame:
    return revenue.groupBy("year", "month").agg(
        F.count("*").alias("territory_count"),
        F.max("revenue").alias("top_territory_revenue"),
    )
