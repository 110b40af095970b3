"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``kpis``."""

from __future__ import annotations

from starmart.queries.shared_sql import with_shared_ctes

_MONTHLY_SALES = """
    SELECT year, month, sum(total_due)::DECIMAL(28,4) AS total_revenue, sum(net)::DECIMAL(28,4) AS net_sales,
           sum(margin)::DECIMAL(28,4) AS gross_margin,
           if(net_sales > 0, gross_margin::DOUBLE / net_sales, 0) AS gross_margin_pct,
           sum(orderqty)::BIGINT AS units_sold,
           total_revenue::DOUBLE / nullif(count(DISTINCT salesordernumber), 0) AS avg_order_value,
           if(net_sales > 0, sum(unitpricediscount::DECIMAL(38,6) * net)::DOUBLE / net_sales, 0) AS avg_discount_pct,
           avg(shipping_days) AS avg_shipping_days, count(*) FILTER (on_time_delivery) / count(*) AS on_time_rate
    FROM facts GROUP BY year, month"""

_BY_TERRITORY = """
    SELECT year, month, name AS territory, sum(total_due)::DECIMAL(28,4) AS revenue
    FROM facts LEFT JOIN territory_now ON territory_nk = territoryid GROUP BY ALL"""

_MONTHLY_PURCHASES = "SELECT year, month, sum(line_total)::DECIMAL(28,4) AS total_purchases FROM purchases GROUP BY ALL"


def _monthly_kpi_sql(measures: str) -> str:
    return with_shared_ctes(f"SELECT year, month, {measures} FROM ({_MONTHLY_SALES})")


KPI_SALES_REVENUE = _monthly_kpi_sql(
    "total_revenue, net_sales, gross_margin, gross_margin_pct"
)
KPI_UNITS_SOLD = _monthly_kpi_sql("units_sold")
KPI_AOV = _monthly_kpi_sql("avg_order_value")
KPI_AVG_DISCOUNT = _monthly_kpi_sql("avg_discount_pct")
KPI_SHIPPING_DAYS = _monthly_kpi_sql("avg_shipping_days")
KPI_ON_TIME_DELIVERY = _monthly_kpi_sql("on_time_rate")
KPI_SALES_SCORECARD = with_shared_ctes(_MONTHLY_SALES)
KPI_REVENUE_BY_TERRITORY = with_shared_ctes(_BY_TERRITORY)
KPI_TOTAL_PURCHASES = with_shared_ctes(_MONTHLY_PURCHASES)

KPI_SQL_VIEWS = with_shared_ctes(f"""
    SELECT * FROM ({_MONTHLY_SALES})
    JOIN (SELECT year, month, count(*) AS territory_count, max(revenue) AS top_territory_revenue
          FROM ({_BY_TERRITORY}) GROUP BY ALL) USING (year, month)
    FULL JOIN ({_MONTHLY_PURCHASES}) USING (year, month)""")

KPI_INCREMENTAL_REFRESH = with_shared_ctes("""
    WITH taken AS (SELECT *, (SELECT min(run_date) FROM runs WHERE run_date >= landedat::DATE) AS taken_on FROM facts)
    SELECT run_date AS load_date, year, month, count(*) FILTER (taken_on = run_date) AS new_lines,
           sum(total_due)::DECIMAL(28,4) AS total_revenue, sum(net)::DECIMAL(28,4) AS net_sales,
           sum(orderqty)::BIGINT AS units_sold, count(DISTINCT salesordernumber) AS order_count
    FROM taken JOIN runs ON taken_on <= run_date
    GROUP BY ALL HAVING new_lines > 0""")
