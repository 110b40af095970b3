"""Shared CTEs and helpers for the DuckDB queries. Money is computed as integers scaled by 10,000 to stay exact."""

from __future__ import annotations

from starmart.queries.periods import RUN_DATE, RUN_DATES


def _to_scaled_int_sql(amount: str, scale: int = 4) -> str:
    return f"(({amount})::DECIMAL(38,{scale}) * {10**scale})::HUGEINT"


def _rounded_division_sql(dividend: str, divisor: str) -> str:
    abs_quotient = f"(2 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    return f"(sign({dividend}) * sign({divisor}) * ({abs_quotient}))"


def _to_money_sql(scaled_amount: str) -> str:
    return f"(({scaled_amount})::DECIMAL(30,0) * 0.0001)::DECIMAL(18,4)"


def overwritten(member: str, extract_filter: str) -> str:
    """Return SQL for an SCD Type 1 dimension: the latest values from extracts matching ``extract_filter``."""
    return f"""
        SELECT row_number() OVER (ORDER BY first_loaded, {member}_nk) AS {member}_key, * EXCLUDE (extractdate)
        FROM (SELECT *, min(extractdate) OVER (PARTITION BY {member}_nk) AS first_loaded
              FROM {member}_input WHERE {extract_filter}
              QUALIFY extractdate = max(extractdate) OVER (PARTITION BY {member}_nk))"""


def versioned(member: str, extract_filter: str) -> str:
    """Return SQL for an SCD Type 2 dimension: the version history from extracts matching ``extract_filter``."""
    return f"""
        SELECT row_number() OVER (ORDER BY extractdate, {member}_nk) AS {member}_key,
               * EXCLUDE (extractdate, compared),
               extractdate AS valid_from,
               lead(extractdate) OVER (PARTITION BY {member}_nk ORDER BY extractdate) AS valid_to,
               valid_to IS NULL AS is_current
        FROM (SELECT * FROM {member}_input WHERE {extract_filter}
              QUALIFY compared IS DISTINCT FROM lag(compared) OVER (PARTITION BY {member}_nk ORDER BY extractdate))"""


SCD1_MEMBERS = (
    "territory",
    "employee",
    "store",
    "ship_method",
    "promotion",
    "vendor",
    "credit_card",
    "location",
)
SCD2_MEMBERS = ("product", "customer")

_INPUT_CTES = """
    persons AS (
        SELECT businessentityid AS personid, extractdate, coalesce(firstname || ' ' || lastname, 'N/A') AS full_name
        FROM businessentity WHERE kind = 'person'),
    territory_input AS (
        SELECT codeid AS territory_nk, name, countryregioncode AS country_region_code,
               territorygroup AS territory_group, extractdate
        FROM codelist WHERE kind = 'salesterritory'),
    employee_input AS (
        SELECT personid AS employee_nk, full_name AS employee_name, extractdate FROM persons
        WHERE (personid, extractdate) IN (
            SELECT (businessentityid, extractdate) FROM businessentity WHERE kind = 'salesperson')),
    store_input AS (
        SELECT businessentityid AS store_nk, name AS store_name, extractdate FROM businessentity WHERE kind = 'store'),
    ship_method_input AS (SELECT codeid AS ship_method_nk, name, extractdate FROM codelist WHERE kind = 'shipmethod'),
    promotion_input AS (
        SELECT codeid AS promotion_nk, name AS description, discountpct AS discount_pct, offertype AS type,
               offercategory AS category, extractdate
        FROM codelist WHERE kind = 'specialoffer'),
    vendor_input AS (
        SELECT businessentityid AS vendor_nk, name AS vendor_name, extractdate
        FROM businessentity WHERE kind = 'vendor'),
    credit_card_input AS (SELECT creditcardid AS credit_card_nk, cardtype AS card_type, extractdate FROM creditcard),
    location_input AS (
        SELECT codeid AS location_nk, name AS location_name, extractdate FROM codelist WHERE kind = 'location'),
    product_input AS (
        SELECT productid AS product_nk, item.name AS product_name, productnumber AS product_number,
               color, size, style, child.name AS subcategory, parent.name AS category,
               standardcost AS standard_cost, listprice AS list_price, item.extractdate,
               to_json([nullif(product_name, ''), nullif(product_number, ''), nullif(color, ''), nullif(size, ''),
                        nullif(style, ''), nullif(subcategory, ''), nullif(category, ''),
                        standard_cost::VARCHAR, list_price::VARCHAR])::VARCHAR AS compared
        FROM product item
        LEFT JOIN codelist child ON child.kind = 'productsubcategory' AND child.codeid = productsubcategoryid
                                AND child.extractdate = item.extractdate
        LEFT JOIN codelist parent ON parent.kind = 'productcategory' AND parent.codeid = child.parentid
                                 AND parent.extractdate = item.extractdate),
    customer_choices AS (
        SELECT customerid AS customer_nk, 'Store' AS customer_type, NULL::BIGINT AS person_nk, store_nk,
               store_name AS customer_name, NULL AS email_address, NULL AS phone, territoryid AS territory_nk,
               c.extractdate
        FROM salescustomer c JOIN store_input s ON store_nk = storeid AND s.extractdate = c.extractdate
        UNION ALL
        SELECT customerid, 'Individual', personid, NULL, full_name,
               min(contact) FILTER (kind = 'email'), min(contact) FILTER (kind = 'phone'), territoryid, c.extractdate
        FROM salescustomer c
        JOIN persons USING (personid, extractdate)
        LEFT JOIN personcontact k ON k.businessentityid = c.personid AND k.extractdate = c.extractdate
        GROUP BY customerid, personid, full_name, territoryid, c.extractdate),
    customer_input AS (
        SELECT *, to_json([customer_type, nullif(person_nk, 0)::VARCHAR, nullif(store_nk, 0)::VARCHAR,
                           nullif(customer_name, ''), nullif(email_address, ''), nullif(phone, ''),
                           nullif(territory_nk, 0)::VARCHAR])::VARCHAR AS compared
        FROM customer_choices
        QUALIFY customer_type = max(customer_type) OVER (PARTITION BY customer_nk, extractdate))"""


def _build_dimension_ctes(member: str) -> str:
    """Build a dimension's CTEs for the latest extract ('now'), all extracts ('dim') and run-date extracts ('runs')."""
    build_scd_sql = versioned if member in SCD2_MEMBERS else overwritten
    return f"""
    {member}_now AS (SELECT * EXCLUDE (extractdate) FROM {member}_input WHERE extractdate = '{RUN_DATE}'),
    {member}_dim AS ({build_scd_sql(member, "true")}),
    {member}_runs AS ({build_scd_sql(member, f"extractdate IN ({_RUN_DATE_LITERALS})")})"""


_RUN_DATE_LITERALS = ", ".join(f"DATE '{run_date}'" for run_date in RUN_DATES)
_DIMENSION_CTES = ",".join(map(_build_dimension_ctes, (*SCD1_MEMBERS, *SCD2_MEMBERS)))
_EXACT_NET = f"orderqty * {_to_scaled_int_sql('unitprice')} * (1000000 - {_to_scaled_int_sql('unitpricediscount', 6)})"

_FACT_CTES = f"""
    runs AS (SELECT unnest([{_RUN_DATE_LITERALS}]) AS run_date),
    in_units AS (
        SELECT *, {_rounded_division_sql(_EXACT_NET, "1000000")} AS net_units,
               nullif({_to_scaled_int_sql("subtotal")}, 0) AS whole,
               coalesce({_to_scaled_int_sql("taxamt")}, 0) AS tax_units,
               coalesce({_to_scaled_int_sql("freight")}, 0) AS freight_units
        FROM (SELECT DISTINCT * FROM salesorderdetail) JOIN salesorderheader USING (salesorderid)),
    lines AS (
        SELECT * EXCLUDE (net_units, whole, tax_units, freight_units),
               salesorderdetailid AS sales_order_line_id,
               orderdate IS NOT NULL AND net_units IS NOT NULL AS complete,
               year(orderdate)::INT AS year, month(orderdate)::INT AS month,
               strftime(orderdate, '%Y%m%d')::INT AS order_date_key,
               strftime(duedate, '%Y%m%d')::INT AS due_date_key,
               strftime(shipdate, '%Y%m%d')::INT AS ship_date_key,
               {_to_money_sql("net_units")} AS net,
               {_to_money_sql(f"coalesce({_rounded_division_sql('net_units * tax_units', 'whole')}, 0)")} AS tax_share,
               {_to_money_sql(f"coalesce({_rounded_division_sql('net_units * freight_units', 'whole')}, 0)")} AS freight_share,
               {_to_money_sql(f"coalesce({_rounded_division_sql('net_units * (whole + tax_units + freight_units)', 'whole')}, net_units)")}
                   AS total_due,
               floor((epoch_us(shipdate) - epoch_us(orderdate)) / 86400e6)::INT AS shipping_days,
               shipdate <= duedate AS on_time_delivery
        FROM in_units),
    staged AS (
        SELECT lines.*, storeid FROM lines JOIN salescustomer USING (customerid) WHERE extractdate = '{RUN_DATE}'),
    listed_offers AS (
        SELECT productid, promotion_nk FROM specialofferproduct JOIN promotion_now ON promotion_nk = specialofferid),
    facts AS (
        SELECT staged.*, first_offer,
               row_number() OVER (ORDER BY sales_order_line_id) AS fact_sales_id,
               (orderqty * coalesce(standard_cost, 0))::DECIMAL(18,4) AS cost,
               (net - cost)::DECIMAL(18,4) AS margin
        FROM staged
        LEFT JOIN (SELECT productid, min(promotion_nk) AS first_offer FROM listed_offers GROUP BY ALL)
            USING (productid)
        LEFT JOIN product_now ON product_nk = staged.productid
        WHERE complete),
    product_facts AS (SELECT * FROM facts JOIN product_now ON product_nk = productid),
    customer_facts AS (SELECT facts.*, customer_nk FROM facts JOIN customer_now ON customer_nk = customerid),
    visible AS (
        SELECT lines.*, run_date
        FROM lines JOIN salescustomer USING (customerid) JOIN runs ON run_date = extractdate
        WHERE landedat::DATE <= run_date),
    watermarks AS (
        SELECT run_date,
               (SELECT max(sales_order_line_id) FROM visible v WHERE v.run_date < runs.run_date) AS mark_before,
               (SELECT max(sales_order_line_id) FROM visible v WHERE v.run_date <= runs.run_date) AS mark_after
        FROM runs),
    batches AS (
        SELECT visible.* FROM visible JOIN watermarks USING (run_date)
        WHERE mark_before IS NULL OR sales_order_line_id > mark_before),
    purchase_lines AS (
        SELECT *, purchaseorderdetailid AS purchase_order_line_id, purchaseorderid::VARCHAR AS purchase_order_number,
               year(orderdate)::INT AS year, month(orderdate)::INT AS month,
               strftime(orderdate, '%Y%m%d')::INT AS order_date_key,
               (orderqty * unitprice)::DECIMAL(18,4) AS line_total
        FROM (SELECT DISTINCT * FROM purchaseorderdetail) JOIN purchaseorderheader USING (purchaseorderid)),
    purchases AS (SELECT * FROM purchase_lines WHERE orderdate IS NOT NULL AND line_total IS NOT NULL),
    stock_now AS (SELECT productid, locationid, quantity FROM productinventory WHERE extractdate = '{RUN_DATE}'),
    first_locations AS (SELECT productid, min(locationid) AS locationid FROM stock_now GROUP BY ALL)"""


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query. DuckDB evaluates only the CTEs that the query uses."""
    return f"WITH {_INPUT_CTES},{_DIMENSION_CTES},{_FACT_CTES}\nSELECT * FROM ({query})"


def known(source_id: str, member: str, cte_suffix: str = "now") -> str:
    """Return SQL that looks up ``source_id`` as ``<member>_nk``, or null if the dimension has no match.

    ``cte_suffix`` selects whether to search the latest extract ('now') or all extracts ('dim').
    """
    return f"(SELECT min({member}_nk) FROM {member}_{cte_suffix} m WHERE m.{member}_nk = {source_id}) AS {member}_nk"


# Source ID column for each dimension of the sales fact table.
SALES_MEMBER_IDS = {
    "customer": "customerid",
    "product": "productid",
    "territory": "territoryid",
    "employee": "salespersonid",
    "store": "storeid",
    "ship_method": "shipmethodid",
    "promotion": "first_offer",
    "credit_card": "creditcardid",
}


def get_dimension_table_name(member: str) -> str:
    """Return the warehouse table name for a dimension."""
    return f"dim_{member.replace('_', '')}"
