"""DuckDB reference queries for ``dimensions``."""

from __future__ import annotations

from starmart.queries.periods import PREVIOUS_RUN_DATE, RUN_DATE
from starmart.queries.shared_sql import (
    SCD1_MEMBERS,
    SCD2_MEMBERS,
    with_shared_ctes,
    get_dimension_table_name,
)
from starmart.warehouse.schema import CUSTOMER, PRODUCT

DIM_DATE = with_shared_ctes(
    f"""
    WITH needed AS (
        SELECT unnest([orderdate, duedate, shipdate])::DATE AS day FROM facts
        UNION ALL SELECT orderdate::DATE FROM purchases
        UNION ALL SELECT unnest([DATE '2000-01-01', DATE '2015-12-31', DATE '{RUN_DATE}']))
    SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS full_date, year(d)::INT AS year,
           quarter(d)::INT AS quarter, month(d)::INT AS month, day(d)::INT AS day, week(d)::INT AS week,
           isodow(d)::INT AS day_of_week, isodow(d) > 5 AS is_weekend
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS d FROM needed)"""
)

DIM_PRODUCT = with_shared_ctes("SELECT * FROM product_dim")
DIM_CUSTOMER = with_shared_ctes("SELECT * FROM customer_dim")
DIM_TERRITORY = with_shared_ctes("SELECT * EXCLUDE (first_loaded) FROM territory_dim")
DIM_EMPLOYEE = with_shared_ctes("SELECT * EXCLUDE (first_loaded) FROM employee_dim")
DIM_STORE = with_shared_ctes("SELECT * EXCLUDE (first_loaded) FROM store_dim")
DIM_SHIPMETHOD = with_shared_ctes(
    "SELECT * EXCLUDE (first_loaded) FROM ship_method_dim"
)
DIM_PROMOTION = with_shared_ctes("SELECT * EXCLUDE (first_loaded) FROM promotion_dim")
DIM_VENDOR = with_shared_ctes("SELECT * EXCLUDE (first_loaded) FROM vendor_dim")
DIM_CREDITCARD = with_shared_ctes(
    "SELECT * EXCLUDE (first_loaded) FROM credit_card_dim"
)
DIM_LOCATION = with_shared_ctes("SELECT * EXCLUDE (first_loaded) FROM location_dim")


def _refresh_report_sql(member: str) -> str:
    is_scd2 = member in SCD2_MEMBERS
    compare_expr = (
        "compared"
        if is_scd2
        else "json_merge_patch(to_json(i), '{\"extractdate\": null}')::VARCHAR"
    )
    return f"""
    SELECT run_date AS load_date, '{get_dimension_table_name(member)}' AS table_name,
           count(*) FILTER (extractdate = run_date AND earlier IS NULL) AS inserted,
           count(*) FILTER (extractdate = run_date AND earlier != latest) AS changed,
           count(*) FILTER (extractdate = run_date AND earlier = latest) AS unchanged,
           count(DISTINCT id) - count(*) FILTER (extractdate = run_date) AS absent,
           count(id) FILTER (earlier IS NULL OR {is_scd2} AND earlier != latest) AS row_count
    FROM runs LEFT JOIN (
        SELECT {member}_nk AS id, extractdate, {compare_expr} AS latest,
               lag({compare_expr}) OVER (PARTITION BY {member}_nk ORDER BY extractdate) AS earlier
        FROM {member}_input i WHERE extractdate IN (SELECT run_date FROM runs)) ON extractdate <= run_date
    GROUP BY run_date"""


REFRESH_DIMENSIONS = with_shared_ctes(
    " UNION ALL ".join(map(_refresh_report_sql, (*SCD2_MEMBERS, *SCD1_MEMBERS)))
)

CUSTOMER_CANDIDATES_SQL = """
    SELECT c.extractdate AS extract_date, customerid AS customer_nk, 'Individual' AS customer_type,
           personid AS person_nk, NULL::BIGINT AS store_nk, full_name AS customer_name,
           mail.contact AS email_address, call.contact AS phone, territoryid AS territory_nk
    FROM salescustomer c
    JOIN persons USING (personid, extractdate)
    LEFT JOIN personcontact mail
        ON mail.kind = 'email' AND mail.businessentityid = c.personid AND mail.extractdate = c.extractdate
    LEFT JOIN personcontact call
        ON call.kind = 'phone' AND call.businessentityid = c.personid AND call.extractdate = c.extractdate
    UNION ALL
    SELECT extractdate, * EXCLUDE (extractdate) FROM customer_choices WHERE customer_type = 'Store'"""

CUSTOMER_EXTRACT = with_shared_ctes(CUSTOMER_CANDIDATES_SQL)

SCD1_MERGE = with_shared_ctes(
    f"""
    WITH stored AS (
        SELECT credit_card_nk, min(extractdate) AS first_loaded, last(card_type ORDER BY extractdate) AS card_type
        FROM credit_card_input WHERE extractdate <= '{PREVIOUS_RUN_DATE}' GROUP BY ALL),
    keyed AS (SELECT row_number() OVER (ORDER BY first_loaded, credit_card_nk) AS credit_card_key, * FROM stored)
    SELECT credit_card_key, coalesce(old.credit_card_nk, new.credit_card_nk) AS credit_card_nk,
           if(new.credit_card_nk IS NULL, old.card_type, new.card_type) AS card_type,
           coalesce(old.first_loaded, DATE '{RUN_DATE}') AS first_loaded,
           CASE WHEN credit_card_key IS NULL THEN 'inserted'
                WHEN new.credit_card_nk IS NULL THEN 'absent'
                WHEN old.card_type IS DISTINCT FROM new.card_type THEN 'changed'
                ELSE 'unchanged' END AS action
    FROM keyed old FULL JOIN credit_card_now new ON old.credit_card_nk = new.credit_card_nk"""
)

SCD2_MERGE = with_shared_ctes(
    f"""
    WITH stored AS (SELECT * FROM product_dim WHERE valid_from <= '{PREVIOUS_RUN_DATE}'),
    actions AS (
        SELECT product_nk,
               CASE WHEN before IS NULL THEN 'inserted' WHEN compared IS NULL THEN 'absent'
                    WHEN compared = before THEN 'unchanged' ELSE 'changed' END AS verdict
        FROM (SELECT product_nk, arg_max(compared, extractdate) AS before
              FROM product_input WHERE extractdate <= '{PREVIOUS_RUN_DATE}' GROUP BY ALL)
        FULL JOIN product_now USING (product_nk))
    SELECT * EXCLUDE (verdict), valid_to IS NULL AS is_current, if(valid_to IS NULL, verdict, NULL) AS action
    FROM (SELECT * EXCLUDE (valid_to, is_current),
                 CASE WHEN stored.valid_to <= '{PREVIOUS_RUN_DATE}' THEN stored.valid_to
                      WHEN verdict = 'changed' THEN DATE '{RUN_DATE}' END AS valid_to
          FROM stored JOIN actions USING (product_nk)
          UNION ALL BY NAME
          SELECT * EXCLUDE (compared), DATE '{RUN_DATE}' AS valid_from
          FROM product_now JOIN actions USING (product_nk) WHERE verdict IN ('inserted', 'changed'))"""
)


def _attribute_changes_sql(member: str, attribute: str, data_type: str) -> str:
    null_equivalent = {"string": "''", "bigint": "'0'"}.get(data_type, "NULL")
    return f"""
    SELECT 'dim_{member}' AS table_name, new.{member}_nk AS natural_key, new.valid_from AS changed_on,
           '{attribute}' AS attribute, old.{attribute}::VARCHAR AS old_value, new.{attribute}::VARCHAR AS new_value
    FROM {member}_dim old JOIN {member}_dim new ON new.{member}_nk = old.{member}_nk AND new.valid_from = old.valid_to
    WHERE nullif(old_value, {null_equivalent}) IS DISTINCT FROM nullif(new_value, {null_equivalent})"""


SCD2_CHANGES = with_shared_ctes(
    " UNION ALL ".join(
        _attribute_changes_sql(member, attribute, dimension.columns[attribute])
        for member, dimension in (("product", PRODUCT), ("customer", CUSTOMER))
        for attribute in dimension.attributes
    )
)

SCD2_SAME_DAY_MERGE = with_shared_ctes(f"""
    SELECT product_nk, (row_number() OVER (PARTITION BY product_nk ORDER BY v.valid_from))::INT AS version_number,
           product_name, standard_cost, list_price,
           if(v.valid_from = min(v.valid_from) OVER (), v.valid_from, DATE '{RUN_DATE}') AS valid_from,
           if(is_current, NULL, DATE '{RUN_DATE}') AS valid_to, is_current
    FROM product_dim v""")
