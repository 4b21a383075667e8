"""Sales datasets computed from a folder of source tables.

Each function takes ``(spark, folder)`` where ``folder`` holds
``customers.parquet``, ``products.parquet``, ``sales_east.parquet``,
``sales_west.parquet`` (and ``orders.parquet`` for the order counts). The
first call in a Spark application runs the whole sales flow once into a lake
under the shared work folder; later calls read the stored datasets of that run.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from strata import session
from strata.plans import sales
from strata.streaming.flows import StreamSource

_lock = threading.RLock()
_staged: dict[tuple[str, str], sales.SalesLake] = {}
_refreshed: dict[tuple[str, str], sales.SalesLake | Exception] = {}


def new_lake(spark: SparkSession, folder: str, prefix: str = "sales") -> sales.SalesLake:
    session.apply_job_settings(spark)
    root = f"{session.work_root(spark)}/{session.fresh_name(prefix)}"
    return sales.open_lake(spark, root, sales.sources_in_folder(folder))


def _key(spark: SparkSession, folder: str) -> tuple[str, str]:
    return spark.sparkContext.applicationId, folder.rstrip("/")


def staged_lake(spark: SparkSession, folder: str) -> sales.SalesLake:
    """A lake whose three staged datasets hold all available input."""
    with _lock:
        key = _key(spark, folder)
        if key not in _staged:
            lake = new_lake(spark, folder)
            for name in sales.STAGED:
                sales.stage_dataset(lake, name)
            _staged[key] = lake
        return _staged[key]


def refreshed_lake(spark: SparkSession, folder: str) -> sales.SalesLake:
    """The staged lake after the change targets and the business totals ran.

    A failure (for example a change without a sequence value) is kept and
    raised again for every later dataset that depends on the targets.
    """
    with _lock:
        key = _key(spark, folder)
        if key not in _refreshed:
            lake = staged_lake(spark, folder)
            try:
                sales.refresh(lake)
                _refreshed[key] = lake
            except Exception as exc:
                _refreshed[key] = exc
        got = _refreshed[key]
        if isinstance(got, Exception):
            raise got
        return got


def _dataset(name: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        lake = staged_lake(spark, folder) if name in sales.STAGED else refreshed_lake(spark, folder)
        return lake.read(name)

    run.__name__ = name
    run.__doc__ = f"The stored {name} dataset after one run of the sales flow."
    return run


staged_customers = _dataset("customers_staged")
staged_products = _dataset("products_staged")
staged_sales = _dataset("append_sales_staged")
transformed_products = _dataset("transformed_products")
dim_customers = _dataset("dim_customers")
dim_products = _dataset("dim_products")
business_sales = _dataset("business_sales")


def transformed_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers. Other datasets of the flow may fail on a change without
    a change time, so they don't run first."""
    with _lock:
        return sales.current_customers(staged_lake(spark, folder))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return refreshed_lake(spark, folder).read("fact_sales")


def business_sales_current(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_totals(refreshed_lake(spark, folder), "current")


def business_sales_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_totals(refreshed_lake(spark, folder), "as_of")


def expectation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return sales.expectation_metrics(staged_lake(spark, folder))


def sales_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole flow in a fresh lake and report every dataset's size."""
    return sales.refresh(new_lake(spark, folder))


def customers_ignore_null_updates(spark: SparkSession, folder: str) -> DataFrame:
    customers = sales.sources_in_folder(folder)["customers"].read_batch(spark)
    return sales.customers_ignoring_null_updates(customers)


def dim_customers_region_history(spark: SparkSession, folder: str) -> DataFrame:
    return sales.customer_region_history(staged_lake(spark, folder))


def current_customers_subset(spark: SparkSession, folder: str) -> DataFrame:
    return sales.customers_subset(staged_lake(spark, folder))


def order_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    lake = new_lake(spark, folder, "orders")
    return sales.order_status_counts(lake, StreamSource.parquet_file(f"{folder.rstrip('/')}/orders.parquet"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the source tables, used by the tests to
# check the datasets above.
# ---------------------------------------------------------------------------

_STAGED_CUSTOMERS = """
SELECT customer_id, customer_name, region, last_updated FROM customers
WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND region IS NOT NULL
"""
_STAGED_PRODUCTS = """
SELECT product_id, product_name, category, price, last_updated FROM products
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND price >= 0
"""
_STAGED_SALES = """
SELECT * FROM (SELECT * FROM sales_east UNION ALL SELECT * FROM sales_west)
WHERE sales_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
"""
_CUSTOMER_CHANGES = f"""
SELECT customer_id, upper(replace(customer_name, 'ß', 'SS')) AS customer_name, region, last_updated
FROM ({_STAGED_CUSTOMERS})
"""
_PRODUCT_CHANGES = f"""
SELECT product_id, product_name, category, CAST(trunc(price) AS INTEGER) AS price, last_updated
FROM ({_STAGED_PRODUCTS})
"""
_SALE_CHANGES = f"""
SELECT sales_id, customer_id, product_id, quantity, amount, sale_timestamp,
       CAST(quantity * amount AS DECIMAL(23, 2)) AS total_amount
FROM ({_STAGED_SALES})
"""

STAGED_CUSTOMERS_SQL = _STAGED_CUSTOMERS
STAGED_PRODUCTS_SQL = _STAGED_PRODUCTS
STAGED_SALES_SQL = _STAGED_SALES

CURRENT_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_name, region, last_updated FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY last_updated DESC,
         customer_name DESC NULLS LAST, region DESC NULLS LAST) AS rn
  FROM ({_CUSTOMER_CHANGES})) WHERE rn = 1
"""
CURRENT_PRODUCTS_SQL = f"""
SELECT product_id, product_name, category, price, last_updated FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY last_updated DESC,
         product_name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST) AS rn
  FROM ({_PRODUCT_CHANGES})) WHERE rn = 1
"""
FACT_SALES_SQL = f"""
SELECT sales_id, customer_id, product_id, quantity, amount, sale_timestamp, total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY sales_id ORDER BY sale_timestamp DESC,
         customer_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
         amount DESC NULLS LAST, total_amount DESC NULLS LAST) AS rn
  FROM ({_SALE_CHANGES})) WHERE rn = 1
"""
DIM_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_name, region, last_updated, last_updated AS valid_from,
       lead(last_updated) OVER (PARTITION BY customer_id ORDER BY last_updated) AS valid_to
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, last_updated
         ORDER BY customer_name DESC NULLS LAST, region DESC NULLS LAST) AS rn
  FROM ({_CUSTOMER_CHANGES})) WHERE rn = 1
"""
DIM_PRODUCTS_SQL = f"""
SELECT product_id, product_name, category, price, last_updated, last_updated AS valid_from,
       lead(last_updated) OVER (PARTITION BY product_id ORDER BY last_updated) AS valid_to
FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, last_updated
         ORDER BY product_name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST) AS rn
  FROM ({_PRODUCT_CHANGES})) WHERE rn = 1
"""


def _totals_sql(join_condition: str) -> str:
    return f"""
SELECT c.region, p.category, CAST(sum(f.total_amount) AS DECIMAL(33, 2)) AS total_sales
FROM ({FACT_SALES_SQL}) f
JOIN ({DIM_CUSTOMERS_SQL}) c ON f.customer_id = c.customer_id {join_condition.format(d='c')}
JOIN ({DIM_PRODUCTS_SQL}) p ON f.product_id = p.product_id {join_condition.format(d='p')}
GROUP BY c.region, p.category
"""


BUSINESS_SALES_SQL = _totals_sql("")
BUSINESS_SALES_CURRENT_SQL = _totals_sql("AND {d}.valid_to IS NULL")
BUSINESS_SALES_AS_OF_SQL = _totals_sql(
    "AND {d}.valid_from <= f.sale_timestamp AND ({d}.valid_to IS NULL OR f.sale_timestamp < {d}.valid_to)"
)


def _rule_lines(dataset: str, source: str, rules: dict) -> str:
    every = " AND ".join(f"coalesce({r}, false)" for r in rules.values())
    parts = [
        f"SELECT '{dataset}' AS dataset, '{name}' AS rule, count(*) AS input_rows, "
        f"count(*) FILTER (WHERE NOT coalesce({rule}, false)) AS failed_rows, "
        f"count(*) FILTER (WHERE NOT ({every})) AS dropped_rows FROM {source}"
        for name, rule in rules.items()
    ]
    return " UNION ALL ".join(parts)


EXPECTATION_METRICS_SQL = " UNION ALL ".join(
    [
        _rule_lines("customers_staged", "customers", sales.CUSTOMER_RULES),
        _rule_lines("products_staged", "products", sales.PRODUCT_RULES),
        _rule_lines(
            "append_sales_staged",
            "(SELECT * FROM sales_east UNION ALL SELECT * FROM sales_west)",
            sales.SALES_RULES,
        ),
    ]
)

ORDER_STATUS_COUNTS_SQL = """
SELECT lower(o_orderstatus) AS order_status, count(*) AS order_count FROM orders GROUP BY 1
"""

CUSTOMERS_IGNORE_NULL_UPDATES_SQL = """
WITH changes AS (
  SELECT customer_id, upper(replace(customer_name, 'ß', 'SS')) AS customer_name, region, last_updated FROM customers
  WHERE customer_id IS NOT NULL AND last_updated IS NOT NULL),
collapsed AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, last_updated
         ORDER BY customer_name DESC NULLS LAST, region DESC NULLS LAST) AS rn FROM changes)
  WHERE rn = 1)
SELECT customer_id,
       arg_max(customer_name, last_updated) FILTER (WHERE customer_name IS NOT NULL) AS customer_name,
       arg_max(region, last_updated) FILTER (WHERE region IS NOT NULL) AS region,
       max(last_updated) AS last_updated
FROM collapsed GROUP BY customer_id
"""

DIM_CUSTOMERS_REGION_HISTORY_SQL = f"""
WITH collapsed AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, last_updated
         ORDER BY customer_name DESC NULLS LAST, region DESC NULLS LAST) AS rn
  FROM ({_CUSTOMER_CHANGES})) WHERE rn = 1),
marked AS (
  SELECT *, CASE WHEN lag(region) OVER w IS NULL AND row_number() OVER w = 1 THEN 1
                 WHEN lag(region) OVER w IS NOT DISTINCT FROM region THEN 0 ELSE 1 END AS opens
  FROM collapsed WINDOW w AS (PARTITION BY customer_id ORDER BY last_updated)),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY customer_id ORDER BY last_updated
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version FROM marked),
versions AS (
  SELECT customer_id, version, min(last_updated) AS valid_from, any_value(region) AS region,
         arg_max(customer_name, last_updated) AS customer_name, max(last_updated) AS last_updated
  FROM numbered GROUP BY customer_id, version)
SELECT customer_id, customer_name, region, last_updated, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to
FROM versions
"""

CURRENT_CUSTOMERS_SUBSET_SQL = f"""
SELECT customer_id, region, last_updated FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY last_updated DESC,
         customer_name DESC NULLS LAST, region DESC NULLS LAST) AS rn
  FROM ({_STAGED_CUSTOMERS})) WHERE rn = 1
"""

SALES_REFRESH_SQL = f"""
SELECT 'customers_staged' AS dataset, count(*) AS row_count FROM ({_STAGED_CUSTOMERS})
UNION ALL SELECT 'products_staged', count(*) FROM ({_STAGED_PRODUCTS})
UNION ALL SELECT 'append_sales_staged', count(*) FROM ({_STAGED_SALES})
UNION ALL SELECT 'transformed_customers', count(*) FROM ({CURRENT_CUSTOMERS_SQL})
UNION ALL SELECT 'transformed_products', count(*) FROM ({CURRENT_PRODUCTS_SQL})
UNION ALL SELECT 'transform_sales', count(*) FROM ({FACT_SALES_SQL})
UNION ALL SELECT 'fact_sales', count(*) FROM ({FACT_SALES_SQL})
UNION ALL SELECT 'dim_customers', count(*) FROM ({DIM_CUSTOMERS_SQL})
UNION ALL SELECT 'dim_products', count(*) FROM ({DIM_PRODUCTS_SQL})
UNION ALL SELECT 'business_sales', count(*) FROM ({BUSINESS_SALES_SQL})
"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "stage_customers": STAGED_CUSTOMERS_SQL,
    "stage_products": STAGED_PRODUCTS_SQL,
    "stage_sales": STAGED_SALES_SQL,
    "current_customers": CURRENT_CUSTOMERS_SQL,
    "current_products": CURRENT_PRODUCTS_SQL,
    "fact_sales": FACT_SALES_SQL,
    "dim_customers": DIM_CUSTOMERS_SQL,
    "dim_products": DIM_PRODUCTS_SQL,
    "business_sales": BUSINESS_SALES_SQL,
    "business_sales_current": BUSINESS_SALES_CURRENT_SQL,
    "business_sales_as_of": BUSINESS_SALES_AS_OF_SQL,
    "expectation_metrics": EXPECTATION_METRICS_SQL,
    "sales_refresh": SALES_REFRESH_SQL,
    "order_status_counts": ORDER_STATUS_COUNTS_SQL,
    "customers_ignore_null_updates": CUSTOMERS_IGNORE_NULL_UPDATES_SQL,
    "dim_customers_region_history": DIM_CUSTOMERS_REGION_HISTORY_SQL,
    "current_customers_subset": CURRENT_CUSTOMERS_SUBSET_SQL,
}
