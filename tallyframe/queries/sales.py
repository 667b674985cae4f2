"""Queries over ``catalogue`` and ``purchases``: priced lines, unknown products and case totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import sales as S
from tallyframe.plans import reports as R
from tallyframe.runtime import new_run_folder
from tallyframe.sources.tables import scan_table

PURCHASES_PRICED_SQL = """
SELECT p.dataset, p.sale_id, p.product, p.quantity, c.price,
       c.price * p.quantity AS amount,
       (c.price IS NULL OR p.quantity IS NULL) AS incomplete
FROM purchases p JOIN catalogue c ON p.product IS NOT DISTINCT FROM c.title
"""

PURCHASES_UNMATCHED_SQL = """
SELECT p.dataset, p.sale_id, p.sale_date, p.product, p.quantity
FROM purchases p
WHERE NOT EXISTS (SELECT 1 FROM catalogue c WHERE c.title IS NOT DISTINCT FROM p.product)
"""

SALES_TOTAL_SQL = """
SELECT p.dataset, CAST(coalesce(sum(c.price * p.quantity), 0) AS DECIMAL(38, 2)) AS total
FROM purchases p LEFT JOIN catalogue c ON p.product IS NOT DISTINCT FROM c.title
GROUP BY p.dataset
"""


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return scan_table(spark, root, "purchases"), scan_table(spark, root, "catalogue")


def purchases_priced(spark: SparkSession, root: str) -> DataFrame:
    """Each sale line joined to every catalogue entry of its title, with the line amount."""
    return S.purchases_priced(*_inputs(spark, root))


def purchases_unmatched(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines whose product is not in the catalogue."""
    return S.purchases_unmatched(*_inputs(spark, root))


def sales_total(spark: SparkSession, root: str) -> DataFrame:
    """Total sales value of each case."""
    return S.sales_total(*_inputs(spark, root))


SALES_REPORT_JOB_SQL = SALES_TOTAL_SQL


def sales_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The sales job: price sale lines, report unknown products and write each case's total."""
    return R.sales_report_job(*_inputs(spark, root), new_run_folder(spark, "sales_report"))


SALES_BY_PRODUCT_SQL = """
WITH cat AS (SELECT title, count(*) AS listings, sum(price) AS price_sum FROM catalogue GROUP BY title)
SELECT p.product, count(*) AS lines, CAST(sum(p.quantity) AS BIGINT) AS quantity,
       CAST(coalesce(max(c.listings), 0) AS BIGINT) AS listings,
       CAST(coalesce(sum(p.quantity * c.price_sum), 0) AS DECIMAL(38, 2)) AS value
FROM purchases p LEFT JOIN cat c ON p.product IS NOT DISTINCT FROM c.title
GROUP BY p.product
"""


def sales_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Lines, quantity, catalogue listings and priced value of each product across all cases."""
    return S.sales_by_product(*_inputs(spark, root))


SALES_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT dataset, sale_id, product FROM purchases WHERE product IS NOT NULL AND quantity > 0),
sold AS (SELECT product, count(*) AS n FROM baskets GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS together
  FROM baskets a JOIN baskets b ON a.dataset = b.dataset AND a.sale_id = b.sale_id AND a.product < b.product
  GROUP BY ALL
)
SELECT product_a, product_b, together, a.n AS sales_a, b.n AS sales_b,
       together * (SELECT count(DISTINCT (dataset, sale_id)) FROM baskets)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN sold a ON a.product = product_a JOIN sold b ON b.product = product_b
"""


def sales_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products bought in the same sale, with how much more often than chance they meet."""
    return S.bought_together(scan_table(spark, root, "purchases"))


SALES_MONTH_REPORT_SQL = r"""
WITH dated AS (
  SELECT c.type, p.quantity, c.price * p.quantity AS amount,
         TRY_CAST(CASE WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{2}')
                       THEN '20' || sale_date[7:8] || '-' || sale_date[4:5] || '-' || sale_date[1:2]
                       WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN sale_date END AS DATE) AS day
  FROM purchases p JOIN catalogue c ON p.product IS NOT DISTINCT FROM c.title
)
SELECT CAST(year(day) * 100 + month(day) AS INTEGER) AS month, type,
       CAST(coalesce(sum(amount) FILTER (WHERE quantity > 0), 0) AS DECIMAL(38, 2)) AS sold,
       CAST(coalesce(-sum(amount) FILTER (WHERE quantity < 0), 0) AS DECIMAL(38, 2)) AS returned
FROM dated WHERE amount IS NOT NULL GROUP BY ALL
"""


def sales_month_report(spark: SparkSession, root: str) -> DataFrame:
    """Sales and returns per calendar month and product type."""
    return S.sales_by_month(*_inputs(spark, root))


def sales_title_repair(spark: SparkSession, root: str) -> DataFrame:
    """The closest catalogue title for each product sold under an unknown name, so that misspelt lines can be mended."""
    return S.title_repairs(*_inputs(spark, root))
