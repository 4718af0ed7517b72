"""Jobs over the online-wholesale invoice lines (``retail_lines``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import case_map, regex_map, split_once
from tessera.operators import baskets, customers, frame
from tessera.session import work_path, write_table
from tessera.sources.tables import read_table, table_path

RETAIL_SCHEMA = ("invoice string, stock_code string, description string, quantity bigint, "
                 "invoice_date timestamp_ntz, price double, customer_id bigint, country string")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines under the declared schema (a mismatching file fails the scan)."""
    return spark.read.schema(RETAIL_SCHEMA).parquet(table_path(data_dir, "retail_lines"))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scores and segment per customer, written as a table."""
    scores = customers.rfm_scores(lines(spark, data_dir))
    return write_table(scores, work_path(spark, "rfm_segments"))


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, revenue and mean R, F, M of every RFM segment."""
    return customers.rfm_summary(rfm_segments(spark, data_dir))


def retail_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned and clipped lines, written as a table."""
    return write_table(customers.clean_lines(lines(spark, data_dir)), work_path(spark, "retail_clean"))


def retail_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.outlier_report(read_table(spark, data_dir, "retail_lines"), ["quantity", "price"])


CODE_KINDS = [("^[0-9]{5}$", "product"), ("^[0-9]{5}[A-Za-z]+$", "variant"), ("^gift_", "voucher")]
CHARGES = {"POST": "postage", "DOT": "postage", "C2": "carriage", "M": "manual entry", "D": "discount", "S": "samples",
           "AMAZONFEE": "fees", "BANK CHARGES": "fees"}


def stock_code_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the lines are about: goods, vouchers by value, and charges, with their lines, units and revenue.

    Codes of neither form count as 'other', with the charge that they stand for if it is known."""
    sold = lines(spark, data_dir)
    _, numbered = split_once("stock_code", "_")
    _, value = split_once(numbered, "_")
    kind = regex_map("stock_code", CODE_KINDS, "other").alias("kind")
    return (sold.groupBy(kind, case_map("stock_code", CHARGES).alias("charge"), value.alias("voucher_value"))
            .agg(F.count_distinct("stock_code").alias("codes"), F.count("*").alias("lines"), F.sum("quantity").alias("units"),
                 F.sum(F.col("quantity") * F.col("price")).alias("revenue")))


def segment_moves(spark: SparkSession, data_dir: str, earlier: dt.datetime = dt.datetime(2010, 12, 11)) -> DataFrame:
    """Customers and their revenue by RFM segment at an ``earlier`` date and now.

    A segment is NULL where the customer had no revenue yet or has none left.
    Both segments of every customer are written."""
    now = customers.rfm_scores(lines(spark, data_dir))
    before = customers.rfm_scores(lines(spark, data_dir).where(F.col("invoice_date") < F.lit(earlier).cast("timestamp_ntz")), earlier)

    def named(scores: DataFrame, when: str) -> DataFrame:
        return scores.select("customer_id", F.col("rfm_segment").alias(f"segment_{when}"), F.col("monetary").alias(f"monetary_{when}"))

    moves = write_table(named(before, "before").join(named(now, "now"), "customer_id", "full"), work_path(spark, "segment_moves"))
    return moves.groupBy("segment_before", "segment_now").agg(
        F.count("*").alias("customers"), F.sum("monetary_before").alias("monetary_before"), F.sum("monetary_now").alias("monetary_now"))


def cltv_historical(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cltv_historical(lines(spark, data_dir))


def lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.lifetime_summary(lines(spark, data_dir))


def _summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lifetime summary, materialised once for the repeated fit jobs."""
    return write_table(customers.lifetime_summary(lines(spark, data_dir)),
                       work_path(spark, "lifetime_summary"))


def bg_nbd_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.fit_bg_nbd(_summary_table(spark, data_dir))


def gamma_gamma_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.fit_gamma_gamma(_summary_table(spark, data_dir))


def expected_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.expected_purchases(lifetime_summary(spark, data_dir))


def expected_average_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.expected_average_profit(lifetime_summary(spark, data_dir))


def cltv_predictive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month predictive CLV per customer, written as a table."""
    out = customers.cltv_predictive(_summary_table(spark, data_dir))
    return write_table(out, work_path(spark, "cltv_predictive"))


def customer_value_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM segment, historical value and predicted value of every customer side by side, written as a table."""
    out = customers.customer_values(rfm_segments(spark, data_dir), cltv_historical(spark, data_dir),
                                    cltv_predictive(spark, data_dir))
    return write_table(out, work_path(spark, "customer_values"))


def approx_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.approx_customers_by_country(read_table(spark, data_dir, "retail_lines"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return frame.value_counts(read_table(spark, data_dir, "retail_lines"), ["country", "stock_code"])


def invoice_baskets(spark: SparkSession, data_dir: str, country: str = "France") -> DataFrame:
    return baskets.invoice_baskets(lines(spark, data_dir), country)


def closed_itemsets(spark: SparkSession, data_dir: str, country: str = "France", min_support: float = 0.01) -> DataFrame:
    """Product sets bought together in one country, without those that a larger set already tells."""
    return baskets.closed_itemsets(baskets.invoice_baskets(lines(spark, data_dir), country), min_support)


def common_itemsets(spark: SparkSession, data_dir: str, country: str = "United Kingdom",
                    min_support: float = 0.011) -> DataFrame:
    """All product sets on at least 1.1 % of the invoices of the country with most of them."""
    return baskets.frequent_itemsets(baskets.invoice_baskets(lines(spark, data_dir), country), min_support)


def common_basket_rules(spark: SparkSession, data_dir: str, country: str = "United Kingdom",
                        min_support: float = 0.011) -> DataFrame:
    """Association rules among the common product sets."""
    return baskets.association_rules(common_itemsets(spark, data_dir, country, min_support))


def common_rule_recommendations(spark: SparkSession, data_dir: str, country: str = "United Kingdom",
                                min_support: float = 0.011, rec_count: int = 1) -> DataFrame:
    """For every product of a common rule, the products that its best rules lead to."""
    return baskets.recommend_from_rules(common_basket_rules(spark, data_dir, country, min_support), rec_count)


def numeric_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    from tessera.operators import profile
    a = profile.numeric_summary_approx(read_table(spark, data_dir, "retail_lines"), ["quantity", "price"])
    b = profile.numeric_summary_approx(read_table(spark, data_dir, "ratings"), ["rating"])
    return (a.withColumn("table_name", F.lit("retail_lines"))
            .unionByName(b.withColumn("table_name", F.lit("ratings")))
            .select("table_name", "column_name", "count", "mean", "std", "min", "max",
                    "p05", "p25", "p50", "p75", "p95", "p99"))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier row, for each raw table with known repeats."""
    out = None
    for name in ["retail_lines", "ratings", "store_weekly", "image_slices", "trial_steps"]:
        part = frame.duplicate_count(read_table(spark, data_dir, name), name)
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- SQL
# DuckDB statements over the raw tables (views named after them) that state
# what the jobs above return; the tests compare both.

_COMPLETE_LINE = """invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
    AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL
    AND customer_id IS NOT NULL AND country IS NOT NULL"""

STOCK_CODE_GROUPS_SQL = """
SELECT CASE WHEN regexp_matches(stock_code, '^[0-9]{5}$') THEN 'product'
            WHEN regexp_matches(stock_code, '^[0-9]{5}[A-Za-z]+$') THEN 'variant'
            WHEN starts_with(stock_code, 'gift_') THEN 'voucher' ELSE 'other' END AS kind,
       CASE WHEN stock_code IN ('POST', 'DOT') THEN 'postage' WHEN stock_code = 'C2' THEN 'carriage'
            WHEN stock_code = 'M' THEN 'manual entry' WHEN stock_code = 'D' THEN 'discount' WHEN stock_code = 'S' THEN 'samples'
            WHEN stock_code IN ('AMAZONFEE', 'BANK CHARGES') THEN 'fees' END AS charge,
       nullif(regexp_extract(stock_code, '^[^_]*_[^_]*_(.*)$', 1), '') AS voucher_value,
       count(DISTINCT stock_code) AS codes, count(*) AS lines, sum(quantity) AS units, sum(quantity * price) AS revenue
FROM retail_lines GROUP BY ALL
"""

RFM_SEGMENTS_SQL = f"""
WITH kept AS (SELECT * FROM retail_lines WHERE {_COMPLETE_LINE} AND NOT contains(invoice, 'C')),
per AS (
  SELECT customer_id,
         CAST(floor((epoch_us(TIMESTAMP '2011-12-11') - epoch_us(max(invoice_date))) / 86400000000.0) AS INTEGER)
           AS recency,
         count(DISTINCT invoice) AS frequency, sum(quantity * price) AS monetary
  FROM kept GROUP BY customer_id HAVING sum(quantity * price) > 0),
edges AS (SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS e FROM per),
ranked AS (SELECT *, row_number() OVER (ORDER BY frequency, customer_id) AS rk, count(*) OVER () AS n FROM per),
scored AS (
  SELECT r.*,
    CASE WHEN recency <= e[1] THEN 5 WHEN recency <= e[2] THEN 4 WHEN recency <= e[3] THEN 3
         WHEN recency <= e[4] THEN 2 ELSE 1 END AS recency_score,
    CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil((rk - 1) * 5.0 / (n - 1)) AS INTEGER)) END AS frequency_score
  FROM ranked r, edges)
SELECT customer_id, recency, frequency, monetary, recency_score, frequency_score,
  CASE WHEN recency_score <= 2 AND frequency_score <= 2 THEN 'hibernating'
       WHEN recency_score <= 2 AND frequency_score <= 4 THEN 'at_risk'
       WHEN recency_score <= 2 THEN 'cant_loose'
       WHEN recency_score = 3 AND frequency_score <= 2 THEN 'about_to_sleep'
       WHEN recency_score = 3 AND frequency_score = 3 THEN 'need_attention'
       WHEN recency_score = 3 THEN 'loyal_customers'
       WHEN recency_score = 4 AND frequency_score = 1 THEN 'promising'
       WHEN recency_score = 4 AND frequency_score <= 3 THEN 'potential_loyalists'
       WHEN recency_score = 4 THEN 'loyal_customers'
       WHEN frequency_score = 1 THEN 'new_customers'
       WHEN frequency_score <= 3 THEN 'potential_loyalists'
       ELSE 'champions' END AS rfm_segment
FROM scored
"""

RFM_SEGMENT_SUMMARY_SQL = f"""
WITH s AS ({RFM_SEGMENTS_SQL})
SELECT rfm_segment, count(*) AS customers, sum(monetary) AS revenue, avg(recency) AS avg_recency,
       avg(frequency) AS avg_frequency, avg(monetary) AS avg_monetary,
       count(*) / (SELECT count(*) FROM s) AS share
FROM s GROUP BY rfm_segment
"""

RETAIL_OUTLIER_REPORT_SQL = """
WITH q AS (
  SELECT 'quantity' AS column_name, quantile_cont(quantity, 0.05) AS q1, quantile_cont(quantity, 0.95) AS q3
  FROM retail_lines
  UNION ALL
  SELECT 'price', quantile_cont(price, 0.05), quantile_cont(price, 0.95) FROM retail_lines),
f AS (SELECT column_name, q1 - 1.5 * (q3 - q1) AS low_limit, q3 + 1.5 * (q3 - q1) AS up_limit FROM q)
SELECT column_name, low_limit, up_limit,
  CASE column_name
    WHEN 'quantity' THEN (SELECT count(*) FROM retail_lines WHERE quantity < low_limit OR quantity > up_limit)
    ELSE (SELECT count(*) FROM retail_lines WHERE price < low_limit OR price > up_limit) END AS outlier_count,
  CASE column_name
    WHEN 'quantity' THEN (SELECT count(*) FROM retail_lines WHERE quantity < low_limit OR quantity > up_limit)
    ELSE (SELECT count(*) FROM retail_lines WHERE price < low_limit OR price > up_limit) END > 0 AS has_outliers
FROM f
"""

RETAIL_CLEAN_LOAD_SQL = f"""
WITH kept AS (SELECT * FROM retail_lines
              WHERE {_COMPLETE_LINE} AND NOT contains(invoice, 'C') AND quantity > 0 AND price > 0),
q AS (SELECT quantile_cont(quantity, 0.05) AS a1, quantile_cont(quantity, 0.95) AS b1,
             quantile_cont(price, 0.05) AS a2, quantile_cont(price, 0.95) AS b2 FROM kept),
f AS (SELECT a1 - 1.5 * (b1 - a1) AS ql, b1 + 1.5 * (b1 - a1) AS qu,
             a2 - 1.5 * (b2 - a2) AS pl, b2 + 1.5 * (b2 - a2) AS pu FROM q)
SELECT invoice, stock_code, description,
  CASE WHEN quantity > qu THEN qu WHEN quantity < ql THEN ql ELSE CAST(quantity AS DOUBLE) END AS quantity,
  invoice_date,
  CASE WHEN price > pu THEN pu WHEN price < pl THEN pl ELSE price END AS price,
  customer_id, country
FROM kept, f
"""

CLTV_HISTORICAL_SQL = f"""
WITH kept AS (SELECT * FROM retail_lines WHERE NOT contains(invoice, 'C') AND quantity > 0 AND {_COMPLETE_LINE}),
per AS (SELECT customer_id, count(DISTINCT invoice) AS total_transaction, CAST(sum(quantity) AS BIGINT) AS total_unit,
               sum(quantity * price) AS total_price FROM kept GROUP BY customer_id),
tot AS (SELECT count(*) AS n, 1 - count(*) FILTER (WHERE total_transaction > 1) / count(*) AS churn FROM per),
v AS (
  SELECT p.*, total_price / total_transaction AS avg_order_value, total_transaction / n AS purchase_frequency,
         total_price * 0.10 AS profit_margin,
         (total_price / total_transaction) * (total_transaction / n) AS customer_value,
         CASE WHEN churn = 0 THEN NULL
              ELSE (total_price / total_transaction) * (total_transaction / n) / churn * (total_price * 0.10) END AS cltv
  FROM per p, tot),
s AS (SELECT v.*, CASE WHEN max(cltv) OVER () = min(cltv) OVER () THEN 0.0
                  ELSE (cltv - min(cltv) OVER ()) / (max(cltv) OVER () - min(cltv) OVER ()) END AS scaled_cltv FROM v),
e AS (SELECT quantile_cont(scaled_cltv, [0.25, 0.5, 0.75]) AS e FROM s)
SELECT customer_id, total_transaction, total_unit, total_price, avg_order_value, purchase_frequency, profit_margin,
       customer_value, cltv, scaled_cltv,
       CASE WHEN scaled_cltv IS NULL THEN NULL WHEN scaled_cltv <= e[1] THEN 'D' WHEN scaled_cltv <= e[2] THEN 'C'
            WHEN scaled_cltv <= e[3] THEN 'B' ELSE 'A' END AS segment
FROM s, e
"""

LIFETIME_SUMMARY_SQL = f"""
WITH kept AS (SELECT * FROM retail_lines WHERE {_COMPLETE_LINE} AND NOT contains(invoice, 'C') AND quantity > 0),
q AS (SELECT quantile_cont(quantity, 0.05) AS a1, quantile_cont(quantity, 0.95) AS b1,
             quantile_cont(price, 0.05) AS a2, quantile_cont(price, 0.95) AS b2 FROM kept),
f AS (SELECT a1 - 1.5 * (b1 - a1) AS ql, b1 + 1.5 * (b1 - a1) AS qu,
             a2 - 1.5 * (b2 - a2) AS pl, b2 + 1.5 * (b2 - a2) AS pu FROM q),
c AS (SELECT customer_id, invoice, invoice_date,
        (CASE WHEN quantity > qu THEN qu WHEN quantity < ql THEN ql ELSE quantity END)
        * (CASE WHEN price > pu THEN pu WHEN price < pl THEN pl ELSE price END) AS spend FROM kept, f),
per AS (SELECT customer_id, min(invoice_date) AS first_at, max(invoice_date) AS last_at,
               count(DISTINCT invoice) AS frequency, sum(spend) AS spend FROM c GROUP BY customer_id)
SELECT customer_id,
  floor((epoch_us(last_at) - epoch_us(first_at)) / 86400000000.0) / 7.0 AS recency,
  floor((epoch_us(TIMESTAMP '2011-12-11') - epoch_us(first_at)) / 86400000000.0) / 7.0 AS "T",
  frequency, spend / frequency AS monetary
FROM per WHERE spend / frequency > 0 AND frequency > 1
"""

EXPECTED_AVERAGE_PROFIT_SQL = f"""
WITH s AS ({LIFETIME_SUMMARY_SQL})
SELECT customer_id, CASE WHEN 3 * frequency + 2.5 - 1 > 0
                         THEN 3 * (20 + monetary * frequency) / (3 * frequency + 2.5 - 1) END AS expected_average_profit
FROM s
"""

VALUE_COUNTS_SQL = """
WITH long AS (SELECT 'country' AS column_name, country AS value FROM retail_lines
              UNION ALL SELECT 'stock_code', stock_code FROM retail_lines),
c AS (SELECT column_name, value, count(*) AS count FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, count, count / sum(count) OVER (PARTITION BY column_name) AS share,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value COLLATE "C" ASC) AS INTEGER) AS rank
FROM c
"""

INVOICE_BASKETS_SQL = f"""
SELECT invoice, list_sort(list(DISTINCT stock_code)) AS items
FROM retail_lines
WHERE country = 'France' AND {_COMPLETE_LINE} AND NOT contains(invoice, 'C')
GROUP BY invoice
"""

DUPLICATE_COUNT_SQL = """
WITH t AS (
SELECT 'retail_lines' AS table_name, (SELECT count(*) FROM retail_lines) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM retail_lines)) AS distinct_rows
UNION ALL SELECT 'ratings', (SELECT count(*) FROM ratings), (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings))
UNION ALL SELECT 'store_weekly', (SELECT count(*) FROM store_weekly),
                 (SELECT count(*) FROM (SELECT DISTINCT * FROM store_weekly))
UNION ALL SELECT 'image_slices', (SELECT count(*) FROM image_slices),
                 (SELECT count(*) FROM (SELECT DISTINCT * FROM image_slices))
UNION ALL SELECT 'trial_steps', (SELECT count(*) FROM trial_steps),
                 (SELECT count(*) FROM (SELECT DISTINCT * FROM trial_steps)))
SELECT table_name, row_count, distinct_rows, row_count - distinct_rows AS duplicate_rows FROM t
"""
