"""Jobs over weekly store-department sales (``store_weekly``): first records,
pivots with margins, summaries, and slicing by dates and composite keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import frame, table
from tessera.sources.tables import read_table

STORE_TYPES = ["A", "B", "C"]
COLUMNS = ["store", "type", "department", "date", "weekly_sales", "is_holiday"]


def weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_weekly")


def store_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest record per (store, department); repeated rows are copies, so
    ``min`` over (date, ...) picks it with a partial aggregate."""
    g = weekly(spark, data_dir).groupBy("store", "department").agg(
        F.min(F.struct("date", "type", "weekly_sales", "is_holiday")).alias("_f"))
    return g.select("store", "department", "_f.type", "_f.date", "_f.weekly_sales", "_f.is_holiday")


def store_range_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments that a store had both in the first and the last year on record, opened since, or closed."""
    sales = weekly(spark, data_dir).select("store", "department", F.year("date").alias("year"))
    ends = sales.agg(F.min("year").alias("first"), F.max("year").alias("last")).first()
    before, after = (sales.where(F.col("year") == y).select("store", "department") for y in ends)
    groups = {"kept": table.intersect_keys(before, after), "opened": table.except_keys(after, before),
              "closed": table.except_keys(before, after)}
    return table.append([keys.withColumn("status", F.lit(status)) for status, keys in groups.items()])


def store_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return frame.pivot_mean(weekly(spark, data_dir), "department", "type", "weekly_sales", STORE_TYPES, 0.0)


def store_pivot_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return frame.pivot_margins(weekly(spark, data_dir), "department", "type", "weekly_sales", STORE_TYPES, 0.0)


def store_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median (by rank selection, so a large type is never gathered in one
    task), mean and row count per store type."""
    from tessera.operators.stats import grouped_quantile
    df = weekly(spark, data_dir)
    stats = df.groupBy("type").agg(F.avg("weekly_sales").alias("mean_sales"), F.count(F.lit(1)).alias("rows"))
    med = grouped_quantile(df, ["type"], "weekly_sales", 0.5, "median_sales")
    return stats.join(med, "type", "left").select("type", "median_sales", "mean_sales", "rows")


def store_date_slice(spark: SparkSession, data_dir: str, lo: str = "2010-08", hi: str = "2011-02") -> DataFrame:
    return frame.slice_dates(weekly(spark, data_dir), "date", lo, hi).select(*COLUMNS)


def store_key_range_slice(spark: SparkSession, data_dir: str, lo=(1, 20), hi=(3,)) -> DataFrame:
    return frame.slice_key_range(weekly(spark, data_dir), ["store", "department"], lo, hi).select(*COLUMNS)


def store_key_lookup(spark: SparkSession, data_dir: str,
                     keys=((1, 1), (1, 3), (2, 7), (101, 1)), stores=(1, 2)) -> DataFrame:
    return frame.lookup_keys(weekly(spark, data_dir).select(*COLUMNS), ["store", "department"], keys, stores)


def store_extreme_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return frame.extreme_rows(weekly(spark, data_dir).select(*COLUMNS), "weekly_sales")


def store_yearly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weekly sales per store, department and calendar year, beside the year before."""
    years = (read_table(spark, data_dir, "store_weekly").groupBy("store", "department", F.year("date").alias("year"))
             .agg(F.avg("weekly_sales").alias("avg_sales")))
    before = years.select("store", "department", (F.col("year") + 1).alias("year"),
                          F.col("avg_sales").alias("previous_avg_sales"))
    return years.join(before, ["store", "department", "year"], "left")


def store_axis_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return frame.axis_means(weekly(spark, data_dir), "department", "type", "weekly_sales")


# ---------------------------------------------------------------- SQL
# DuckDB statements over ``store_weekly`` stating what the jobs return.

STORE_RANGE_CHANGES_SQL = """
WITH y AS (SELECT store, department, year(date) AS year FROM store_weekly),
k AS (SELECT store, department, bool_or(year = (SELECT min(year) FROM y)) AS before,
             bool_or(year = (SELECT max(year) FROM y)) AS after FROM y GROUP BY store, department)
SELECT store, department, CASE WHEN before AND after THEN 'kept' WHEN after THEN 'opened' ELSE 'closed' END AS status
FROM k WHERE before OR after
"""

STORE_FIRST_ROWS_SQL = """
SELECT store, department, arg_min(type, date) AS type, min(date) AS date,
       arg_min(weekly_sales, date) AS weekly_sales, arg_min(is_holiday, date) AS is_holiday
FROM store_weekly GROUP BY store, department
"""

STORE_YEARLY_SALES_SQL = """
WITH y AS (SELECT store, department, CAST(year(date) AS INT) AS year, avg(weekly_sales) AS avg_sales
           FROM store_weekly GROUP BY ALL)
SELECT y.store, y.department, y.year, y.avg_sales, p.avg_sales AS previous_avg_sales
FROM y LEFT JOIN y p ON p.store = y.store AND p.department = y.department AND p.year = y.year - 1
"""

STORE_PIVOT_SQL = """
SELECT department,
  coalesce(avg(weekly_sales) FILTER (WHERE type = 'A'), 0) AS "A",
  coalesce(avg(weekly_sales) FILTER (WHERE type = 'B'), 0) AS "B",
  coalesce(avg(weekly_sales) FILTER (WHERE type = 'C'), 0) AS "C"
FROM store_weekly GROUP BY department
"""

STORE_PIVOT_MARGINS_SQL = """
WITH r AS (SELECT CAST(department AS VARCHAR) AS department, type, weekly_sales FROM store_weekly
           UNION ALL SELECT 'All', type, weekly_sales FROM store_weekly)
SELECT department,
  coalesce(avg(weekly_sales) FILTER (WHERE type = 'A'), 0) AS "A",
  coalesce(avg(weekly_sales) FILTER (WHERE type = 'B'), 0) AS "B",
  coalesce(avg(weekly_sales) FILTER (WHERE type = 'C'), 0) AS "C",
  avg(weekly_sales) AS "All"
FROM r GROUP BY department
"""

STORE_SUMMARY_TABLE_SQL = """
SELECT type, quantile_cont(weekly_sales, 0.5) AS median_sales, avg(weekly_sales) AS mean_sales, count(*) AS rows
FROM store_weekly GROUP BY type
"""

STORE_DATE_SLICE_SQL = """
SELECT store, type, department, date, weekly_sales, is_holiday FROM store_weekly
WHERE date >= DATE '2010-08-01' AND date < DATE '2011-03-01'
"""

STORE_KEY_RANGE_SLICE_SQL = """
SELECT store, type, department, date, weekly_sales, is_holiday FROM store_weekly
WHERE (store > 1 OR (store = 1 AND department >= 20)) AND store <= 3
"""

STORE_KEY_LOOKUP_SQL = """
WITH m AS (
  SELECT *, (store, department) IN ((1, 1), (1, 3), (2, 7), (101, 1)) AS by_key, store IN (1, 2) AS by_store
  FROM store_weekly)
SELECT store, type, department, date, weekly_sales, is_holiday,
  CASE WHEN by_key AND by_store THEN 'both' WHEN by_key THEN 'key' ELSE 'store' END AS matched_by
FROM m WHERE by_key OR by_store
"""

STORE_EXTREME_ROWS_SQL = """
SELECT 'max' AS extreme, store, type, department, date, weekly_sales, is_holiday FROM store_weekly
WHERE weekly_sales = (SELECT max(weekly_sales) FROM store_weekly)
UNION ALL
SELECT 'min', store, type, department, date, weekly_sales, is_holiday FROM store_weekly
WHERE weekly_sales = (SELECT min(weekly_sales) FROM store_weekly)
"""

STORE_AXIS_MEANS_SQL = """
WITH cells AS (SELECT department, type, avg(weekly_sales) AS m FROM store_weekly GROUP BY department, type)
SELECT 'type' AS axis, type AS label, avg(m) AS mean_of_means, count(*) AS cells FROM cells GROUP BY type
UNION ALL
SELECT 'department', CAST(department AS VARCHAR), avg(m), count(*) FROM cells GROUP BY department
"""
