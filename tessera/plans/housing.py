"""Jobs over the residential sales table (``house_sales``): profiling,
missing values, level summaries, correlations and model-ready features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import features, profile, table
from tessera.session import work_path, write_table
from tessera.sources.tables import read_table

TARGET = "sale_price"


def houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "house_sales")


def valuation_sheet(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` cheapest, middle and dearest sales with their sizes and qualities, for a look at the range of prices.

    Houses without a garage have a garage area of 0; the kitchen's quality is spelled out."""
    sales, _ = table.split_labeled(houses(spark, data_dir), TARGET)
    chosen = ["id", "neighborhood", TARGET, "kitchen_qual", *table.slice_columns(sales, "overall_qual", "year_built").columns,
              *table.select_like(sales, "area").columns]
    sales = table.update_where(sales, F.col("garage_type").isNull(), "garage_area", 0.0).select(*chosen)
    words = table.from_columns(spark, {"kitchen_qual": ["Ex", "Gd", "TA", "Fa", "Po"],
                                       "kitchen": ["excellent", "good", "typical", "fair", "poor"]})
    order = [TARGET, "id"]
    start = max(sales.count() - n, 0) // 2
    parts = {"cheapest": table.head(sales, n, order), "middle": table.slice_rows(sales, start, start + n, order),
             "dearest": table.tail(sales, n, order)}
    sheet = table.append([rows.withColumn("part", F.lit(part)) for part, rows in parts.items()])
    sheet = table.clean_column_names(sheet.join(F.broadcast(words), "kitchen_qual", "left").drop("kitchen_qual"),
                                     {"gr_liv_area": "living_area", "mas_vnr_area": "veneer_area"})
    return table.sort(sheet, [TARGET, "id"], [False, True])


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_profile(houses(spark, data_dir))


def missing_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_values_report(houses(spark, data_dir))


def missing_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_vs_target(houses(spark, data_dir), TARGET)


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_roles(houses(spark, data_dir))


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    df = houses(spark, data_dir)
    return profile.categorical_summary(df, profile.string_columns(df))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_summary(houses(spark, data_dir))


def category_target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    df = houses(spark, data_dir)
    return profile.category_target_summary(df, profile.string_columns(df), TARGET)


def rare_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    df = houses(spark, data_dir)
    return profile.rare_analysis(df, profile.string_columns(df), TARGET)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlation_matrix(houses(spark, data_dir))


def high_correlated_columns(spark: SparkSession, data_dir: str, corr_th: float = 0.90) -> DataFrame:
    return profile.high_correlated_columns(houses(spark, data_dir), corr_th)


def target_correlation(spark: SparkSession, data_dir: str, corr_limit: float = 0.60) -> DataFrame:
    df = houses(spark, data_dir)
    return profile.target_correlation(df, TARGET, profile.numeric_columns(df, exclude=["id", TARGET]), corr_limit)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_histograms(houses(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    df = houses(spark, data_dir)
    return profile.box_stats(df, profile.numeric_columns(df, exclude=["id"]))


def kernel_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    return profile.kernel_density(houses(spark, data_dir), TARGET, points)


# Data dictionary of the sales table: column, description, special values
HOUSE_DICTIONARY = [
    ("id", "Sale identifier", None),
    ("ms_sub_class", "Type of dwelling involved in the sale", None),
    ("ms_zoning", "General zoning classification of the sale", None),
    ("lot_frontage", "Linear feet of street connected to the property", "NULL: unknown"),
    ("lot_area", "Lot size in square feet", None),
    ("street", "Type of road access to the property", None),
    ("alley", "Type of alley access to the property", "NULL: no alley access"),
    ("lot_shape", "General shape of the property", None),
    ("utilities", "Type of utilities available", None),
    ("neighborhood", "Physical location within the city limits", None),
    ("bldg_type", "Type of dwelling", None),
    ("house_style", "Style of dwelling", None),
    ("overall_qual", "Overall material and finish of the house", "1 to 10"),
    ("overall_cond", "Overall condition of the house", "1 to 10"),
    ("year_built", "Original construction year", None),
    ("year_remod_add", "Remodel year (construction year if no remodelling)", None),
    ("mas_vnr_type", "Masonry veneer type", "'None' is a real level"),
    ("mas_vnr_area", "Masonry veneer area in square feet", None),
    ("exter_qual", "Quality of the exterior material", "Ex, Gd, TA, Fa, Po"),
    ("bsmt_qual", "Height of the basement", "NULL: no basement"),
    ("total_bsmt_sf", "Total basement area in square feet", None),
    ("central_air", "Central air conditioning", "Y or N"),
    ("gr_liv_area", "Above-grade living area in square feet", None),
    ("full_bath", "Full bathrooms above grade", None),
    ("bedroom_abv_gr", "Bedrooms above grade", None),
    ("kitchen_qual", "Kitchen quality", "Ex, Gd, TA, Fa, Po"),
    ("fireplace_qu", "Fireplace quality", "NULL: no fireplace"),
    ("garage_type", "Garage location", "NULL: no garage"),
    ("garage_yr_blt", "Year the garage was built", "NULL: no garage"),
    ("garage_cars", "Garage size in car capacity", None),
    ("garage_area", "Garage size in square feet", None),
    ("pool_qc", "Pool quality", "NULL: no pool"),
    ("fence", "Fence quality", "NULL: no fence"),
    ("misc_feature", "Miscellaneous feature not covered elsewhere", "NULL: none"),
    ("mo_sold", "Month sold", "1 to 12"),
    ("yr_sold", "Year sold", None),
    ("sale_type", "Type of sale", None),
    ("sale_condition", "Condition of sale", None),
    ("sale_price", "Sale price in dollars", "NULL: row to be scored"),
]


def column_description_lookup(spark: SparkSession, data_dir: str, table: str = "house_sales") -> DataFrame:
    """The table profile with each column's data-dictionary entry attached
    (a broadcast join with the small dictionary)."""
    dictionary = spark.createDataFrame([(table, c, d, s) for c, d, s in HOUSE_DICTIONARY],
                                       "table_name string, column_name string, description string, special string")
    prof = profile.table_profile(houses(spark, data_dir)).withColumn("table_name", F.lit(table))
    return prof.join(F.broadcast(dictionary), ["table_name", "column_name"], "left").select(
        "table_name", "position", "column_name", "data_type", "description", "special",
        "row_count", "null_count", "mean", "min", "max")


def smallest_lot_per_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest-lot sale of each neighbourhood (smallest id on ties); a
    neighbourhood with a NULL lot area yields no row.  ``min`` of a struct is a
    partial aggregate, so a very large neighbourhood does not load one task."""
    df = houses(spark, data_dir)
    g = df.groupBy("neighborhood").agg(
        F.count_if(F.col("lot_area").isNull()).alias("_nulls"),
        F.min(F.struct("lot_area", "id", "sale_price")).alias("_m"))
    return g.where("_nulls = 0").select("neighborhood", F.col("_m.id").alias("id"),
                                        F.col("_m.lot_area").alias("lot_area"),
                                        F.col("_m.sale_price").alias("sale_price"))


OUTLIER_COLUMNS = ["lot_frontage", "lot_area", "mas_vnr_area", "total_bsmt_sf", "gr_liv_area", "garage_area"]


def outlier_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.outlier_clip(houses(spark, data_dir), OUTLIER_COLUMNS, keep=["id"])


def rare_encode(spark: SparkSession, data_dir: str, rare_perc: float = 0.01) -> DataFrame:
    df = houses(spark, data_dir)
    strings = profile.string_columns(df)
    return features.rare_encode(df.select("id", *strings), strings, rare_perc)


def label_encode_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    df = houses(spark, data_dir)
    return features.label_encode_binary(df, "id", profile.string_columns(df))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.one_hot_long(houses(spark, data_dir), "id", ["neighborhood", "exter_qual", "garage_type"])


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    modes = ["ms_zoning", "utilities", "mas_vnr_type", "kitchen_qual", "sale_type"]
    df = houses(spark, data_dir).select("id", "neighborhood", "lot_frontage", *modes)
    return features.fill_missing(df, "lot_frontage", ["neighborhood"], modes).select("id", "lot_frontage", *modes)


def house_feature_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready long feature table, written as a table."""
    return write_table(features.house_features(houses(spark, data_dir)), work_path(spark, "house_features"))


# ---------------------------------------------------------------- SQL
# DuckDB statements over ``house_sales`` stating what the jobs return.

VALUATION_SHEET_SQL = """
WITH s AS (SELECT *, row_number() OVER (ORDER BY sale_price, id) AS r, greatest(count(*) OVER () - 10, 0) AS rest
           FROM house_sales WHERE sale_price IS NOT NULL),
p AS (SELECT 'cheapest' AS part, * FROM s WHERE r <= 10
      UNION ALL SELECT 'middle', * FROM s WHERE r > rest // 2 AND r <= rest // 2 + 10
      UNION ALL SELECT 'dearest', * FROM s WHERE r > rest)
SELECT id, neighborhood, sale_price, overall_qual, overall_cond, year_built, lot_area, mas_vnr_area AS veneer_area,
       gr_liv_area AS living_area, CASE WHEN garage_type IS NULL THEN 0 ELSE garage_area END AS garage_area, part,
       CASE kitchen_qual WHEN 'Ex' THEN 'excellent' WHEN 'Gd' THEN 'good' WHEN 'TA' THEN 'typical'
                         WHEN 'Fa' THEN 'fair' WHEN 'Po' THEN 'poor' END AS kitchen
FROM p
"""

SMALLEST_LOT_PER_NEIGHBORHOOD_SQL = """
WITH r AS (SELECT neighborhood, id, lot_area, sale_price,
                  row_number() OVER (PARTITION BY neighborhood ORDER BY lot_area, id) AS rn,
                  count(*) FILTER (WHERE lot_area IS NULL) OVER (PARTITION BY neighborhood) AS nulls
           FROM house_sales)
SELECT neighborhood, id, lot_area, sale_price FROM r WHERE rn = 1 AND nulls = 0
"""

OUTLIER_CLIP_SQL = """
WITH q AS (SELECT {q} FROM house_sales)
SELECT id, {c} FROM house_sales, q
""".format(
    q=", ".join(f"quantile_cont({c}, 0.05) AS a_{c}, quantile_cont({c}, 0.95) AS b_{c}" for c in OUTLIER_COLUMNS),
    c=", ".join(f"CASE WHEN {c} > b_{c} + 1.5 * (b_{c} - a_{c}) THEN b_{c} + 1.5 * (b_{c} - a_{c}) "
                f"WHEN {c} < a_{c} - 1.5 * (b_{c} - a_{c}) THEN a_{c} - 1.5 * (b_{c} - a_{c}) "
                f"ELSE CAST({c} AS DOUBLE) END AS {c}" for c in OUTLIER_COLUMNS))

FILL_MISSING_SQL = """
WITH g AS (SELECT neighborhood, avg(lot_frontage) AS m FROM house_sales GROUP BY neighborhood),
modes AS (SELECT {modes})
SELECT id, coalesce(h.lot_frontage, g.m) AS lot_frontage, {fills}
FROM house_sales h LEFT JOIN g ON h.neighborhood IS NOT DISTINCT FROM g.neighborhood, modes
""".format(
    modes=", ".join(f"(SELECT {c} FROM house_sales WHERE {c} IS NOT NULL GROUP BY {c} "
                    f"ORDER BY count(*) DESC, {c} COLLATE \"C\" LIMIT 1) AS m_{c}"
                    for c in ["ms_zoning", "utilities", "mas_vnr_type", "kitchen_qual", "sale_type"]),
    fills=", ".join(f"coalesce(h.{c}, m_{c}) AS {c}"
                    for c in ["ms_zoning", "utilities", "mas_vnr_type", "kitchen_qual", "sale_type"]))

MISSING_VALUES_REPORT_SQL = """
WITH m AS (UNPIVOT (SELECT {counts} FROM house_sales) ON COLUMNS(*) INTO NAME column_name VALUE n_miss),
p AS (SELECT column_name, n_miss, row_number() OVER () AS pos FROM m)
SELECT CAST(row_number() OVER (ORDER BY n_miss DESC, pos) AS INTEGER) AS rank, column_name, n_miss,
       round_even(100.0 * n_miss / (SELECT count(*) FROM house_sales), 2) AS ratio
FROM p WHERE n_miss > 0
"""

NUMERIC_SUMMARY_SQL = """
WITH long AS (UNPIVOT (SELECT {nums} FROM house_sales) ON COLUMNS(*) INTO NAME column_name VALUE v)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.10) AS p10, quantile_cont(v, 0.25) AS p25,
  quantile_cont(v, 0.50) AS p50, quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.80) AS p80,
  quantile_cont(v, 0.90) AS p90, quantile_cont(v, 0.95) AS p95, quantile_cont(v, 0.99) AS p99, max(v) AS max
FROM long GROUP BY column_name
"""

CATEGORICAL_SUMMARY_SQL = """
WITH long AS (UNPIVOT (SELECT {strings} FROM house_sales) ON COLUMNS(*) INTO NAME column_name VALUE level)
SELECT column_name, level, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM house_sales) AS ratio
FROM long GROUP BY column_name, level
"""

CATEGORY_TARGET_SUMMARY_SQL = """
WITH long AS (UNPIVOT (SELECT sale_price, {strings} FROM house_sales) ON COLUMNS(* EXCLUDE (sale_price))
              INTO NAME column_name VALUE level)
SELECT column_name, level, avg(sale_price) AS target_mean, count(sale_price) AS count,
       100.0 * count(*) / (SELECT count(*) FROM house_sales) AS ratio
FROM long GROUP BY column_name, level
"""

TARGET_CORRELATION_SQL = """
WITH long AS (UNPIVOT (SELECT sale_price, {feats} FROM house_sales) ON COLUMNS(* EXCLUDE (sale_price))
              INTO NAME column_name VALUE v),
c AS (SELECT column_name,
        CASE WHEN regr_sxx(sale_price, v) > 0 AND regr_syy(sale_price, v) > 0
             THEN regr_sxy(sale_price, v) / sqrt(regr_sxx(sale_price, v) * regr_syy(sale_price, v)) END AS corr
      FROM long GROUP BY column_name)
SELECT column_name, corr, CASE WHEN abs(corr) > 0.60 THEN 'high' ELSE 'low' END AS strength FROM c
"""

HOUSE_STRINGS = ["ms_zoning", "street", "alley", "lot_shape", "utilities", "neighborhood", "bldg_type", "house_style",
                 "mas_vnr_type", "exter_qual", "bsmt_qual", "central_air", "kitchen_qual", "fireplace_qu",
                 "garage_type", "pool_qc", "fence", "misc_feature", "sale_type", "sale_condition"]
HOUSE_NUMBERS = ["id", "ms_sub_class", "lot_frontage", "lot_area", "overall_qual", "overall_cond", "year_built",
                 "year_remod_add", "mas_vnr_area", "total_bsmt_sf", "gr_liv_area", "full_bath", "bedroom_abv_gr",
                 "garage_yr_blt", "garage_cars", "garage_area", "mo_sold", "yr_sold", "sale_price"]

NUMERIC_SUMMARY_SQL = NUMERIC_SUMMARY_SQL.format(nums=", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in HOUSE_NUMBERS))
CATEGORICAL_SUMMARY_SQL = CATEGORICAL_SUMMARY_SQL.format(strings=", ".join(HOUSE_STRINGS))
CATEGORY_TARGET_SUMMARY_SQL = CATEGORY_TARGET_SUMMARY_SQL.format(strings=", ".join(HOUSE_STRINGS))
TARGET_CORRELATION_SQL = TARGET_CORRELATION_SQL.format(
    feats=", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in HOUSE_NUMBERS if c not in ("id", "sale_price")))
HOUSE_COLUMNS = ["id", "ms_sub_class", "ms_zoning", "lot_frontage", "lot_area", "street", "alley", "lot_shape",
                 "utilities", "neighborhood", "bldg_type", "house_style", "overall_qual", "overall_cond", "year_built",
                 "year_remod_add", "mas_vnr_type", "mas_vnr_area", "exter_qual", "bsmt_qual", "total_bsmt_sf",
                 "central_air", "gr_liv_area", "full_bath", "bedroom_abv_gr", "kitchen_qual", "fireplace_qu",
                 "garage_type", "garage_yr_blt", "garage_cars", "garage_area", "pool_qc", "fence", "misc_feature",
                 "mo_sold", "yr_sold", "sale_type", "sale_condition", "sale_price"]
MISSING_VALUES_REPORT_SQL = MISSING_VALUES_REPORT_SQL.format(
    counts=", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in HOUSE_COLUMNS))

CORRELATION_MATRIX_SQL = """
WITH long AS (SELECT * FROM (UNPIVOT (SELECT row_number() OVER () AS rid, {cols} FROM house_sales)
                             ON COLUMNS(* EXCLUDE (rid)) INTO NAME col VALUE v)),
pairs AS (SELECT a.col AS col_a, b.col AS col_b, a.v AS x, b.v AS y FROM long a JOIN long b USING (rid))
SELECT col_a, col_b,
  CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y)
       THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS corr,
  count(*) AS n
FROM pairs GROUP BY col_a, col_b
UNION ALL
SELECT a.c, b.c, NULL, 0 FROM (SELECT unnest([{names}]) AS c) a, (SELECT unnest([{names}]) AS c) b
WHERE NOT EXISTS (SELECT 1 FROM long l1 JOIN long l2 USING (rid) WHERE l1.col = a.c AND l2.col = b.c)
""".format(cols=", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in HOUSE_NUMBERS),
           names=", ".join(f"'{c}'" for c in HOUSE_NUMBERS))

RARE_ANALYSIS_SQL = """
WITH long AS (FROM (SELECT sale_price, {strings} FROM house_sales)
              UNPIVOT INCLUDE NULLS (level FOR column_name IN ({strings}))),
g AS (SELECT column_name, level, count(*) AS count, avg(sale_price) AS m FROM long GROUP BY ALL),
lv AS (SELECT column_name, count(level) AS n_levels FROM g GROUP BY column_name)
SELECT column_name, n_levels, level, count, count / (SELECT count(*) FROM house_sales) AS ratio,
       CASE WHEN level IS NOT NULL THEN m END AS target_mean
FROM g JOIN lv USING (column_name)
""".format(strings=", ".join(HOUSE_STRINGS))

COLUMN_ROLES_SQL = """
WITH d AS (UNPIVOT (SELECT {cols} FROM house_sales) ON COLUMNS(*) INTO NAME column_name VALUE v),
c AS (SELECT column_name, count(DISTINCT v) AS dv FROM d GROUP BY column_name),
k AS (SELECT * FROM (VALUES {kinds}) AS k(column_name, is_string))
SELECT k.column_name,
  CASE WHEN is_string AND coalesce(dv, 0) > 20 THEN 'cat_but_car' WHEN is_string THEN 'cat_cols'
       WHEN coalesce(dv, 0) < 10 THEN 'num_but_cat' ELSE 'num_cols' END AS role,
  coalesce(dv, 0) AS distinct_values
FROM k LEFT JOIN c USING (column_name)
""".format(cols=", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in HOUSE_COLUMNS),
           kinds=", ".join(f"('{c}', {str(c in HOUSE_STRINGS).lower()})" for c in HOUSE_COLUMNS))

MISSING_VS_TARGET_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CASE WHEN {c} IS NULL THEN 1 ELSE 0 END AS na_flag, "
    f"avg(sale_price) AS target_mean, count(sale_price) AS count FROM house_sales "
    f"WHERE (SELECT count(*) FROM house_sales WHERE {c} IS NULL) > 0 GROUP BY 2"
    for c in HOUSE_COLUMNS if c != "sale_price")

RARE_ENCODE_SQL = "SELECT h.id, {cols} FROM house_sales h {joins}".format(
    cols=", ".join(f"CASE WHEN c_{c}.cnt < 0.01 * (SELECT count(*) FROM house_sales) THEN 'Rare' ELSE h.{c} END AS {c}"
                   for c in HOUSE_STRINGS),
    joins=" ".join(f"LEFT JOIN (SELECT {c} AS v, count(*) AS cnt FROM house_sales GROUP BY {c}) c_{c} "
                   f"ON h.{c} IS NOT DISTINCT FROM c_{c}.v" for c in HOUSE_STRINGS))

LABEL_ENCODE_BINARY_SQL = "\nUNION ALL\n".join(
    f"SELECT id, '{c}' AS column_name, {c} AS value, "
    f"CAST(CASE WHEN {c} IS NULL THEN 1 WHEN {c} = (SELECT min({c}) FROM house_sales) THEN 0 ELSE 1 END AS INTEGER) "
    f"AS code FROM house_sales WHERE (SELECT count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) "
    f"FROM house_sales) = 2" for c in HOUSE_STRINGS)

ONE_HOT_ENCODE_SQL = "\nUNION ALL\n".join(
    f"SELECT id, '{c}' AS column_name, '{c}_' || lv AS indicator, "
    f"CAST(coalesce({c} = lv, false) AS INTEGER) AS value "
    f"FROM house_sales, (SELECT DISTINCT {c} AS lv FROM house_sales WHERE {c} IS NOT NULL)\n"
    f"UNION ALL SELECT id, '{c}', '{c}_nan', CAST({c} IS NULL AS INTEGER) FROM house_sales"
    for c in ["neighborhood", "exter_qual", "garage_type"])

BOX_STATS_SQL = """
WITH long AS (UNPIVOT (SELECT {cols} FROM house_sales) ON COLUMNS(*) INTO NAME column_name VALUE v),
q AS (SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM long GROUP BY column_name),
w AS (SELECT l.column_name, q1, median, q3, q3 - q1 AS iqr,
             min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM long l JOIN q USING (column_name) GROUP BY l.column_name, q1, median, q3)
SELECT w.*, (SELECT count(*) FROM long l WHERE l.column_name = w.column_name
             AND (l.v < w.lower_whisker OR l.v > w.upper_whisker)) AS outliers
FROM w
""".format(cols=", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in HOUSE_NUMBERS if c != "id"))

NUMERIC_HISTOGRAMS_SQL = """
WITH long AS (FROM (SELECT {cols} FROM house_sales) UNPIVOT INCLUDE NULLS (v FOR column_name IN ({names}))),
kept AS (SELECT column_name, min(v) AS lo, max(v) AS hi FROM long GROUP BY column_name
         HAVING count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) >= 10),
grid AS (SELECT column_name, lo, hi, (hi - lo) / 10 AS w, k AS bin FROM kept, range(1, 11) r(k)),
binned AS (SELECT l.column_name,
             CASE WHEN k.hi = k.lo THEN 1
                  ELSE 1 + (SELECT count(*) FROM range(1, 10) b(j) WHERE l.v >= k.lo + j * ((k.hi - k.lo) / 10)) END AS bin
           FROM long l JOIN kept k USING (column_name) WHERE l.v IS NOT NULL)
SELECT g.column_name, CAST(g.bin AS INTEGER) AS bin, g.lo + (g.bin - 1) * g.w AS lower, g.lo + g.bin * g.w AS upper,
       (SELECT count(*) FROM binned b WHERE b.column_name = g.column_name AND b.bin = g.bin) AS count
FROM grid g
""".format(cols=", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in HOUSE_NUMBERS if c != "id"),
           names=", ".join(c for c in HOUSE_NUMBERS if c != "id"))

KERNEL_DENSITY_SQL = """
WITH v AS (SELECT sale_price AS v FROM house_sales WHERE sale_price IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM v),
p AS (SELECT n, lo, hi, sd * pow(n, -0.2) AS h FROM s),
g AS (SELECT k AS grid_index, lo + k * (hi - lo) / 199 AS x, n, h FROM p, range(200) r(k))
SELECT CAST(grid_index AS INTEGER) AS grid_index, x,
       sum(exp(-0.5 * ((x - v) / h) * ((x - v) / h))) / (n * h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY grid_index, x, n, h
"""

HIGH_CORRELATED_COLUMNS_SQL = """
WITH cm AS ({corr}),
p AS (SELECT * FROM (VALUES {pos}) p(name, pos)),
j AS (SELECT cm.col_a, cm.col_b, cm.corr, pa.pos AS pa FROM cm JOIN p pa ON cm.col_a = pa.name
      JOIN p pb ON cm.col_b = pb.name WHERE pa.pos < pb.pos AND abs(cm.corr) > 0.90),
r AS (SELECT *, row_number() OVER (PARTITION BY col_b ORDER BY abs(corr) DESC, pa) AS rn,
             max(abs(corr)) OVER (PARTITION BY col_b) AS m FROM j)
SELECT col_b AS column_name, m AS max_abs_corr, col_a AS partner FROM r WHERE rn = 1
""".format(corr=CORRELATION_MATRIX_SQL, pos=", ".join(f"('{c}', {i})" for i, c in enumerate(HOUSE_NUMBERS)))

# Spark type names of the sales columns, in table order
HOUSE_TYPES = {"id": "bigint", "ms_sub_class": "int", "lot_frontage": "double", "lot_area": "bigint",
               "overall_qual": "int", "overall_cond": "int", "year_built": "int", "year_remod_add": "int",
               "mas_vnr_area": "double", "total_bsmt_sf": "double", "gr_liv_area": "bigint", "full_bath": "int",
               "bedroom_abv_gr": "int", "garage_yr_blt": "double", "garage_cars": "int", "garage_area": "double",
               "mo_sold": "int", "yr_sold": "int", "sale_price": "double"}


def _profile_sql(position: int, column: str) -> str:
    kind = HOUSE_TYPES.get(column, "string")
    head = (f"SELECT {position} AS position, '{column}' AS column_name, '{kind}' AS data_type, count(*) AS row_count, "
            f"count(*) - count({column}) AS null_count, count({column}) AS non_null")
    if kind == "string":
        stats = ", ".join(f"CAST(NULL AS DOUBLE) AS {n}" for n in
                          ["mean", "std", "min", "q05", "q25", "q50", "q75", "q95", "q99", "max"])
    else:
        v = f"CAST({column} AS DOUBLE)"
        stats = (f"avg({v}) AS mean, stddev_samp({v}) AS std, min({v}) AS min, "
                 + ", ".join(f"quantile_cont({v}, {p}) AS q{n}" for p, n in
                             [(0.05, "05"), (0.25, "25"), (0.5, "50"), (0.75, "75"), (0.95, "95"), (0.99, "99")])
                 + f", max({v}) AS max")
    return f"{head}, {stats} FROM house_sales"


TABLE_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(i, c) for i, c in enumerate(HOUSE_COLUMNS))
