"""Approximate summaries stay within their stated error."""

from __future__ import annotations

import numpy as np

from tessera.plans import retail


def test_distinct_customers_within_tolerance(spark, mid_dir):
    got = {r.country: r.customers for r in retail.approx_customers_by_country(spark, mid_dir).collect()}
    lines = spark.read.parquet(f"{mid_dir}/retail_lines.parquet").toPandas()
    exact = lines.dropna(subset=["country"]).groupby("country")["customer_id"].nunique()
    for country, n in exact.items():
        assert abs(got[country] - n) <= max(2, 0.03 * n)


def test_approx_percentiles_within_rank_error(spark, mid_dir):
    out = retail.numeric_summary_approx(spark, mid_dir).collect()
    tables = {"retail_lines": spark.read.parquet(f"{mid_dir}/retail_lines.parquet").toPandas(),
              "ratings": spark.read.parquet(f"{mid_dir}/ratings.parquet").toPandas()}
    for r in out:
        vals = np.sort(tables[r.table_name][r.column_name].dropna().to_numpy(dtype=float))
        n = len(vals)
        assert r["count"] == n
        for name, q in [("p05", 0.05), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95), ("p99", 0.99)]:
            v = r[name]
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            assert lo < hi  # a value of the column
            # the value holds ranks lo .. hi - 1; some rank among them must be near q * n
            assert max(0.0, lo - q * n, q * n - (hi - 1)) <= 0.01 * n + 1, (r.column_name, name)
