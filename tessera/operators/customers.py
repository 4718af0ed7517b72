"""Customer value from an invoice-line log: RFM segments, historical and
predictive lifetime value (BG/NBD purchase model and gamma-gamma spend model).

Lines carry ``invoice, stock_code, description, quantity, invoice_date,
price, customer_id, country``.  An invoice id containing ``C`` is a
cancellation.  Each job states its own cleaning; they differ on purpose.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import bin_by_edges, elapsed_days, scale_min_max
from tessera.session import checkpoint_dir, ship_package
from tessera.operators import likelihood
from tessera.operators.optimize import minimize_bfgs
from tessera.operators.stats import clip, exact_quantiles, global_row_number, outlier_fences, quantile_bins

LINE_COLUMNS = ["invoice", "stock_code", "description", "quantity", "invoice_date",
                "price", "customer_id", "country"]
AS_OF = dt.datetime(2011, 12, 11)

# RFM segment names by recency score (rows) and frequency score (columns)
RFM_GRID = {
    1: {1: "hibernating", 2: "hibernating", 3: "at_risk", 4: "at_risk", 5: "cant_loose"},
    2: {1: "hibernating", 2: "hibernating", 3: "at_risk", 4: "at_risk", 5: "cant_loose"},
    3: {1: "about_to_sleep", 2: "about_to_sleep", 3: "need_attention", 4: "loyal_customers", 5: "loyal_customers"},
    4: {1: "promising", 2: "potential_loyalists", 3: "potential_loyalists", 4: "loyal_customers", 5: "loyal_customers"},
    5: {1: "new_customers", 2: "potential_loyalists", 3: "potential_loyalists", 4: "champions", 5: "champions"},
}


def no_nulls(columns: list[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def not_cancelled(invoice: str = "invoice") -> Column:
    return ~F.col(invoice).contains("C")


def rfm_segment(r: Column, f: Column) -> Column:
    expr = None
    for rs, row in RFM_GRID.items():
        for fs, name in row.items():
            cond = (r == rs) & (f == fs)
            expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def rfm_scores(lines: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Recency, frequency, monetary value, R and F scores and segment per customer.

    Lines with a NULL or a cancellation invoice are dropped; monetary value
    counts repeats.  Customers with monetary <= 0 are left out.  R bins recency
    at its quintiles (5 = most recent); F bins the ordinal rank of frequency
    (ties by customer id), which for ranks 1..n is ceil(5 (rank - 1) / (n - 1)).
    """
    kept = lines.where(no_nulls(LINE_COLUMNS) & not_cancelled())
    per_customer = (kept.groupBy("customer_id")
                    .agg(F.max("invoice_date").alias("_last"),
                         F.count_distinct("invoice").alias("frequency"),
                         F.sum(F.col("quantity") * F.col("price")).alias("monetary"))
                    .where(F.col("monetary") > 0)
                    .select("customer_id",
                            elapsed_days("_last", F.lit(as_of).cast("timestamp_ntz")).alias("recency"),
                            "frequency", "monetary"))
    # several jobs read the customer table: materialise it once in the shared checkpoint folder
    checkpoint_dir(lines.sparkSession)
    per_customer = per_customer.checkpoint(eager=True)
    ranked = global_row_number(per_customer, ["frequency", "customer_id"], "_rank")
    n = per_customer.count()
    edges = exact_quantiles(per_customer, ["recency"], [i / 5 for i in range(6)])["recency"]
    binned = ranked.withColumn("recency_score", bin_by_edges("recency", edges, [5, 4, 3, 2, 1]))
    if n > 1:
        f_score = F.greatest(F.lit(1), F.ceil((F.col("_rank") - 1) * 5.0 / (n - 1)))
    else:
        f_score = F.lit(1)
    return (binned.withColumn("frequency_score", f_score.cast("int"))
            .withColumn("recency_score", F.col("recency_score").cast("int"))
            .withColumn("rfm_segment", rfm_segment(F.col("recency_score"), F.col("frequency_score")))
            .select("customer_id", "recency", "frequency", "monetary",
                    "recency_score", "frequency_score", "rfm_segment"))


def rfm_summary(scores: DataFrame) -> DataFrame:
    """Customers, revenue and mean R, F, M per segment, with the segment's share."""
    seg = scores.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").alias("revenue"),
        F.avg("recency").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"),
        F.avg("monetary").alias("avg_monetary"))
    from pyspark.sql import Window
    total = F.sum("customers").over(Window.partitionBy())  # a few segment rows only
    return seg.withColumn("share", F.col("customers") / total)


def clean_lines(lines: DataFrame) -> DataFrame:
    """Complete, non-cancelled lines with positive quantity and price, both
    clipped at the 5%/95% outlier fences; repeats stay."""
    kept = lines.where(no_nulls(LINE_COLUMNS) & not_cancelled()
                       & (F.col("quantity") > 0) & (F.col("price") > 0))
    fences = outlier_fences(kept, ["quantity", "price"])
    return kept.select(
        "invoice", "stock_code", "description",
        clip("quantity", *fences["quantity"]).alias("quantity"),
        "invoice_date",
        clip("price", *fences["price"]).alias("price"),
        "customer_id", "country")


def outlier_report(df: DataFrame, columns: list[str], q1: float = 0.05, q3: float = 0.95) -> DataFrame:
    """Fences and the number of values strictly outside them, per column, in two jobs."""
    fences = outlier_fences(df, columns, q1, q3)
    aggs = []
    for c in columns:
        lo, up = fences[c]
        if lo is None:
            aggs.append(F.lit(0).cast("long").alias(c))
        else:
            aggs.append(F.count_if((F.col(c) < lo) | (F.col(c) > up)).alias(c))
    counts = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = counts.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, outlier_count)")
    limits = df.sparkSession.createDataFrame(
        [(c, fences[c][0], fences[c][1]) for c in columns],
        "column_name string, low_limit double, up_limit double")
    return (long.join(F.broadcast(limits), "column_name")
            .select("column_name", "low_limit", "up_limit",
                    F.col("outlier_count").cast("long").alias("outlier_count"),
                    (F.col("outlier_count") > 0).alias("has_outliers")))


def cltv_historical(lines: DataFrame, profit: float = 0.10) -> DataFrame:
    """Historical customer lifetime value, min-max scaled, with quartile segments D..A."""
    kept = lines.where(not_cancelled() & (F.col("quantity") > 0) & no_nulls(LINE_COLUMNS))
    per = kept.groupBy("customer_id").agg(
        F.count_distinct("invoice").alias("total_transaction"),
        F.sum("quantity").cast("long").alias("total_unit"),
        F.sum(F.col("quantity") * F.col("price")).alias("total_price"))
    checkpoint_dir(lines.sparkSession)
    per = per.checkpoint(eager=True)  # read by the totals, the scaling and the segment jobs
    totals = per.agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col("total_transaction") > 1).alias("repeat")).first()
    n, repeat = totals["n"], totals["repeat"]
    churn = (1.0 - repeat / n) if n else None
    out = (per.withColumn("avg_order_value", F.col("total_price") / F.col("total_transaction"))
           .withColumn("purchase_frequency", F.col("total_transaction") / F.lit(float(n or 1)))
           .withColumn("profit_margin", F.col("total_price") * F.lit(profit))
           .withColumn("customer_value", F.col("avg_order_value") * F.col("purchase_frequency")))
    if churn:
        out = out.withColumn("cltv", F.col("customer_value") / F.lit(churn) * F.col("profit_margin"))
    else:
        out = out.withColumn("cltv", F.lit(None).cast("double"))
    mm = out.agg(F.min("cltv").alias("lo"), F.max("cltv").alias("hi")).first()
    out = out.withColumn("scaled_cltv", scale_min_max("cltv", mm["lo"] if mm["lo"] is not None else 0.0,
                                                      mm["hi"] if mm["hi"] is not None else 0.0))
    out = quantile_bins(out, "scaled_cltv", ["D", "C", "B", "A"], "segment")
    return out.select("customer_id", "total_transaction", "total_unit", "total_price",
                      "avg_order_value", "purchase_frequency", "profit_margin",
                      "customer_value", "cltv", "scaled_cltv", "segment")


def lifetime_summary(lines: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per customer: recency and age T in weeks, frequency (distinct invoices)
    and mean spend per invoice over clipped lines; frequency > 1, spend > 0."""
    kept = lines.where(no_nulls(LINE_COLUMNS) & not_cancelled() & (F.col("quantity") > 0))
    fences = outlier_fences(kept, ["quantity", "price"])
    clipped = kept.select("customer_id", "invoice", "invoice_date",
                          (clip("quantity", *fences["quantity"]) * clip("price", *fences["price"])).alias("spend"))
    per = clipped.groupBy("customer_id").agg(
        F.min("invoice_date").alias("_first"), F.max("invoice_date").alias("_last"),
        F.count_distinct("invoice").alias("frequency"), F.sum("spend").alias("_spend"))
    as_of_c = F.lit(as_of).cast("timestamp_ntz")
    return (per.select(
        "customer_id",
        (elapsed_days("_first", "_last") / 7.0).alias("recency"),
        (elapsed_days("_first", as_of_c) / 7.0).alias("T"),
        "frequency",
        (F.col("_spend") / F.col("frequency")).alias("monetary"))
        .where((F.col("monetary") > 0) & (F.col("frequency") > 1)))


# ---------------------------------------------------------------- BG/NBD


def _weighted_fit(hist: DataFrame, names: list[str], columns: list[str], terms, penalizer: float,
                  x0: np.ndarray, label: str) -> tuple[np.ndarray, float]:
    """Minimise -mean log L + penalizer * Σ p² over log-parameters.

    ``hist`` holds one row per distinct input tuple and its count ``w``.  Each
    optimiser step evaluates value and gradient at a whole line search of
    parameter points in one job: every partition sums its rows' weighted
    log-likelihoods and gradients with NumPy, and only one small vector per
    partition and point comes back.
    """
    spark = hist.sparkSession
    ship_package(spark)
    k = len(names)
    out_schema = "pid int, n double, ll double, " + ", ".join(f"g{i} double" for i in range(k))

    def evaluate(thetas: list[np.ndarray]) -> list[tuple[float, np.ndarray]]:
        points = [np.exp(t) for t in thetas]

        def partial_sums(batches):
            import pandas as pd
            acc = np.zeros((len(points), 2 + k))
            for pdf in batches:
                w = pdf["w"].to_numpy(dtype=float)
                cols = [pdf[c].to_numpy(dtype=float) for c in columns]
                for i, p in enumerate(points):
                    with np.errstate(all="ignore"):
                        ll, g = terms(p, *cols)
                    acc[i, 0] += w.sum()
                    acc[i, 1] += float(w @ ll)
                    acc[i, 2:] += g @ w
            frame = pd.DataFrame(acc, columns=["n", "ll"] + [f"g{j}" for j in range(k)])
            frame.insert(0, "pid", np.arange(len(points), dtype=np.int32))
            yield frame

        # one row per partition and point: a bounded result, summed on the Spark driver
        parts = hist.select("w", *columns).mapInPandas(partial_sums, out_schema).collect()
        total = np.zeros((len(points), 2 + k))
        for r in parts:
            total[r["pid"]] += np.array([r["n"], r["ll"]] + [r[f"g{j}"] for j in range(k)])
        out = []
        for i, p in enumerate(points):
            n, ll = total[i, 0], total[i, 1]
            if not n or not np.isfinite(ll):
                out.append((np.inf, np.zeros_like(p)))
                continue
            f = -ll / n + penalizer * float(np.sum(p ** 2))
            g_p = -total[i, 2:] / n + 2 * penalizer * p
            out.append((f, g_p * p))
        return out

    theta, f = minimize_bfgs(evaluate, np.log(x0), label=label)
    return np.exp(theta), f


def fit_bg_nbd(summary: DataFrame, penalizer: float = 0.001) -> DataFrame:
    """Fit r, alpha, a, b of the BG/NBD model (x = frequency, t_x = recency, T)."""
    hist = (summary.groupBy(F.col("frequency").cast("double").alias("x"),
                            F.col("recency").cast("double").alias("tx"),
                            F.col("T").cast("double").alias("T"))
            .agg(F.count(F.lit(1)).cast("double").alias("w")).cache())
    names = ["r", "alpha", "a", "b"]
    scale = hist.agg(F.sum(F.col("T") * F.col("w")) / F.sum("w")).first()[0] or 1.0
    x0 = np.array([1.0, max(scale, 1e-3), 1.0, 1.0])
    params, f = _weighted_fit(hist, names, ["x", "tx", "T"], likelihood.bgnbd_terms, penalizer, x0, "BG/NBD")
    hist.unpersist()
    spark = summary.sparkSession
    return spark.createDataFrame([tuple(float(v) for v in params) + (float(f),)],
                                 "r double, alpha double, a double, b double, objective double")


def fit_gamma_gamma(summary: DataFrame, penalizer: float = 0.01) -> DataFrame:
    """Fit p, q, gamma of the gamma-gamma spend model (x = frequency, m = monetary)."""
    hist = (summary.groupBy(F.col("frequency").cast("double").alias("x"),
                            F.col("monetary").cast("double").alias("m"))
            .agg(F.count(F.lit(1)).cast("double").alias("w")).cache())
    params, f = _weighted_fit(hist, ["p", "q", "gamma"], ["x", "m"], likelihood.gamma_gamma_terms,
                              penalizer, np.array([1.0, 1.0, 1.0]), "gamma-gamma")
    hist.unpersist()
    return summary.sparkSession.createDataFrame(
        [tuple(float(v) for v in params) + (float(f),)],
        "p double, q double, gamma double, objective double")


def _series_length(z: Column, a: float) -> Column:
    """Terms after which those of the purchase series add up to less than 1e-17.

    From term n on they shrink at least like ``z ** n * n ** (a - 2)``.
    """
    shrink, growth = -F.log(z), max(a - 2.0, 0.0)
    needed = F.lit(40.0) - F.log(F.lit(1.0) - z)
    reach = (needed + growth) / shrink + 10
    return F.ceil((needed + 2 * growth * F.log(reach)) / shrink).cast("int") + 1


def expected_purchases_expr(t: float, r: float, alpha: float, a: float, b: float,
                            x: Column, tx: Column, T: Column) -> Column:
    """E[purchases in the next t weeks] under BG/NBD.

    The Gauss series is taken after Euler's transformation,
    2F1(A, B; C; z) = (1 - z)^(C - A - B) 2F1(C - A, C - B; C; z), whose
    terms shrink fast even for very large frequencies; z < 1 always.  Each
    customer's series is summed until the rest is below double precision.
    """
    if t == 0:
        return F.lit(0.0)
    x = x.cast("double")
    A, B, C = F.lit(r) + x, F.lit(b) + x, F.lit(a + b - 1) + x
    z = F.lit(t) / (F.lit(alpha + t) + T)
    ca, cb = C - A, C - B
    series = F.aggregate(
        F.sequence(F.lit(0), _series_length(z, a)),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total")),
        lambda acc, n: F.struct(
            (acc["term"] * (ca + n) * (cb + n) / ((C + n) * (n + 1)) * z).alias("term"),
            (acc["total"] + acc["term"]).alias("total")),
        lambda acc: acc["total"])
    head = F.pow(F.lit(1.0) - z, F.lit(a - 1.0)) * series
    denom = F.lit(1.0) + F.when(x > 0, F.exp(F.lit(float(np.log(a))) - F.log(F.lit(b - 1.0) + x)
                                              + A * (F.log(F.lit(alpha) + T) - F.log(F.lit(alpha) + tx)))
                                ).otherwise(F.lit(0.0))
    return (F.lit(a + b - 1.0) + x) / F.lit(a - 1.0) * (F.lit(1.0) - head) / denom


def expected_purchases(summary: DataFrame, r: float = 2.0, alpha: float = 10.0,
                       a: float = 0.5, b: float = 3.0) -> DataFrame:
    args = (r, alpha, a, b, F.col("frequency"), F.col("recency"), F.col("T"))
    return summary.select("customer_id",
                          expected_purchases_expr(1.0, *args).alias("expected_purc_1_week"),
                          expected_purchases_expr(4.0, *args).alias("expected_purc_1_month"))


def expected_profit_expr(p: float, q: float, gamma: float, x: Column, m: Column) -> Column:
    den = F.lit(p) * x + F.lit(q - 1.0)
    return F.when(den > 0, F.lit(p) * (F.lit(gamma) + m * x) / den)


def expected_average_profit(summary: DataFrame, p: float = 3.0, q: float = 2.5,
                            gamma: float = 20.0) -> DataFrame:
    return summary.select("customer_id", expected_profit_expr(
        p, q, gamma, F.col("frequency").cast("double"), F.col("monetary")).alias("expected_average_profit"))


def cltv_predictive(summary: DataFrame, months: int = 3, bgnbd: dict | None = None,
                    gg: dict | None = None) -> DataFrame:
    """Predicted CLV over ``months`` (4.345 weeks each, 1% monthly discount),
    scaled to 0..1 and cut into quartile segments D..A."""
    bg = bgnbd or fit_bg_nbd(summary).first().asDict()
    sp = gg or fit_gamma_gamma(summary).first().asDict()
    args = (bg["r"], bg["alpha"], bg["a"], bg["b"], F.col("frequency"), F.col("recency"), F.col("T"))
    profit = expected_profit_expr(sp["p"], sp["q"], sp["gamma"], F.col("frequency").cast("double"),
                                  F.col("monetary"))
    out = summary.select(
        "customer_id", "recency", "T", "frequency", "monetary",
        expected_purchases_expr(1.0, *args).alias("expected_purc_1_week"),
        expected_purchases_expr(4.0, *args).alias("expected_purc_1_month"),
        profit.alias("expected_average_profit"),
        *[expected_purchases_expr(4.345 * i, *args).alias(f"_e{i}") for i in range(months + 1)])
    clv = F.lit(0.0)
    for i in range(1, months + 1):
        clv = clv + F.col("expected_average_profit") * (F.col(f"_e{i}") - F.col(f"_e{i - 1}")) / (1.01 ** i)
    out = out.withColumn("clv", clv).drop(*[f"_e{i}" for i in range(months + 1)])
    mm = out.agg(F.min("clv").alias("lo"), F.max("clv").alias("hi")).first()
    out = out.withColumn("scaled_clv", scale_min_max("clv", mm["lo"] or 0.0, mm["hi"] or 0.0))
    return quantile_bins(out, "scaled_clv", ["D", "C", "B", "A"], "segment")


def customer_values(segments: DataFrame, historical: DataFrame, predicted: DataFrame) -> DataFrame:
    """Segment, historical value and predicted value of every customer in any of the three tables.

    Columns from a table that doesn't hold the customer are NULL."""
    rfm = segments.select("customer_id", "recency", "frequency", "monetary", "rfm_segment")
    past = historical.select("customer_id", "total_price", "cltv", F.col("segment").alias("cltv_segment"))
    future = predicted.select("customer_id", "expected_purc_1_month", "clv", F.col("segment").alias("clv_segment"))
    return rfm.join(past, "customer_id", "full").join(future, "customer_id", "full")


def approx_customers_by_country(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per country (fixed-size
    sketches merged map-side; relative standard deviation ``rsd``)."""
    return (lines.where(F.col("country").isNotNull())
            .groupBy("country")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("customers")))
