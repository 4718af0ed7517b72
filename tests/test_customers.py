"""Purchase and spend model fits against a direct evaluation of their
objectives, and the expected-purchase series against plain summation."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tessera.operators import customers


def _summary(spark, seed=3, n=300):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        T = rng.randint(10, 100) / 7.0 * 7
        x = rng.randint(2, 15)
        tx = rng.uniform(0, T)
        rows.append((i, float(tx), float(T), x, rng.uniform(5, 200)))
    return spark.createDataFrame(rows, "customer_id long, recency double, T double, frequency long, monetary double"), rows


def _bgnbd_obj(p, rows, pen=0.001):
    r, al, a, b = p
    tot = 0.0
    for _, tx, T, x, _m in rows:
        ll = (math.lgamma(r + x) - math.lgamma(r) + r * math.log(al) + math.lgamma(b + x) - math.lgamma(b)
              - math.lgamma(a + b + x) + math.lgamma(a + b))
        la = -(r + x) * math.log(al + T)
        lb = math.log(a) - math.log(b + x - 1) - (r + x) * math.log(al + tx)
        m = max(la, lb)
        tot += ll + m + math.log(math.exp(la - m) + math.exp(lb - m))
    return -tot / len(rows) + pen * sum(v * v for v in p)


def _gg_obj(p, rows, pen=0.01):
    pp, q, g = p
    tot = 0.0
    for _, _tx, _T, x, m in rows:
        tot += (math.lgamma(pp * x + q) - math.lgamma(pp * x) - math.lgamma(q) + q * math.log(g)
                + (pp * x - 1) * math.log(m) + pp * x * math.log(x) - (pp * x + q) * math.log(g + m * x))
    return -tot / len(rows) + pen * sum(v * v for v in p)


def _is_minimum(obj, p, rows):
    f0 = obj(p, rows)
    for i in range(len(p)):
        for h in (1e-4, -1e-4):
            q = list(p)
            q[i] *= 1 + h
            assert obj(q, rows) >= f0 - 1e-10
    return f0


def test_bg_nbd_fit_is_the_minimum(spark):
    df, rows = _summary(spark)
    fit = customers.fit_bg_nbd(df).first()
    p = [fit.r, fit.alpha, fit.a, fit.b]
    f0 = _is_minimum(_bgnbd_obj, p, rows)
    assert abs(f0 - fit.objective) <= 1e-6 * abs(f0)


def test_gamma_gamma_fit_is_the_minimum(spark):
    df, rows = _summary(spark, seed=9)
    fit = customers.fit_gamma_gamma(df).first()
    p = [fit.p, fit.q, fit.gamma]
    f0 = _is_minimum(_gg_obj, p, rows)
    assert abs(f0 - fit.objective) <= 1e-6 * abs(f0)


def _expected(t, r, al, a, b, x, tx, T):
    A, B, C = r + x, b + x, a + b + x - 1
    z = t / (al + T + t)
    term, s = 1.0, 0.0
    for n in range(5000):
        s += term
        term *= (A + n) * (B + n) / ((C + n) * (n + 1)) * z
    head = ((al + T) / (al + T + t)) ** (r + x) * s
    den = 1 + (a / (b + x - 1) * ((al + T) / (al + tx)) ** (r + x) if x > 0 else 0)
    return (a + b + x - 1) / (a - 1) * (1 - head) / den


def test_expected_purchases_match_direct_series(spark):
    rows = [(1, 3.0, 20.0, 2), (2, 0.0, 5.0, 3), (3, 40.0, 60.0, 12)]
    df = spark.createDataFrame([(i, tx, T, x, 10.0) for i, tx, T, x in rows],
                               "customer_id long, recency double, T double, frequency long, monetary double")
    got = {r.customer_id: r for r in customers.expected_purchases(df).collect()}
    for i, tx, T, x in rows:
        assert abs(got[i].expected_purc_1_week - _expected(1, 2, 10, 0.5, 3, x, tx, T)) < 1e-9
        assert abs(got[i].expected_purc_1_month - _expected(4, 2, 10, 0.5, 3, x, tx, T)) < 1e-9
        assert 0 <= got[i].expected_purc_1_week <= got[i].expected_purc_1_month


def test_expected_purchases_of_long_horizons_converge(spark):
    """New customers and a horizon far beyond their age make the series slow."""
    df = spark.createDataFrame([(0.1, 0.2, 2), (3.0, 9.0, 40)], "tx double, T double, x long")
    for a in (0.5, 3.5):
        got = df.select("tx", "T", "x", customers.expected_purchases_expr(
            52.0, 2.0, 0.5, a, 3.0, F.col("x"), F.col("tx"), F.col("T")).alias("e")).collect()
        for r in got:
            want = _expected(52.0, 2.0, 0.5, a, 3.0, r.x, r.tx, r.T)
            assert math.isclose(r.e, want, rel_tol=1e-7)


def test_customer_value_table_keeps_every_customer_once(spark, mid_dir):
    from tessera.plans import retail
    got = retail.customer_value_table(spark, mid_dir).toPandas()
    assert got["customer_id"].is_unique
    for job, column in ((retail.rfm_segments, "rfm_segment"), (retail.cltv_historical, "total_price"),
                        (retail.lifetime_summary, "clv_segment")):
        ids = {r[0] for r in job(spark, mid_dir).select("customer_id").collect()}
        assert ids == set(got.loc[got[column].notna(), "customer_id"]) and ids


def test_rfm_scores_skip_cancellations(spark):
    import datetime as dt
    lines = spark.createDataFrame([
        ("1", "A", "d", 2, dt.datetime(2011, 12, 1), 1.0, 10, "UK"),
        ("C2", "A", "d", -2, dt.datetime(2011, 12, 2), 1.0, 10, "UK"),
        ("3", "A", None, 2, dt.datetime(2011, 12, 3), 1.0, 11, "UK"),
        ("4", "A", "d", 1, dt.datetime(2011, 11, 1), 5.0, 12, "UK")],
        "invoice string, stock_code string, description string, quantity bigint, invoice_date timestamp_ntz, "
        "price double, customer_id bigint, country string")
    out = {r.customer_id: r for r in customers.rfm_scores(lines).collect()}
    assert set(out) == {10, 12}
    assert out[10].recency == 10 and out[10].frequency == 1 and out[10].monetary == 2.0
    assert out[10].recency_score == 5 and out[12].recency_score == 1
    assert np.isfinite(out[12].monetary) and F is not None


def test_segment_moves_add_up(spark, mid_dir):
    from tessera.plans import retail
    moves = retail.segment_moves(spark, mid_dir).toPandas()
    scores = retail.rfm_segments(spark, mid_dir).toPandas()
    assert not (moves["segment_before"].isna() & moves["segment_now"].isna()).any()
    now = moves[moves["segment_now"].notna()]
    assert now["customers"].sum() == len(scores)
    assert abs(now["monetary_now"].sum() - scores["monetary"].sum()) < 1e-4
    assert moves.loc[moves["segment_before"].isna(), "monetary_before"].isna().all()
    assert (moves["segment_before"].notna() & moves["segment_now"].notna()).any()


def test_segments_are_text_where_no_value_is_known(spark):
    from tessera.functions.columns import bin_by_edges
    df = spark.createDataFrame([(None,)], "v double").select(bin_by_edges("v", [None] * 3, ["a", "b"]).alias("bin"))
    assert df.dtypes == [("bin", "string")] and df.first()[0] is None
