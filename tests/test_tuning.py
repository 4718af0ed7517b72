"""Study analysis against direct Python evaluation on the small tables."""

from __future__ import annotations

import statistics

import pandas as pd

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators import stats


def _brute_prune(trials: pd.DataFrame, steps: pd.DataFrame, warmup=10, startup=5):
    steps = steps.drop_duplicates(["study", "trial", "step"])
    trials = trials.drop_duplicates(["study", "trial"])
    out = {}
    for (study, trial), own in steps.groupby(["study", "trial"]):
        meta = trials[(trials.study == study) & (trials.trial == trial)]
        if meta.empty:
            continue
        maximize = meta.direction.iloc[0] == "maximize"
        done = trials[(trials.study == study) & (trials.state == "COMPLETE") & (trials.trial < trial)]
        prune = None
        best = None
        for step, value in own.sort_values("step")[["step", "value"]].itertuples(index=False):
            best = value if best is None else (max(best, value) if maximize else min(best, value))
            if step < warmup or len(done) < startup:
                continue
            ref = steps[(steps.study == study) & (steps.step == step) & (steps.trial.isin(done.trial))]
            if ref.empty:
                continue
            med = statistics.median(ref.value.tolist())
            if (best < med) if maximize else (best > med):
                prune = step
                break
        out[(study, trial)] = prune
    return out


def test_equal_bins_match_ntile_and_running_minimum_matches_a_window(spark):
    sizes = {"a": 103, "b": 5, "c": 3, None: 11}
    rows = [(g, i, float((i * 37) % 101)) for g, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "g string, i int, x double")
    order = Window.partitionBy("g").orderBy("i")
    want = df.withColumn("bin", F.ntile(5).over(order)).withColumn("least", F.min("x").over(order)).collect()
    got = stats.running_minimum(stats.equal_bins(df, ["g"], ["i"], 5, "bin"), ["g"], "i", "x", "least").collect()
    assert len(got) == len(rows) and set(got) == set(want)
