"""The invoice-line stream stays exact across a stop and a restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tessera.streaming import retail as stream
from tests.helpers import assert_same_rows


def _split_source(spark, small_dir, folder, parts=4):
    lines = spark.read.parquet(f"{small_dir}/retail_lines.parquet")
    pieces = lines.randomSplit([1.0] * parts, seed=5)
    paths = []
    for i, p in enumerate(pieces):
        tmp = os.path.join(folder, f"staging{i}")
        p.coalesce(1).write.parquet(tmp)
        paths.append(tmp)
    return lines, paths


def _publish(paths, source, which):
    for i in which:
        for name in os.listdir(paths[i]):
            if name.endswith(".parquet"):
                os.link(os.path.join(paths[i], name), os.path.join(source, f"part{i}-{name}"))


def test_ingest_restart_has_no_loss_or_repeat(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="tessera-stream-")
    source = os.path.join(folder, "source")
    os.makedirs(source)
    lines, paths = _split_source(spark, small_dir, folder)
    out, ckpt = os.path.join(folder, "out"), os.path.join(folder, "ckpt")
    _publish(paths, source, [2, 0])
    stream.run_ingest(spark, source, out, ckpt, max_files_per_trigger=1)
    _publish(paths, source, [3, 1])
    stream.run_ingest(spark, source, out, ckpt, max_files_per_trigger=1)
    got = stream.read_ingested(spark, out).toPandas()
    want = stream.status(lines).toPandas()
    assert_same_rows(got, want)


def test_country_daily_restart_equals_batch_aggregate(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="tessera-stream-")
    source = os.path.join(folder, "source")
    os.makedirs(source)
    lines, paths = _split_source(spark, small_dir, folder)
    out, ckpt = os.path.join(folder, "out"), os.path.join(folder, "ckpt")
    _publish(paths, source, [3])
    stream.run_country_daily(spark, source, out, ckpt)
    _publish(paths, source, [0, 1, 2])
    stream.run_country_daily(spark, source, out, ckpt, max_files_per_trigger=2)
    got = stream.read_country_daily(spark, out).toPandas()
    from tessera.operators.customers import LINE_COLUMNS, no_nulls, not_cancelled
    kept = lines.where(no_nulls(LINE_COLUMNS) & not_cancelled())
    want = kept.groupBy("country", F.to_date("invoice_date").alias("invoice_day")).agg(
        F.count("*").alias("lines"), F.count_distinct("invoice").alias("invoices"),
        F.sum(F.col("quantity") * F.col("price")).alias("revenue")).toPandas()
    assert_same_rows(got, want)


def test_late_file_with_old_timestamp_still_counts(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="tessera-stream-")
    source = os.path.join(folder, "source")
    os.makedirs(source)
    lines, paths = _split_source(spark, small_dir, folder, parts=2)
    out, ckpt = os.path.join(folder, "out"), os.path.join(folder, "ckpt")
    _publish(paths, source, [0])
    stream.run_ingest(spark, source, out, ckpt)
    _publish(paths, source, [1])
    for name in os.listdir(source):
        if name.startswith("part1-"):
            os.utime(os.path.join(source, name), (86_400, 86_400))  # stamped in 1970
    stream.run_ingest(spark, source, out, ckpt)
    assert stream.read_ingested(spark, out).count() == lines.count()


def test_stream_jobs_read_a_file_and_a_folder(spark, small_dir, tmp_path):
    from tessera.plans import streams
    lines = spark.read.parquet(f"{small_dir}/retail_lines.parquet")
    lines.repartition(3).write.parquet(str(tmp_path / "retail_lines.parquet"))
    for folder in (small_dir, str(tmp_path)):
        assert streams.retail_stream_ingest(spark, folder).count() == lines.count()
        assert streams.retail_stream_country_daily(spark, folder).count() > 0
