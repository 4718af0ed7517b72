"""Typed snapshots: read training and scoring CSV files under a declared
schema, stack them by name, narrow integer types and write Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.operators import features
from tessera.session import work_path, write_table
from tessera.sources.csv import read_csv_declared

BINARY_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(f"f{i}", T.DoubleType()) for i in range(25)]
    + [T.StructField(f"f{i}", T.LongType()) for i in range(25, 35)]
    + [T.StructField("target", T.DoubleType())])


def load_snapshot(spark: SparkSession, train_path: str, test_path: str,
                  schema: T.StructType = BINARY_SCHEMA, report: dict | None = None) -> DataFrame:
    """Stack train and test (without the target) by name, narrow integers as
    the downcast plan says, report bytes before and after, write Parquet."""
    train = read_csv_declared(spark, train_path, schema)
    test_schema = T.StructType([f for f in schema.fields if f.name != "target"])
    test = read_csv_declared(spark, test_path, test_schema)
    stacked = train.unionByName(test, allowMissingColumns=True).select(*schema.fieldNames())
    plan = features.downcast_plan(stacked)
    totals = plan.agg({"bytes_before": "sum", "bytes_after": "sum"}).first()
    if report is not None:
        report["bytes_before"], report["bytes_after"] = totals[0], totals[1]
    base = work_path(spark, "snapshot")
    write_table(plan, base + "/memory_report")
    return write_table(features.apply_downcast(stacked, plan), base + "/table")
