"""CSV files with a header, read under a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv_declared(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read CSV with a header under ``schema``.

    ``enforceSchema=false`` makes Spark check every file's header against the
    schema's column names, and FAILFAST rejects a malformed row instead of
    turning it into NULLs."""
    return (spark.read.option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
            .option("escape", '"').schema(schema).csv(path))


def header_matches(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """True when the first line of every file equals the schema's column names."""
    first = spark.read.text(path).where("value != ''")
    names = ",".join(schema.fieldNames())
    heads = first.selectExpr("input_file_name() as f", "value").groupBy("f").agg({"value": "first"}).collect()
    return all(r[1] == names for r in heads)


def write_csv(df: DataFrame, path: str, columns: list[str]) -> str:
    df.select(*columns).write.mode("overwrite").option("header", True).csv(path)
    return path
