"""Invoice lines as a stream of Parquet files.

Both jobs keep their results exact across stops and restarts: the file
source records which files each micro-batch took in the checkpoint, and
every batch writes its output under its own batch id (overwritten if the
batch is replayed), so nothing is lost or written twice.  No watermark is
set, so late rows always count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.customers import LINE_COLUMNS, no_nulls, not_cancelled

RETAIL_SCHEMA = ("invoice string, stock_code string, description string, quantity bigint, "
                 "invoice_date timestamp_ntz, price double, customer_id bigint, country string")


def line_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    # files stamped long ago still count (the default age limit would skip them); the price is a
    # list of seen files that is never trimmed
    reader = (spark.readStream.schema(RETAIL_SCHEMA).option("pathGlobFilter", glob)
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def status(df: DataFrame) -> DataFrame:
    s = (F.when(~no_nulls(LINE_COLUMNS), "rejected").when(~not_cancelled(), "cancelled").otherwise("accepted"))
    return df.withColumn("status", s)


def run_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, glob: str = "*.parquet",
               max_files_per_trigger: int | None = None) -> None:
    """Drain the available files: accepted lines to ``out_dir/accepted``,
    rejected and cancelled ones to ``out_dir/quarantine``."""
    lines = status(line_stream(spark, source_dir, glob, max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.where("status = 'accepted'").write.mode("overwrite").parquet(f"{out_dir}/accepted/batch={batch_id}")
        batch.where("status <> 'accepted'").write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        batch.unpersist()

    q = (lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    cols = LINE_COLUMNS + ["status"]
    parts = []
    for name in ("accepted", "quarantine"):
        try:
            parts.append(spark.read.schema(RETAIL_SCHEMA + ", status string, batch long").parquet(f"{out_dir}/{name}"))
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
    if not parts:
        return spark.createDataFrame([], RETAIL_SCHEMA + ", status string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*cols)


def run_country_daily(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> None:
    """Per micro-batch, partial totals at (country, day, invoice) grain are
    written under the batch id; distinct invoices stay exact when merged."""
    lines = line_stream(spark, source_dir, glob, max_files_per_trigger)
    counted = lines.where(no_nulls(LINE_COLUMNS) & not_cancelled())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy("country", F.to_date("invoice_date").alias("invoice_day"), "invoice").agg(
            F.count(F.lit(1)).alias("lines"), F.sum(F.col("quantity") * F.col("price")).alias("revenue"))
        part.write.mode("overwrite").parquet(f"{out_dir}/partials/batch={batch_id}")

    q = (counted.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_country_daily(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "country string, invoice_day date, invoice string, lines bigint, revenue double, batch long"
    try:
        parts = spark.read.schema(schema).parquet(f"{out_dir}/partials")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        parts = spark.createDataFrame([], schema)
    return parts.groupBy("country", "invoice_day").agg(
        F.sum("lines").cast("long").alias("lines"), F.count_distinct("invoice").alias("invoices"),
        F.sum("revenue").alias("revenue"))
