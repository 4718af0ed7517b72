"""Streaming jobs over the invoice-line files of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import work_path
from tessera.sources.tables import read_table, table_path
from tessera.streaming import retail as stream


def _line_files(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Folder and name pattern of the line table's files; an error if there are none.

    The table is one file of ``data_dir`` or a folder of part files."""
    path = table_path(data_dir, "retail_lines")
    files = read_table(spark, data_dir, "retail_lines").inputFiles()
    if not files:
        raise FileNotFoundError(path)
    name = path.rsplit("/", 1)[1]
    return (data_dir, name) if files[0].endswith(f"/{name}") else (path, "*.parquet")


def retail_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the line files into accepted and quarantine tables; return both
    with each line's status."""
    base = work_path(spark, "stream_ingest")
    source, names = _line_files(spark, data_dir)
    stream.run_ingest(spark, source, base + "/out", base + "/checkpoint", names)
    return stream.read_ingested(spark, base + "/out")


def retail_stream_country_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_path(spark, "stream_daily")
    source, names = _line_files(spark, data_dir)
    stream.run_country_daily(spark, source, base + "/out", base + "/checkpoint", names)
    return stream.read_country_daily(spark, base + "/out")
