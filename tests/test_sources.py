"""CSV under a declared schema: the header is checked, values keep their types."""

from __future__ import annotations

import os
import tempfile

import pytest

from tessera.sources.csv import read_csv_declared

SCHEMA = "id bigint, x double"


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="tessera-csv-")
    with open(os.path.join(folder, "part.csv"), "w") as fh:
        fh.write(text)
    return folder


def test_declared_schema_reads_typed_values(spark):
    df = read_csv_declared(spark, _write("id,x\n1,0.5\n2,\n"), SCHEMA)
    assert [tuple(r) for r in df.orderBy("id").collect()] == [(1, 0.5), (2, None)]


def test_header_mismatch_is_rejected(spark):
    with pytest.raises(Exception):
        read_csv_declared(spark, _write("id,y\n1,0.5\n"), SCHEMA).collect()
