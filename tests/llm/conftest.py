"""Small tables with odd rows. All texts here are made up for the tests."""

from __future__ import annotations

import pytest


@pytest.fixture()
def table(spark, scratch_dir):
    """Write rows as a stored table and read it back."""
    made = []

    def write(rows, schema):
        path = f"{scratch_dir}/table-{len(made)}"
        made.append(path)
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        return spark.read.parquet(path)

    return write
