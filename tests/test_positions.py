"""Stored row positions: slices equal a plain sort, and the table is counted once."""

from __future__ import annotations

import tempfile

import pytest
from tidewater.sources.positions import RANGE_BITS, RowPositions

# Ids in clusters: dense over two ranges, negative, and far apart.
IDS = [*range(-70, -60), *range(100, 100 + (1 << RANGE_BITS) + 500), *(10 ** 12 + (i << RANGE_BITS) for i in range(9))]


def _write(spark, ids, path, mode="error", files=3):
    spark.createDataFrame([(i, f"n{i}") for i in ids], "row_id long, name string").repartition(files).write.parquet(
        path, mode=mode)


@pytest.fixture(scope="module")
def table(spark):
    folder = tempfile.mkdtemp()
    _write(spark, [*reversed(IDS), None], f"{folder}/rows of 1 day")
    return f"{folder}/rows of 1 day", f"{folder}/notes"


def _ids(df):
    return sorted(r.row_id for r in df.select("row_id").collect())


def test_planning_reads_no_rows(spark, table):
    path, notes = table
    read = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.read.parquet(path)
    head = RowPositions(spark, path, "row_id", notes).between(rows.mapInArrow(watched, rows.schema), 0, 12)
    assert read.value == 0
    assert _ids(head) == IDS[:12] and read.value > 0


def test_added_files_are_counted_once_and_replaced_ones_anew(spark):
    folder = tempfile.mkdtemp()
    path, notes = f"{folder}/t", f"{folder}/notes"

    def first(k):
        return _ids(RowPositions(spark, path, "row_id", notes).between(spark.read.parquet(path), 0, k))

    _write(spark, range(0, 100, 2), path, files=2)
    assert first(3) == [0, 2, 4] and spark.read.parquet(notes).count() == 2
    _write(spark, range(1, 100, 2), path, "append", files=1)
    assert first(60) == list(range(60)) and spark.read.parquet(notes).count() == 3
    assert first(3) == [0, 1, 2] and spark.read.parquet(notes).count() == 3
    _write(spark, range(500, 510), path, "overwrite", files=1)
    assert first(60) == list(range(500, 510))
    # Another session noted the same files at the same time.
    spark.read.parquet(notes).drop("added").write.parquet(f"{notes}/added=again")
    assert first(4) == [500, 501, 502, 503]


def test_empty_table(spark):
    folder = tempfile.mkdtemp()
    _write(spark, [], f"{folder}/t")
    positions = RowPositions(spark, f"{folder}/t", "row_id", f"{folder}/notes")
    assert positions.between(spark.read.parquet(f"{folder}/t"), 0, 5).count() == 0
