"""Slices, sums and running totals against brute-force Python, with blocks of
the usual size and with blocks of two rows, so that slices end inside them."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from tidewater.operators import numbering, slices
from tidewater.plans import lookup
from tidewater.sources.tables import read_table

AMOUNTS = [(1, "A", 1.5), (2, "A", 2.25), (3, "B", 4.0), (5, "C", 8.0)]


@pytest.fixture
def small(spark):
    o = spark.createDataFrame(AMOUNTS, "row_id bigint, order_no string, money float")
    r = spark.createDataFrame([(0, 0, "r0", 0, 0), (0, 1, "r2", 2, 1), (0, 2, "r99", 99, 0),
                               (0, 3, "r3", 3, 0), (0, 4, "r3", 3, 0)],
                              "kafka_partition int, kafka_offset bigint, request_id string, record_count int, offset int")
    return o, r


@pytest.fixture(params=[slices.BLOCK, 2])
def path(request, monkeypatch):
    monkeypatch.setattr(slices, "BLOCK", request.param)
    monkeypatch.setattr(slices, "BLOCK_RUN", request.param)


def test_first_n_sums(spark, small, path):
    o, r = small
    got = {x.request_id: x.total for x in slices.first_n_sums(r, o).collect()}
    assert got == {"r0": None, "r2": 3.75, "r99": 15.75, "r3": 7.75}


def test_first_n_totals(spark, small, path):
    o, r = small
    got = sorted((x.kafka_offset, x.order_no, x.total, x.lines) for x in slices.first_n_order_totals(r, o).collect())
    assert got == [(1, "A", 3.75, 2), (2, "A", 3.75, 2), (2, "B", 4.0, 1), (2, "C", 8.0, 1),
                   (3, "A", 3.75, 2), (3, "B", 4.0, 1), (4, "A", 3.75, 2), (4, "B", 4.0, 1)]


def test_page_totals(spark, small, path):
    o, r = small
    got = sorted((x.kafka_offset, x.order_no, x.total) for x in slices.page_order_totals(r, o).collect())
    assert got == [(1, "A", 2.25), (1, "B", 4.0), (2, "A", 3.75), (2, "B", 4.0), (2, "C", 8.0),
                   (3, "A", 3.75), (3, "B", 4.0), (4, "A", 3.75), (4, "B", 4.0)]


def test_slices_with_offsets(spark, small, path):
    o, r = small
    got = sorted((x.kafka_offset, x.pos, x.row_id) for x in slices.request_slices(r, o, off="offset").collect())
    assert got == [(1, 2, 2), (1, 3, 3), (2, 1, 1), (2, 2, 2), (2, 3, 3), (2, 4, 5),
                   (3, 1, 1), (3, 2, 2), (3, 3, 3), (4, 1, 1), (4, 2, 2), (4, 3, 3)]


def test_number_rows_chunked(spark):
    df = spark.range(0, 1000, 7).withColumnRenamed("id", "row_id")
    out = numbering.number_rows(df, "row_id", sums={"cum": "row_id"}, chunks=11).collect()
    got = sorted((x.row_id, x.pos, x.cum) for x in out)
    running = 0
    for i, (rid, pos, cum) in enumerate(got):
        running += rid
        assert pos == i + 1 and cum == running


def test_keyed_running_sum_chunked(spark):
    rows = [(i, "HOT" if i % 3 else f"K{i % 7}", None if i % 11 == 0 else float(i)) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "row_id bigint, k string, v double")
    got = {x.row_id: x.r for x in numbering.running_per_key(df, "k", ["row_id"], {"r": ("sum", "v")}, chunks=23).collect()}
    acc = defaultdict(float)
    for rid, k, v in rows:
        acc[k] += v or 0.0
        assert (got[rid] or 0.0) == pytest.approx(acc[k])


def test_page_sums_job_matches_brute_force(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    got = sorted((x.kafka_partition, x.kafka_offset, x.order_no or "", round(x.total or 0, 4))
                 for x in lookup.page_sums_per_order(spark, data_dir).collect())
    offsets = {(x.kafka_partition, x.kafka_offset): (x.offset, x.request_id)
               for x in lookup.request_page_offsets(spark, data_dir).collect()}
    acc = {(x.kafka_partition, x.kafka_offset): x.record_count
           for x in lookup.validate_requests(spark, data_dir).collect() if x.accepted}
    table = sorted((x.row_id, x.order_no, x.money) for x in read_table(spark, data_dir, "order_rows").collect())
    want = []
    for key, n in acc.items():
        off = offsets[key][0]
        groups = defaultdict(list)
        for _rid, no, m in table[off:off + n]:
            groups[no].append(m)
        for no, ms in groups.items():
            vals = [m for m in ms if m is not None]
            want.append((*key, no or "", round(sum(vals), 4) if vals else 0))
    assert got == sorted(want)


def test_offsets_are_stable_and_in_range(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    a = {(x.request_id, x.offset) for x in lookup.request_page_offsets(spark, data_dir).collect()}
    b = {(x.request_id, x.offset) for x in lookup.request_page_offsets(spark, data_dir).collect()}
    assert a == b and all(0 <= o < 100 for _, o in a)
    assert len({rid for rid, _ in a}) == len(a)


def test_all_zero_counts_give_no_slices(spark, small, path):
    o, _ = small
    r = spark.createDataFrame([(0, 0, "z", 0, 0), (0, 1, "z", 0, 5)],
                              "kafka_partition int, kafka_offset bigint, request_id string, record_count int, offset int")
    assert slices.request_slices(r, o).count() == 0
    assert slices.first_n_order_totals(r, o).count() == 0
    assert [x.total for x in slices.first_n_sums(r, o).collect()] == [None, None]
    assert slices.page_order_totals(r, o).count() == 0


def test_counts_up_to_the_largest_integer(spark, small):
    o, _ = small
    r = spark.createDataFrame([(0, 2 ** 31 - 1, 99), (1, 2 ** 31 - 1, 2)], "id int, record_count int, offset int")
    assert sorted((x.id, x.row_id) for x in slices.request_slices(r, o, off="offset").collect()) == [(1, 3), (1, 5)]
    assert slices.first_n_order_totals(r, o).count() == 6


def test_long_slices_match_brute_force(spark):
    """Slices that start and end inside blocks, over several blocks."""
    table = [(i, f"K{i % 5}", None if i % 13 == 0 else float(i)) for i in range(1, 3001)]
    o = spark.createDataFrame(table, "row_id long, order_no string, money double")
    asked = [(0, 700, 100), (1, 256, 256), (2, 512, 0), (3, 9999, 2999), (4, 3000, 1), (5, 700, 100), (6, 10, 5000)]
    r = spark.createDataFrame(asked, "id int, record_count int, offset int")
    want = {}
    for i, n, off in asked:
        for _, no, money in table[off:off + n]:
            total, lines = want.get((i, no), (0.0, 0))
            want[i, no] = (total + (money or 0.0), lines + 1)
    got = {(x.id, x.order_no): (x.total, x.lines) for x in slices.page_order_totals(r, o).collect()}
    assert got == want


def test_page_last_group_totals(spark, small, path):
    o, r = small
    got = sorted((x.kafka_offset, x.total) for x in slices.page_last_group_totals(r, o).collect())
    assert got == [(1, 4.0), (2, 8.0), (3, 4.0), (4, 4.0)]


def test_page_sum_replies_match_page_sums(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    groups = defaultdict(list)
    for x in lookup.page_sums_per_order(spark, data_dir).collect():
        if x.order_no is not None:
            groups[(x.kafka_partition, x.kafka_offset)].append((x.order_no, x.total))
    want = {k: max(v)[1] for k, v in groups.items()}
    got = {(x.kafka_partition, x.kafka_offset): x.f1 for x in lookup.page_sum_replies(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    assert all((got[k] is None and want[k] is None) or got[k] == pytest.approx(want[k]) for k in want)


def test_number_rows_with_clustered_ids(spark):
    """Most ids sit in a narrow range and a few far away: chunks stay even,
    and numbering stays exact."""
    ids = list(range(1, 2001)) + [10 ** 9 + i for i in range(5)]
    df = spark.createDataFrame([(i, float(i % 7)) for i in ids], "row_id long, v double")
    tagged = numbering.in_chunks(df, ["row_id"], 40)
    biggest = tagged.groupBy("_chunk").count().agg({"count": "max"}).first()[0]
    assert biggest <= 200
    out = numbering.number_rows(df, "row_id", sums={"cum": "v"}, chunks=40).collect()
    got = sorted((r.row_id, r.pos, r.cum) for r in out)
    running = 0.0
    for i, (rid, pos, cum) in enumerate(got):
        running += rid % 7
        assert pos == i + 1 and cum == pytest.approx(running)
    keyed = numbering.running_per_key(df.withColumn("k", df.row_id % 3), "k", ["row_id"], {"r": ("sum", "v")}, chunks=40)
    acc = defaultdict(float)
    want = {}
    for rid in sorted(ids):
        acc[rid % 3] += rid % 7
        want[rid] = acc[rid % 3]
    assert all(r.r == pytest.approx(want[r.row_id]) for r in keyed.collect())


def test_order_rows_are_sent_to_the_requests(spark):
    r = spark.range(5).selectExpr("id AS request_id", "CAST(id AS INT) AS record_count")
    o = spark.range(1, 5000).selectExpr("id AS row_id", "CAST(id AS STRING) AS order_no", "CAST(1 AS FLOAT) AS money")
    plan = slices.request_slices(r, o)._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" in plan and "BuildLeft" not in plan


def test_few_slices_are_spread_over_all_partitions(spark, small):
    o, r = small
    found = slices.page_order_totals(r, o)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(xxhash64(_lo" in found and "REPARTITION_BY_NUM" in found


@pytest.mark.parametrize("sent", [0, slices.SENT_ROWS])
def test_long_slices_are_joined_by_a_shuffle(spark, small, path, monkeypatch, sent):
    monkeypatch.setattr(slices, "SENT_ROWS", sent)
    o, r = small
    rows = slices.request_slices(r, o, off="offset")
    assert ("SortMergeJoin" in rows._jdf.queryExecution().executedPlan().toString()) == (sent == 0)
    assert sorted((x.kafka_offset, x.pos) for x in rows.collect()) == [
        (1, 2), (1, 3), *((2, p) for p in range(1, 5)), *((k, p) for k in (3, 4) for p in range(1, 4))]
    totals = {(x.kafka_offset, x.order_no): x.total for x in slices.page_order_totals(r, o).collect()}
    assert totals == {(1, "A"): 2.25, (1, "B"): 4.0, (2, "A"): 3.75, (2, "B"): 4.0, (2, "C"): 8.0,
                      (3, "A"): 3.75, (3, "B"): 4.0, (4, "A"): 3.75, (4, "B"): 4.0}
    last = {x.kafka_offset: x.total for x in slices.page_last_group_totals(r, o).collect()}
    assert last == {1: 4.0, 2: 8.0, 3: 4.0, 4: 4.0}


def test_greatest_order_numbers_are_found_on_all_partitions(spark, small, monkeypatch):
    plans = []
    monkeypatch.setattr(slices, "cut_lineage", lambda df: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or df)
    o, r = small
    slices.page_last_group_totals(r, o)
    assert "hashpartitioning(xxhash64(_lo" in plans[0] and "REPARTITION_BY_NUM" in plans[0]
