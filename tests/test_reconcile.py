from __future__ import annotations

from collections import defaultdict

import pytest

from tidewater.plans import payloads
from tidewater.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_both_sides_add_up(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = defaultdict(lambda: [0, 0, None, None])
    sides = (read_table(spark, data_dir, "order_rows"), payloads.conform_order_records(spark, data_dir))
    for side, rows in enumerate(sides):
        for r in rows.select("order_no", "money").collect():
            own = want[r.order_no]
            own[side] += 1
            if r.money is not None:
                own[2 + side] = (own[2 + side] or 0.0) + r.money
    got = payloads.reconcile_order_sources(spark, data_dir).collect()
    assert len(got) == len(want)
    for r in got:
        lines, topic, total, topic_total = want[r.order_no]
        assert (r.table_lines, r.topic_lines) == (lines, topic)
        assert r.table_total == pytest.approx(total, abs=1e-6) and r.topic_total == pytest.approx(topic_total, abs=1e-6)
