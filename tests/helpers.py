"""Small frames in the message layout for unit tests."""

from __future__ import annotations

import datetime as dt

from tidewater.schemas import MESSAGE

T0 = dt.datetime(2025, 6, 2, 0, 0, 0)


def messages(spark, values, topic="order.requests", times=None):
    rows = []
    for i, v in enumerate(values):
        ts = times[i] if times else T0 + dt.timedelta(seconds=i)
        rows.append((topic, 0, i, None, v, ts))
    return spark.createDataFrame(rows, MESSAGE)
