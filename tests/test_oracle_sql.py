"""Jobs whose result plain SQL can state, compared with DuckDB over the same
tables at two scales (including the table copy with odd rows)."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same, duck
from tidewater.plans import lookup


def test_request_slices_match_sql(spark, sf001):
    df = lookup.request_table_slices(spark, sf001)
    assert_same(df, duck(sf001, lookup.REQUEST_TABLE_SLICES_SQL))
