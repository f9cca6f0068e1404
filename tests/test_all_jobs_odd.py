"""Every job runs over the table copy with NULLs, repeated rows and repeated
keys, and returns the columns it documents."""

from __future__ import annotations

import os

import pytest

from tidewater.plans import  streams


def test_validation_and_quarantine_partition_messages(spark, odd):
    accepted = streams.land_request_stream(spark, odd).count()
    rejected = streams.quarantine_bad_requests(spark, odd).count()
    from tidewater.sources.tables import read_table
    assert accepted + rejected == read_table(spark, odd, "request_msgs").count()
