"""Text built from columns: request URLs, map text and reply payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The order feed endpoint that answers ``recordCount=N`` with order lines.
FEED_URL = "http://feed.example.invalid/kafkaMsg/mysql/getData"

# Seed of the stable page offset hash.
PAGE_SEED = 20200420
PAGE_COUNT = 100


def query_string(params: Column) -> Column:
    """``?k=v&k=v`` from a ``map<string,string>``, keys and values
    form-encoded (space as '+', '&' as %26); '' for a NULL or empty map."""
    pairs = F.transform(
        F.map_entries(params),
        lambda e: F.concat(F.url_encode(e["key"]), F.lit("="),
                           F.url_encode(F.coalesce(e["value"], F.lit(""))))
    )
    joined = F.array_join(pairs, "&")
    return F.when(F.coalesce(F.size(params), F.lit(0)) > 0, F.concat(F.lit("?"), joined)).otherwise(F.lit(""))


def with_query(base: str | Column, params: Column) -> Column:
    b = F.lit(base) if isinstance(base, str) else base
    return F.concat(b, query_string(params))


def feed_url(record_count: Column, base: str = FEED_URL) -> Column:
    """The order feed URL asking for ``record_count`` lines.  The count is
    an integer, whose decimal digits form-encode to themselves, so the one
    parameter is appended directly (:func:`query_string` builds general
    parameter maps)."""
    return F.concat(F.lit(f"{base}?recordCount="), record_count.cast("int").cast("string"))


def page_offset(key: Column, seed: int = PAGE_SEED, pages: int = PAGE_COUNT) -> Column:
    """A page offset in ``[0, pages)`` that depends only on ``key`` and
    ``seed``: equal keys get equal offsets on every run and task retry."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(pages)).cast("int")


def map_text(m: Column) -> Column:
    """A map as ``{k1=v1, k2=v2}`` with entries sorted by key (binary
    order); '{}' when empty."""
    entries = F.array_sort(F.map_entries(m))
    items = F.transform(entries, lambda e: F.concat(
        e["key"], F.lit("="), F.coalesce(e["value"].cast("string"), F.lit("null"))))
    return F.concat(F.lit("{"), F.array_join(items, ", "), F.lit("}"))


def json_pair(f0: Column, f1: Column) -> Column:
    """``{"f0": ..., "f1": ...}`` with NULLs written as JSON null."""
    return F.to_json(F.struct(f0.alias("f0"), f1.alias("f1")), {"ignoreNullFields": "false"})


# Body of the SQL function registered by :func:`register_sql_functions`.
MAP_TO_STRING_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION map_to_string(m MAP<STRING, DOUBLE>)
RETURNS STRING
RETURN concat('{', array_join(transform(array_sort(map_entries(m)),
                                        e -> concat(e.key, '=', coalesce(cast(e.value AS STRING), 'null'))),
                              ', '), '}')
"""


def register_sql_functions(spark) -> None:
    """Register ``map_to_string(map)`` for SQL queries over the session's
    views: the same text as :func:`map_text`."""
    spark.sql(MAP_TO_STRING_SQL)
