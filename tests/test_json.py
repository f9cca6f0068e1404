"""JSON shape checks and payload jobs on hand-made messages (all made up
for the tests)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from helpers import messages
from tidewater.functions import json as J
from tidewater.operators import payloads as pl


@pytest.mark.parametrize("value,shape", [
    ('{"a":1}', "object"), ("{}", "object"), ("[]", "array"), ('[1,{"a":2}]', "array"),
    ('"s"', "other"), ("3", "other"), ("null", "other"), ("true", "other"),
    ('  {"a":1}\n', "object"), ("", "invalid"), (None, "invalid"), ("{bad", "invalid"),
    ('{"a":1} xyz', "invalid"), ('{"a":1}]', "invalid"), ('{"a":1},0]', "invalid"), ('{"a":1},1]', "invalid"),
    ("{'a':'x'}", "invalid"), ("{a:1}", "invalid"), ('{"a":1 /*c*/}', "invalid"), ("NaN", "invalid"),
    ('{"a":1,"a":2}', "object"),
])
def test_shapes(spark, value, shape):
    got = messages(spark, [value]).select(J.shape_of("msg_value").alias("s")).first().s
    assert got == shape


def test_decode_orders(spark):
    values = ['{"type":"normal","orderNo":"SO1","money":"1.5","extra":1}',
              '{"orderNo":"SO1","orderNo":"SO2","money":3}',
              '{"orderNo":7,"money":"abc","zoneCode":"Z1"}',
              '[1]']
    rows = pl.decode_orders(messages(spark, values)).orderBy("kafka_offset").collect()
    assert (rows[0].order_no, rows[0].money, rows[0].type, rows[0].error) == ("SO1", 1.5, "normal", None)
    assert rows[0].product_name is None
    assert (rows[1].order_no, rows[1].money) == ("SO2", 3.0)
    assert (rows[2].order_no, rows[2].money, rows[2].zone_code) == (None, None, "Z1")
    assert rows[3].error == "malformed" and rows[3].order_no is None


def test_conform_binds_by_name(spark):
    dec = pl.decode_orders(messages(spark, ['{"zoneName":"N","zoneCode":"C","orderNo":"O"}']))
    row = pl.conform_orders(dec, keep=["kafka_offset"]).first()
    assert row.asDict() == {"kafka_offset": 0, "type": None, "order_no": "O", "product_name": None,
                            "money": None, "name": None, "zone_Code": "C", "zone_name": "N"}


def test_dated_payloads(spark):
    values = ['{"orderNo":"A","orderTime":"2020-04-20 01:02:03"}', '{"orderNo":"B","orderTime":"2020-04-20T01:02:03Z"}',
              '{"orderNo":"C"}', '{"orderNo":"D","orderTime":5}', "{bad"]
    rows = {r.order_no: r.order_time for r in pl.decode_dated(messages(spark, values)).collect()}
    assert rows == {"A": dt.datetime(2020, 4, 20, 1, 2, 3), "B": None, "C": None, "D": None}


def test_lenient(spark):
    values = ["{a:'x' /*c*/, orderNo:'SO1', money:'2.5'}", "{a:x}", '{"orderNo":"A","money":1} trailing',
              "[1]", '"s"', None, "/* lead */ {orderNo:'B'}"]
    rows = pl.decode_lenient(messages(spark, values)).orderBy("kafka_offset").collect()
    assert [(r.order_no, r.money, r.ok) for r in rows] == [
        ("SO1", 2.5, True), (None, None, False), ("A", 1.0, True), (None, None, False),
        (None, None, False), (None, None, False), ("B", None, True)]


def test_typed_fields(spark):
    values = ['{"orderNo":"A","money":3.9}', '{"orderNo":"B","money":"3"}', '{"orderNo":"C","money":null}',
              '{"orderNo":"D"}', '{"orderNo":"E","money":-3.9}', '{"orderNo":"F","money":"1.090e+01"}']
    rows = {r.order_no: (r.money_double, r.money_int, r.money_long)
            for r in pl.typed_fields(messages(spark, values)).collect()}
    assert rows == {"A": (3.9, 3, 3), "B": (3.0, 3, 3), "C": (None, None, None), "D": (None, None, None),
                    "E": (-3.9, -3, -3), "F": (10.9, 10, 10)}


def test_nested_values(spark):
    values = ['{"extra":{"channel":"app","tags":["t0",1],"coupon":{"v":12}}}', '{"extra":[1]}',
              '{"extra":{"tags":{"a":1}}}', '{"x":1}']
    rows = pl.nested_values(messages(spark, values)).orderBy("kafka_offset").collect()
    assert rows[0].extra == {"channel": '"app"', "tags": '["t0",1]', "coupon": '{"v":12}'}
    assert rows[0].tags == ['"t0"', "1"]
    assert rows[1].extra is None and rows[1].tags is None
    assert rows[2].extra == {"tags": '{"a":1}'} and rows[2].tags is None
    assert rows[3].extra is None and rows[3].tags is None


def test_patch(spark):
    values = ['{"note":"call first","extra":{"a":1},"currency":"USD"}', "[1]"]
    rows = pl.patch(messages(spark, values), set_props={"channel": "shop", "depot": "07", "currency": "CNY"},
                    remove=["note", "extra"]).orderBy("kafka_offset").collect()
    assert json.loads(rows[0].patched) == {"channel": "shop", "depot": "07", "currency": "CNY"}
    assert rows[1].patched is None


def test_export_round_trip(spark):
    df = spark.createDataFrame([("<b>&", None, 1.25, dt.datetime(2025, 6, 2, 1, 2, 3))],
                               "a string, c string, money float, created_at timestamp")
    text = df.select(pl.rows_to_json(["a", "c", "money", "created_at"]).alias("j")).first().j
    assert "<b>&" in text and json.loads(text) == {"a": "<b>&", "money": 1.25, "created_at": "2025-06-02 01:02:03"}


def test_to_variant_drops_nulls(spark):
    df = spark.createDataFrame([("x", None, 1.5)], "type string, order_no string, money float")
    row = df.select(F.to_json(pl.rows_to_variant(["type", "order_no", "money"])).alias("j")).first()
    assert json.loads(row.j) == {"type": "x", "money": 1.5}


def test_export_orders_json_round_trip(spark, data_root):
    import os
    from tidewater.plans import payloads as plans
    from tidewater.sources.tables import read_table
    data_dir = os.path.join(data_root, "odd")
    rows = {r.row_id: r for r in read_table(spark, data_dir, "order_rows").collect()}
    for r in plans.export_orders_json(spark, data_dir).collect():
        obj = json.loads(r.json)
        src = rows[r.row_id]
        for f in ["type", "order_no", "product_name", "name", "zone_Code", "zone_name"]:
            assert obj.get(f) == getattr(src, f) and (f in obj) == (getattr(src, f) is not None)
        assert (src.money is None and "money" not in obj) or obj["money"] == pytest.approx(src.money, rel=1e-6)
        assert obj["created_at"] == src.created_at.strftime("%Y-%m-%d %H:%M:%S")


def test_variant_conversions_respect_shape(spark):
    df = spark.createDataFrame([({"colour": "red"}, [1, 2])], "m map<string,string>, a array<int>")
    row = df.select(F.to_json(J.as_variant_object(F.col("m"), df.schema["m"].dataType)).alias("o"),
                    J.as_variant_object(F.col("a"), df.schema["a"].dataType).isNull().alias("o_null"),
                    F.to_json(J.as_variant_array(F.col("a"), df.schema["a"].dataType)).alias("arr")).first()
    assert json.loads(row.o) == {"colour": "red"} and row.o_null and json.loads(row.arr) == [1, 2]


@pytest.mark.parametrize("value,shape", [
    ('{"a":"\\u0000"}', "object"), ('{"a":1},"\\u0000"', "invalid"), ('{"a":1} ,"\\u0000"]', "invalid"),
    ('"\\u0000"', "other"), ('[1,"\\u0000"]', "array"), ('{"a":1},', "invalid"), ("1,", "invalid"),
])
def test_sentinel_cannot_be_spoofed(spark, value, shape):
    got = messages(spark, [value]).select(J.shape_of("msg_value").alias("s")).first().s
    assert got == shape


def test_decode_orders_fail_mode(spark):
    df = messages(spark, ['{"orderNo":"A"}', "[1]"])
    with pytest.raises(Exception):
        pl.decode_orders(df, on_error="fail").collect()
    good = messages(spark, ['{"orderNo":"A"}'])
    assert pl.decode_orders(good, on_error="fail").first().order_no == "A"
