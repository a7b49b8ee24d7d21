"""Decoding and validation rules on small rows built here, odd ones included.

All records below are made up for the test.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.functions import pct, readable_size
from tidemark.operators import catalog, decode, monitoring
from tidemark.plans.shop import ShopLog

RAW = "topic string, partition int, offset bigint, msg_key string, message string, received_at timestamp"
T0 = datetime(2026, 11, 1, tzinfo=timezone.utc)


def _raw(spark, messages, topic="shop.public.orders"):
    rows = [(topic, 0, i, None, m, T0) for i, m in enumerate(messages)]
    return spark.createDataFrame(rows, RAW)


def _order(**over):
    img = {"id": 7, "customer_id": 3, "status": "paid", "total_amount": "10.50",
           "created_at": "2026-10-20T10:00:00.123456+07:00", "updated_at": "2026-10-20T03:00:00Z"}
    img.update(over)
    return img


def _env(op="c", after=None, before=None, lsn=500, ts_ms=1792000000000, wrapped=True, **extra):
    source = {"table": "orders", "txId": 9}
    if lsn is not ...:
        source["lsn"] = lsn
    env = {"before": before, "after": after, "op": op, "ts_ms": ts_ms, "source": source, **extra}
    return json.dumps({"schema": None, "payload": env} if wrapped else env)


def test_dead_letter_reasons(spark):
    messages = [
        None,
        "   ",
        "{oops",
        json.dumps(_order())[:-5],
        _env(after=_order()) + " trailing",
        "[1, 2]",
        _env(op="t", after=None),
        _env(after={"ident": 7, "status": "paid"}),
        _env(after=_order(id="seven")),
        _env(after=_order(created_at="yesterday")),
        _env(after=_order(updated_at="2026-13-45T25:61:00Z")),
        _env(op="d", before={"id": 7}),
        _env(after=_order(), wrapped=False),
        _env(after=_order()) + "\r\n\t",
        _env(after=_order()) * 2,
        _env(after=_order()) + "}",
        _env(after=_order()) + " xx}",
        _env(after=_order(id="7")),
        _env(after=_order(), ts_ms=1792000000000000000),
        _env(after=_order(), txn={"id": 1}, ts_ms="soon"),
        _env(after=_order()).replace('"', "'"),
        _env(after=_order(total_amount=float("nan"))),
        _env(after=_order(created_at=1792000000000)),
        _env(after=_order(created_at=None), wrapped=False),
        _env(op="d", before=_order(created_at=True, updated_at="soon")),
        _env(op="d", before=_order(updated_at=12.5), wrapped=False),
    ]
    env = decode.envelope(_raw(spark, messages))
    got = {r.offset: (r.outcome, r.reason) for r in env.collect()}
    assert got == {
        0: ("dead", "empty_message"), 1: ("dead", "empty_message"), 2: ("dead", "corrupt_json"),
        3: ("dead", "corrupt_json"), 4: ("dead", "corrupt_json"), 5: ("dead", "corrupt_json"),
        6: ("skipped", None), 7: ("dead", "missing_key"), 8: ("dead", "missing_key"),
        9: ("dead", "bad_timestamp"), 10: ("dead", "bad_timestamp"), 11: ("good", None), 12: ("good", None),
        13: ("good", None), 14: ("dead", "corrupt_json"), 15: ("dead", "corrupt_json"), 16: ("dead", "corrupt_json"),
        17: ("dead", "missing_key"), 18: ("good", None), 19: ("good", None),
        20: ("dead", "corrupt_json"), 21: ("dead", "corrupt_json"), 22: ("good", None), 23: ("good", None),
        24: ("dead", "bad_timestamp"), 25: ("good", None),
    }


def test_versions_images_and_defaults(spark):
    messages = [
        _env(after=_order(), lsn=0),
        _env(after=_order(status=None, extra_field="x"), lsn=...),
        _env(op="d", before={"id": 7, "customer_id": None, "status": None}, lsn=900),
        _env(op="d", before=_order(), lsn=901),
        _env(after=_order(total_amount="1,250.00", customer_id=None), lsn=600),
    ]
    log = ShopLog(spark, raw=_raw(spark, messages))
    images = {r.offset: (r.image_side, r.is_deleted, r.key_only) for r in log.parsed_records.collect()}
    assert images == {0: ("after", 0, False), 1: ("after", 0, False), 2: ("before", 1, True),
                      3: ("before", 1, False), 4: ("after", 0, False)}
    versions = {r.offset: (r._version, r.version_source) for r in log.parsed_records.collect()}
    assert versions[0] == (1792000000000, "ts_ms") and versions[1] == (1792000000000, "ts_ms")
    assert versions[2] == (900, "lsn")
    orders = {(r._version, r.op): r for r in log.fact_orders().collect()}
    first = orders[(1792000000000, "c")]
    assert first.created_at == datetime(2026, 10, 20, 3, 0, 0, 123000)
    key_only = orders[(900, "d")]
    assert (key_only.customer_id, key_only.status, key_only.total_amount) == (0, "", Decimal("0.00"))
    assert key_only.created_at == datetime(1970, 1, 1)
    bad_money = orders[(600, "c")]
    assert (bad_money.total_amount, bad_money.customer_id) == (Decimal("0.00"), 0)


def test_item_too_large_for_its_revenue(spark):
    item = {"id": 7, "order_id": 1, "product_id": 2, "quantity": 2_000_000_000, "unit_price": "9999999999.99"}
    log = ShopLog(spark, raw=_raw(spark, [_env(after=item), _env(after=item | {"id": 8, "quantity": 3})], "shop.public.order_items"))
    assert {r.order_item_id: r.revenue for r in log.fact_order_items().collect()} == {7: Decimal("0.00"), 8: Decimal("29999999999.97")}


def test_repeats_keep_first_received(spark):
    later = datetime(2026, 11, 2, tzinfo=timezone.utc)
    rows = [
        ("shop.public.orders", 1, 5, None, _env(after=_order(status="paid")), later),
        ("shop.public.orders", 0, 9, None, _env(after=_order(status="PAID")), T0),
        ("shop.public.orders", 0, 9, None, _env(after=_order(status="PAID")), T0),
    ]
    log = ShopLog(spark, raw=spark.createDataFrame(rows, RAW))
    assert [r.status for r in log.fact_orders().collect()] == ["PAID"]
    assert log.parsed_records.count() == 2


def test_unknown_fields(spark):
    messages = [_env(after=_order(channel="app")), _env(after=_order(channel="web", promo=1)), _env(after=_order())]
    env = decode.envelope(_raw(spark, messages), keep_message=True)
    got = {(r.table_name, r.field): r.records for r in monitoring.unknown_field_report(decode.parsed_changes(env)).collect()}
    assert got == {("orders", "channel"): 2, ("orders", "promo"): 1}


def test_feed_rejects_and_load(spark):
    schema = "feed_file string, line_no int, sku string, name string, category string, price string, stock_qty int, received_at timestamp"
    t = T0
    feed = spark.createDataFrame([
        ("f1", 1, " sku-1 ", "A", "toys", " 12.50 ", 3, t),
        ("f1", 2, "  ", "B", "toys", "1.00", 1, t),
        ("f1", 3, "SKU-3", "C", "toys", None, 1, t),
        ("f1", 4, "SKU-4", "D", "toys", "1,250.00", 1, t),
        ("f1", 5, "SKU-5", "E", "toys", "-5.00", 1, t),
        ("f1", 6, "SKU-6", "F", None, "5", 1, t),
        ("f1", 7, "SKU-7", "G", "toys", "5", None, t),
        ("f1", 8, "SKU-8", "H", "toys", "5", -1, t),
        ("f1", 9, "sku-1", "A2", "toys", "9.99", 4, datetime(2026, 11, 3, tzinfo=timezone.utc)),
        ("f1", 10, "OLD-1", "X", "toys", "1.00", 1, t),
        ("f1", 10, "OLD-1", "X", "toys", "1.00", 1, t),
        ("f1", 11, "abc", "Y", "toys", "abc", 1, t),
        ("f1", 12, "SKU-9", "J", "toys", "12345678901.00", 1, t),
        ("f1", 13, "SKU-9", "K", "toys", "-12345678901.00", 1, t),
    ], schema)
    reasons = {r.line_no: r.reason for r in catalog.feed_rejects(feed).collect()}
    assert reasons == {2: "missing_sku", 3: "missing_price", 4: "bad_price", 5: "negative_price",
                       6: "missing_category", 7: "missing_stock", 8: "negative_stock", 11: "bad_price",
                       13: "negative_price"}
    target = spark.createDataFrame(
        [(1, "old-1", "Old", "toys", Decimal("2.00"), 5, t, t)],
        "id bigint, sku string, name string, category string, price decimal(12,2), stock_qty int, created_at timestamp, updated_at timestamp")
    loaded = {r.sku: (r.name, r.price, r.origin) for r in catalog.insert_if_absent(target, feed).collect()}
    assert loaded == {"OLD-1": ("Old", Decimal("2.00"), "catalog"), "SKU-1": ("A", Decimal("12.50"), "feed")}
    again = catalog.insert_if_absent(target, feed.unionByName(feed))
    assert sorted(again.collect()) == sorted(catalog.insert_if_absent(target, feed).collect())


@pytest.mark.parametrize("size,text", [(0, "0.00 B"), (1023, "1023.00 B"), (1536, "1.50 KiB"),
                                       (1024 ** 2 * 3, "3.00 MiB"), (1024 ** 4 * 2, "2.00 TiB")])
def test_readable_size(spark, size, text):
    assert spark.range(1).select(readable_size(F.lit(size)).alias("s")).first().s == text


def test_ratio_rounds_half_even_and_guards_zero(spark):
    row = spark.range(1).select(pct(F.lit(1), F.lit(3)).alias("a"), pct(F.lit(1), F.lit(0)).alias("b"),
                                pct(F.lit(1), F.lit(8)).alias("c")).first()
    assert (row.a, row.b, row.c) == (33.33, None, 12.5)


def test_new_source_columns_keep_their_values(spark, tmp_path):
    """Made-up order changes with fields that the table does not declare, one differing from a column only in case."""
    when = datetime(2026, 11, 2, tzinfo=timezone.utc)
    image = {"id": 1, "status": "paid", "created_at": "2026-11-01T00:00:00Z"}
    texts = [
        json.dumps({"payload": {"op": "c", "after": image | {"gift": True, "note": "a \"b\"", "Status": 1.50, "tags": None},
                                "source": {"lsn": 5}}}),
        json.dumps({"op": "d", "before": {"id": 1, "gift": {"x": [1]}}, "after": None, "source": {"lsn": 6}}),
        json.dumps({"op": "c", "after": image | {"id": 2}, "source": {"lsn": 7}}),
    ]
    spark.createDataFrame(
        [("shop.public.orders", 0, i, None, t, when) for i, t in enumerate([*texts, texts[0].replace("true", "false"),
          '{"op": "u", "before": {"id": 3, "rate": 9.90}, "after": {"id": 3, "rate": 1.50, "big": -1e3, "said": "1.50"}, "source": {"lsn": 8}}'])],
        "topic string, partition int, offset bigint, msg_key string, message string, received_at timestamp",
    ).write.parquet(str(tmp_path / "cdc_messages.parquet"))
    got = jobs.load_new_columns(spark, str(tmp_path)).collect()
    assert sorted((r.field, r.value) for r in got if r.row_id == 3) == [("big", "-1e3"), ("rate", "1.50"), ("said", "1.50")]
    got = [r for r in got if r.row_id != 3]
    assert sorted((r.row_id, r._version, r.op, r.field, r.value) for r in got if r.field != "tags") == [
        (1, 5, "c", "Status", "1.5"), (1, 5, "c", "gift", "true"), (1, 5, "c", "note", 'a "b"'), (1, 6, "d", "gift", '{"x":[1]}')]
    assert [r.value for r in got if r.field == "tags"] == [None]
