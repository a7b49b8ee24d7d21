"""Decoding of raw change records into typed, versioned tables.

One ``from_json`` per record extracts the envelope (wrapped in ``payload`` or bare), the row image
chosen for the operation, the log position and the commit time. Every record ends up in exactly one
of three places: the decoded changes, the dead-letter table (with a reason), or the skipped
operations (truncate and message events, which carry no row).

Repeated deliveries are removed once, for all tables together, on (table, row id, version, op),
keeping the first received copy. That is one shuffle; every decoded table is a narrow projection of
its result.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import iso_timestamp_ok, money, parse_timestamp, to_int, to_long, zero_money
from tidemark.specs import (
    DEFAULT_INCLUDE,
    IMAGE_FIELDS,
    INT,
    LONG,
    MONEY,
    SHOP_TABLES,
    TEXT,
    TOPIC_PREFIX,
    TS,
    TableSpec,
)

ROW_OPS = ("c", "u", "d", "r")
# Milliseconds of the years 1 to 9999; a commit time outside them is unknown.
TIME_RANGE = (-62_135_596_800_000, 253_402_300_799_999)

# An id written as text is not an id, so it is read as a number only.
_IMAGE = T.StructType([T.StructField(name, T.LongType() if name == "id" else T.StringType()) for name in IMAGE_FIELDS])
_SOURCE = T.StructType([
    T.StructField("lsn", T.LongType()),
    T.StructField("table", T.StringType()),
    T.StructField("txId", T.LongType()),
])
_ENVELOPE_FIELDS = [
    T.StructField("before", _IMAGE),
    T.StructField("after", _IMAGE),
    T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("source", _SOURCE),
]
ENVELOPE = T.StructType(_ENVELOPE_FIELDS)
# The message may hold the envelope under 'payload' or at the top level; both are read in one pass.
MESSAGE = T.StructType([T.StructField("payload", ENVELOPE)] + _ENVELOPE_FIELDS + [T.StructField("_end", T.LongType())])

# Only what the JSON standard allows is JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

RAW_KEY = ("topic", "partition", "offset")
FIRST_RECEIVED = ("received_at", "partition", "offset")


def table_name(topic: Column) -> Column:
    """Text after the last '.' of a topic name."""
    return F.substring_index(topic, ".", -1)


def route(raw: DataFrame, include: Iterable[str] = DEFAULT_INCLUDE) -> DataFrame:
    """Keep the records of the included tables' topics and name their table."""
    topics = [TOPIC_PREFIX + t for t in include]
    return raw.filter(F.col("topic").isin(topics)).withColumn("table_name", table_name(F.col("topic")))


def source_raw(raw: DataFrame, include: Iterable[str] = DEFAULT_INCLUDE) -> DataFrame:
    """Raw records of the included topics, each (topic, partition, offset) once.

    Copies read twice at one offset are identical, so any one of them may stand for the record.
    """
    return (
        raw.filter(F.col("topic").isin([TOPIC_PREFIX + t for t in include]))
        .dropDuplicates(list(RAW_KEY))
        .select("topic", "partition", "offset", "msg_key", "message", "received_at")
    )


def route_counts(raw: DataFrame, include: Iterable[str] = DEFAULT_INCLUDE) -> DataFrame:
    """Distinct records per included table; included tables without records show 0."""
    include = list(include)
    spark = raw.sparkSession
    counts = (
        route(raw, include)
        .select("table_name", *RAW_KEY)
        .distinct()
        .groupBy("table_name").agg(F.count(F.lit(1)).alias("records"))
    )
    names = spark.createDataFrame([(t,) for t in include], "table_name string")
    return (
        names.join(counts, "table_name", "left")
        .select("table_name", F.coalesce("records", F.lit(0).cast("bigint")).alias("records"))
    )


def _key_only(table: Column, image: Column) -> Column:
    """True when every declared non-key field of the image is absent or null."""
    expr = F.lit(None).cast("boolean")
    for spec in SHOP_TABLES.values():
        others = [image[name].isNull() for name in spec.field_names if name != "id"]
        all_null = others[0]
        for cond in others[1:]:
            all_null = all_null & cond
        expr = F.when(table == spec.table, all_null).otherwise(expr)
    return expr


def _is_text(message: Column, wrapped: Column, op: Column, name: str) -> Column:
    """Whether field ``name`` of the chosen row image is written as text, not as a number or another value.

    The image's fields are all read as text. A variant keeps the types, at the price of a second
    parse, so only records with a suspicious value are looked at.
    """
    whole = F.try_parse_json(message)
    kind = lambda path: F.schema_of_variant(F.try_variant_get(whole, path, "variant"))
    side = lambda top: F.when(op == "d", kind(f"$.{top}before.{name}")).otherwise(kind(f"$.{top}after.{name}"))
    return F.coalesce(F.when(wrapped, side("payload.")).otherwise(side("")) == "STRING", F.lit(True))


def key_id(key: Column) -> Column:
    """The number ``id`` of a record's key; null unless the key is one complete JSON object that has it."""
    parts = F.from_json(F.concat(F.lit("["), key, F.lit(',{"_end":1}]')), "array<struct<id: long, _end: long>>", STRICT)
    return F.when((F.size(parts) == 2) & (F.get(parts, F.lit(1))["_end"] == 1), F.get(parts, F.lit(0))["id"])


def envelope(records: DataFrame, keep_message: bool = False, keep_key: bool = False) -> DataFrame:
    """Parse every record once and classify it as 'good', 'dead' (with a reason) or 'skipped'.

    Input columns: topic, partition, offset, received_at, message (msg_key optional). The raw
    message is kept only on records that are not decodable, which is all the dead-letter table
    needs; decoded records carry the parsed row image instead (``keep_message`` keeps it on all).
    ``keep_key`` adds ``key_id``, the row id that the record's own key names.
    """
    msg = F.col("message")
    # Read as the first of two array elements: a message that is not exactly one complete JSON
    # object (cut short, or with more text after it) gives no array, or one of another length.
    j = F.from_json(F.concat(F.lit("["), msg, F.lit(',{"_end":1}]')), T.ArrayType(MESSAGE), STRICT)
    # The parse is produced by a one-element generator: filters on its fields (such as keeping the
    # good records) stay above it instead of being pushed below with the parse inlined, so each
    # record is parsed exactly once.
    df = records.withColumn("table_name", table_name(F.col("topic"))).withColumn("_all", F.explode(F.array(j)))
    df = df.withColumn("_j", F.get("_all", F.lit(0)))

    bare = F.struct(*[F.col("_j")[f.name].alias(f.name) for f in _ENVELOPE_FIELDS])
    env = F.when(F.col("_j.payload").isNotNull(), F.col("_j.payload")).otherwise(bare)
    df = df.withColumn("_env", env)

    empty = msg.isNull() | msg.rlike(r"^\s*$")
    one_object = (F.size("_all") == 2) & F.col("_j").isNotNull() & (F.get("_all", F.lit(1))["_end"] == 1)
    corrupt = ~F.coalesce(one_object, F.lit(False))

    op = F.col("_env.op")
    image = F.when(op == "d", F.col("_env.before")).otherwise(F.col("_env.after"))
    df = df.withColumn("op", op).withColumn("image", image)
    row_id = F.col("image.id").try_cast("bigint")
    missing_key = F.col("image").isNull() | row_id.isNull()
    # Text that is no instant is an error; a number is no text, and counts as absent.
    bad = lambda name: F.when(
        F.col(f"image.{name}").isNotNull() & ~iso_timestamp_ok(F.col(f"image.{name}")),
        _is_text(msg, F.col("_j.payload").isNotNull(), op, name)).otherwise(F.lit(False))
    bad_ts = bad("created_at") | bad("updated_at")
    row_op = F.coalesce(op.isin(*ROW_OPS), F.lit(False))

    reason = (
        F.when(empty, "empty_message")
        .when(corrupt, "corrupt_json")
        .when(~row_op, F.lit(None))
        .when(missing_key, "missing_key")
        .when(bad_ts, "bad_timestamp")
    )
    outcome = F.when(reason.isNotNull(), "dead").when(~row_op, "skipped").otherwise("good")

    lsn = F.col("_env.source.lsn")
    ts_ms = F.col("_env.ts_ms")
    use_lsn = lsn.isNotNull() & (lsn != 0)
    return df.select(
        "topic", "partition", "offset", "received_at",
        (msg if keep_message else F.when(outcome != "good", msg)).alias("message"),
        "table_name",
        reason.alias("reason"),
        outcome.alias("outcome"),
        "op",
        row_id.alias("row_id"),
        ts_ms.alias("ts_ms"),
        lsn.alias("lsn"),
        F.col("_env.source.txId").alias("tx_id"),
        F.when(ts_ms.between(*TIME_RANGE), F.timestamp_millis(ts_ms)).alias("event_time"),
        F.when(use_lsn, lsn).otherwise(ts_ms).alias("_version"),
        F.when(use_lsn, "lsn").otherwise("ts_ms").alias("version_source"),
        F.when(op == "d", "before").otherwise("after").alias("image_side"),
        F.when(op == "d", 1).otherwise(0).alias("is_deleted"),
        _key_only(F.col("table_name"), F.col("image")).alias("key_only"),
        "image",
        *([key_id(F.col("msg_key")).alias("key_id")] if keep_key else []),
    )


def dead_letter(env: DataFrame) -> DataFrame:
    """Records that cannot be decoded, with the first reason that applies."""
    return env.filter(F.col("outcome") == "dead").select(
        "topic", "partition", "offset", "received_at", "reason", "message"
    )


def parsed_changes(env: DataFrame) -> DataFrame:
    """Records that decoded to a row change (op c, u, d or r)."""
    return env.filter(F.col("outcome") == "good").drop("reason", "outcome")


def parse_envelope_view(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "topic", "partition", "offset", "table_name", "op", "row_id", "ts_ms", "lsn", "tx_id", "event_time"
    )


def distinct_changes(parsed: DataFrame) -> DataFrame:
    """One row per (table, row id, version, op): the first received copy of each change.

    Repeats are rare, so this is a plain shuffle on the change key; the key has no hot values
    because a row's changes differ in version.
    """
    # Partitioned by topic rather than table name (one maps to the other): a table's filter on
    # topic then passes through the window down to the Parquet scan as a pushed filter.
    w = Window.partitionBy("topic", "row_id", "_version", "op").orderBy(*FIRST_RECEIVED)
    return (
        parsed.drop("message")
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def _typed(image: Column, name: str, kind: str) -> Column:
    raw = image[name]
    if kind == LONG:
        return to_long(raw)
    if kind == INT:
        return to_int(raw)
    if kind == MONEY:
        return money(raw)
    if kind == TS:
        return parse_timestamp(raw)
    if kind == TEXT:
        return F.coalesce(raw, F.lit(""))
    raise ValueError(f"unknown field kind {kind!r}")


def data_columns(spec: TableSpec, image: Column | None = None, key: Column | None = None) -> list[Column]:
    """Typed data columns of a decoded row of ``spec``, key first."""
    image = F.col("image") if image is None else image
    key = F.col("row_id") if key is None else key
    cols = [key.alias(spec.key)]
    kinds = dict(spec.fields)
    for name in spec.data_columns[1:]:
        if name == "revenue":
            # Like other money, it is 0.00 where it does not fit.
            revenue = F.try_multiply(F.col("quantity_"), F.col("unit_price_")).try_cast("decimal(18,2)")
            cols.append(F.coalesce(revenue, zero_money(18)).alias("revenue"))
        else:
            cols.append(_typed(image, name, kinds[name]).alias(name))
    return cols


def decode_table(changes: DataFrame, spec: TableSpec, *more: Column) -> DataFrame:
    """Versioned table of one source table from the distinct changes, with any ``more`` columns of theirs."""
    rows = changes.filter(F.col("topic") == TOPIC_PREFIX + spec.table)
    if "revenue" in spec.data_columns:
        rows = rows.withColumn("quantity_", _typed(F.col("image"), "quantity", INT)).withColumn(
            "unit_price_", _typed(F.col("image"), "unit_price", MONEY)
        )
    return rows.select(
        *data_columns(spec),
        F.col("_version"),
        F.col("is_deleted"),
        F.col("event_time"),
        F.col("op"),
        *more,
    )


def event_inserts(changes: DataFrame) -> DataFrame:
    """Inserts of inventory events, which may be there more than once."""
    return changes.filter((F.col("topic") == TOPIC_PREFIX + "inventory_events") & F.col("op").isin("c", "r"))


def inserted_events(changes: DataFrame) -> DataFrame:
    """The first received insert of each inventory event."""
    w = Window.partitionBy("row_id").orderBy(*FIRST_RECEIVED)
    return (
        event_inserts(changes)
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def inventory_ledger(changes: DataFrame, *more: Column) -> DataFrame:
    """Append-only stock ledger: inserted inventory events, each event id once (first received)."""
    return inserted_events(changes).select(*data_columns(SHOP_TABLES["inventory_events"]), *more)


def order_history(fact_orders: DataFrame) -> DataFrame:
    """Append-only order history: every distinct order change, with operation and commit time."""
    return fact_orders.select(
        "order_id", "customer_id", "status", "total_amount", "created_at", "updated_at",
        "event_time", "op", "_version", "is_deleted",
    )


def _iso_utc(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def encode_orders(fact_orders: DataFrame) -> DataFrame:
    """Write decoded order changes back out as change envelopes.

    Money goes out as two-decimal text, times as ISO-8601 UTC text; ``before`` is null except on
    deletes and ``after`` is null on deletes. Decoding the result gives back the input rows.
    """
    image = F.struct(
        F.col("order_id").alias("id"),
        F.col("customer_id"),
        F.col("status"),
        F.col("total_amount").cast("string").alias("total_amount"),
        _iso_utc(F.col("created_at")).alias("created_at"),
        _iso_utc(F.col("updated_at")).alias("updated_at"),
    )
    deleted = F.col("op") == "d"
    payload = F.struct(
        F.when(deleted, image).alias("before"),
        F.when(~deleted, image).alias("after"),
        F.col("op"),
        F.unix_millis(F.col("event_time")).alias("ts_ms"),
        F.struct(F.col("_version").alias("lsn"), F.lit("orders").alias("table")).alias("source"),
    )
    return fact_orders.select(
        "order_id", "_version", "op",
        F.to_json(F.struct(payload.alias("payload")), {"ignoreNullFields": "false"}).alias("message"),
    )


# DuckDB SQL stating the decoding rules over a view named cdc_messages: a second, independent
# statement of them, used to test the DataFrame plans. Times are naive UTC.
_SQL_ISO = r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})'"


def _sql_ts_ok(field: str) -> str:
    v = f"json_extract_string(im, '$.{field}')"
    return f"({v} IS NULL OR json_type(im, '$.{field}') <> 'VARCHAR' OR (regexp_full_match({v}, {_SQL_ISO}) AND TRY_CAST({v} AS TIMESTAMPTZ) IS NOT NULL))"


def classified_sql(tables: Iterable[str] = DEFAULT_INCLUDE) -> str:
    """Every record of the tables' topics, once per (topic, partition, offset), with its outcome."""
    topics = ", ".join(f"'{TOPIC_PREFIX}{t}'" for t in tables)
    return rf"""
WITH raw AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", message, received_at
    FROM cdc_messages WHERE topic IN ({topics})
), checked AS (
    SELECT *,
        CASE WHEN message IS NULL OR regexp_full_match(message, '\s*') THEN 'empty_message'
             WHEN NOT json_valid(message) OR json_type(message::JSON) <> 'OBJECT' THEN 'corrupt_json' END AS pre
    FROM raw
), env AS (
    SELECT *,
        CASE WHEN pre IS NULL AND json_type(message::JSON, '$.payload') = 'OBJECT' THEN json_extract(message, '$.payload')
             WHEN pre IS NULL THEN message::JSON END AS e
    FROM checked
), img AS (
    SELECT *, json_extract_string(e, '$.op') AS op,
        CASE WHEN json_extract_string(e, '$.op') = 'd' THEN json_extract(e, '$.before')
             ELSE json_extract(e, '$.after') END AS im
    FROM env
)
SELECT *,
    split_part(topic, '.', -1) AS table_name,
    CASE WHEN pre IS NOT NULL THEN pre
         WHEN op IS NULL OR op NOT IN ('c', 'u', 'd', 'r') THEN NULL
         WHEN im IS NULL OR json_type(im) <> 'OBJECT' OR coalesce(json_type(im, '$.id'), '') NOT IN ('UBIGINT', 'BIGINT') THEN 'missing_key'
         WHEN NOT ({_sql_ts_ok('created_at')} AND {_sql_ts_ok('updated_at')}) THEN 'bad_timestamp' END AS reason,
    TRY_CAST(json_extract_string(e, '$.source.lsn') AS BIGINT) AS lsn,
    TRY_CAST(json_extract_string(e, '$.source.txId') AS BIGINT) AS tx_id,
    TRY_CAST(json_extract_string(e, '$.ts_ms') AS BIGINT) AS ts_ms
FROM img
"""


def _sql_field(name: str, kind: str) -> str:
    v = f"json_extract_string(im, '$.{name}')"
    if kind == LONG:
        return f"coalesce(TRY_CAST({v} AS BIGINT), 0)"
    if kind == INT:
        return f"coalesce(TRY_CAST({v} AS INTEGER), 0)"
    if kind == MONEY:
        return f"coalesce(TRY_CAST({v} AS DECIMAL(12, 2)), 0)"
    if kind == TS:
        return (f"coalesce(date_trunc('millisecond', TRY_CAST({v} AS TIMESTAMPTZ) AT TIME ZONE 'UTC'), "
                f"TIMESTAMP '1970-01-01 00:00:00')")
    return f"coalesce({v}, '')"


def changes_sql(tables: Iterable[str] = DEFAULT_INCLUDE) -> str:
    """Distinct decodable changes (first received copy per table, row, version and op)."""
    return f"""
WITH classified AS ({classified_sql(tables)}),
good AS (
    SELECT *, CAST(json_extract_string(im, '$.id') AS BIGINT) AS row_id,
        CASE WHEN lsn IS NOT NULL AND lsn <> 0 THEN lsn ELSE ts_ms END AS _version,
        CASE WHEN lsn IS NOT NULL AND lsn <> 0 THEN 'lsn' ELSE 'ts_ms' END AS version_source,
        epoch_ms(ts_ms) AS event_time
    FROM classified WHERE reason IS NULL AND op IN ('c', 'u', 'd', 'r')
)
SELECT * FROM good
QUALIFY row_number() OVER (PARTITION BY table_name, row_id, _version, op ORDER BY received_at, "partition", "offset") = 1
"""


def decoded_table_sql(spec: TableSpec) -> str:
    """DuckDB statement of one decoded table."""
    kinds = dict(spec.fields)
    cols = [f"row_id AS {spec.key}"]
    for name in spec.data_columns[1:]:
        if name == "revenue":
            cols.append(f"CAST({_sql_field('quantity', INT)} * {_sql_field('unit_price', MONEY)} AS DECIMAL(18, 2)) AS revenue")
        else:
            cols.append(f"{_sql_field(name, kinds[name])} AS {name}")
    if not spec.versioned:
        return f"""
WITH changes AS ({changes_sql([spec.table])})
SELECT {", ".join(cols)} FROM changes WHERE op IN ('c', 'r')
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY received_at, "partition", "offset") = 1
"""
    cols += ["_version", "CASE WHEN op = 'd' THEN 1 ELSE 0 END AS is_deleted", "event_time", "op"]
    return f"""
WITH changes AS ({changes_sql([spec.table])})
SELECT {", ".join(cols)} FROM changes
"""


DEAD_LETTER_SQL = f"""
WITH classified AS ({classified_sql()})
SELECT topic, "partition", "offset", received_at AT TIME ZONE 'UTC' AS received_at, reason, message
FROM classified WHERE reason IS NOT NULL
"""

ORDER_CHANGES_SQL = decoded_table_sql(SHOP_TABLES["orders"])
DIM_CUSTOMERS_SQL = decoded_table_sql(SHOP_TABLES["customers"])
DIM_PRODUCTS_SQL = decoded_table_sql(SHOP_TABLES["products"])
FACT_ORDER_ITEMS_SQL = decoded_table_sql(SHOP_TABLES["order_items"])
FACT_PAYMENTS_SQL = decoded_table_sql(SHOP_TABLES["payments"])
INVENTORY_LEDGER_SQL = decoded_table_sql(SHOP_TABLES["inventory_events"])

ROUTE_COUNTS_SQL = f"""
WITH names(table_name) AS (VALUES {", ".join(f"('{t}')" for t in DEFAULT_INCLUDE)}),
records AS (
    SELECT DISTINCT topic, "partition", "offset", split_part(topic, '.', -1) AS table_name FROM cdc_messages
)
SELECT n.table_name, count(r.topic) AS records
FROM names n LEFT JOIN records r USING (table_name) GROUP BY n.table_name
"""


def _good_records_sql() -> str:
    return f"""
WITH classified AS ({classified_sql()})
SELECT *, CAST(json_extract_string(im, '$.id') AS BIGINT) AS row_id,
    CASE WHEN lsn IS NOT NULL AND lsn <> 0 THEN lsn ELSE ts_ms END AS _version,
    CASE WHEN lsn IS NOT NULL AND lsn <> 0 THEN 'lsn' ELSE 'ts_ms' END AS version_source,
    epoch_ms(ts_ms) AS event_time
FROM classified WHERE reason IS NULL AND op IN ('c', 'u', 'd', 'r')
"""


def _key_only_sql() -> str:
    cases = []
    for spec in SHOP_TABLES.values():
        nulls = " AND ".join(f"json_extract_string(im, '$.{n}') IS NULL" for n in spec.field_names if n != "id")
        cases.append(f"WHEN '{spec.table}' THEN ({nulls})")
    return "CASE table_name " + " ".join(cases) + " END"


# DuckDB SQL for the per-record views of the parse: envelope fields, row image and version.
PARSE_ENVELOPE_SQL = f"""
SELECT topic, "partition", "offset", table_name, op, row_id, ts_ms, lsn, tx_id, event_time
FROM ({_good_records_sql()})
"""

ROW_IMAGE_SQL = f"""
SELECT topic, "partition", "offset", row_id, CASE WHEN op = 'd' THEN 'before' ELSE 'after' END AS image_side,
       CASE WHEN op = 'd' THEN 1 ELSE 0 END AS is_deleted, {_key_only_sql()} AS key_only
FROM ({_good_records_sql()})
"""

VERSION_SQL = f"""
SELECT topic, "partition", "offset", _version, version_source FROM ({_good_records_sql()})
"""

SOURCE_RAW_SQL = f"""
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", msg_key, message,
       received_at AT TIME ZONE 'UTC' AS received_at
FROM cdc_messages WHERE topic IN ({", ".join(f"'{TOPIC_PREFIX}{t}'" for t in DEFAULT_INCLUDE)})
"""

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS metric, count(*) AS value FROM ({sql})"
    for name, sql in (
        ("dim_customers", DIM_CUSTOMERS_SQL), ("dim_products", DIM_PRODUCTS_SQL), ("fact_orders", ORDER_CHANGES_SQL),
        ("order_status_history", ORDER_CHANGES_SQL), ("fact_order_items", FACT_ORDER_ITEMS_SQL),
        ("fact_payments", FACT_PAYMENTS_SQL), ("fact_inventory_events", INVENTORY_LEDGER_SQL),
    )
)

# DuckDB SQL for the month-partitioned copy of the order fact and the order history.
ORDERS_BY_MONTH_SQL = f"""
SELECT *, CAST(year(created_at) * 100 + month(created_at) AS INTEGER) AS yyyymm FROM ({ORDER_CHANGES_SQL})
"""

ORDER_HISTORY_SQL = f"""
SELECT order_id, customer_id, status, total_amount, created_at, updated_at, event_time, op, _version, is_deleted
FROM ({ORDER_CHANGES_SQL})
"""

INCOMPLETE_TRANSACTIONS_SQL = f"""
WITH changes AS ({changes_sql()}),
orders AS (SELECT DISTINCT row_id AS order_id, tx_id FROM changes WHERE table_name = 'orders' AND op = 'c' AND tx_id IS NOT NULL),
parts AS (
    SELECT tx_id, count(*) FILTER (WHERE table_name = 'order_items') AS items,
           count(*) FILTER (WHERE table_name = 'payments') AS payments
    FROM changes WHERE op = 'c' AND tx_id IS NOT NULL AND table_name IN ('order_items', 'payments') GROUP BY tx_id
)
SELECT o.order_id, o.tx_id, coalesce(p.items, 0) AS items, coalesce(p.payments, 0) AS payments
FROM orders o LEFT JOIN parts p USING (tx_id)
WHERE coalesce(p.items, 0) = 0 OR coalesce(p.payments, 0) = 0
"""
