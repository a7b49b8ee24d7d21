"""Pipeline monitoring over raw records, decoded changes and the dead-letter topics.

These answer operational questions: are records lost, repeated or late, which fields drift from
the declared schema, which rows are hot, how far behind is a consumer group, and what failed.
All of them are single-pass aggregates or short chains of them; none collects to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.decode import RAW_KEY, table_name
from tidemark.operators.skew import heavy_keys, join_spread
from tidemark.operators.state import RANK
from tidemark.specs import SHOP_TABLES

CONNECT_TOPIC = "__connect.errors.topic"
CONNECT_CLASS = "__connect.errors.exception.class.name"
CONNECT_TRACE = "__connect.errors.exception.stacktrace"


def dead_letter_summary(dead: DataFrame) -> DataFrame:
    return (
        dead.groupBy(table_name(F.col("topic")).alias("table_name"), "reason")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .orderBy("table_name", "reason")
    )


def _header(headers: Column, key: str) -> Column:
    """Value of the first header with ``key``; null when absent or when there are no headers."""
    return F.get(F.filter(headers, lambda h: h["key"] == key), 0)["value"]


def connector_errors(dead_letters: DataFrame) -> DataFrame:
    """The connector's dead-letter records, each (partition, offset) once, with header fields."""
    return dead_letters.dropDuplicates(["partition", "offset"]).select(
        "partition", "offset", "received_at", "message",
        _header(F.col("headers"), CONNECT_TOPIC).alias("source_topic"),
        _header(F.col("headers"), CONNECT_CLASS).alias("error_class"),
        F.coalesce(F.exists("headers", lambda h: h["key"] == CONNECT_TRACE), F.lit(False)).alias("has_trace"),
    )


def connector_error_summary(dead_letters: DataFrame) -> DataFrame:
    return (
        connector_errors(dead_letters)
        .groupBy(F.to_date("received_at").alias("day"), "source_topic", "error_class")
        .agg(
            F.count(F.lit(1)).alias("errors"),
            F.count_if(F.col("has_trace")).cast("bigint").alias("with_stacktrace"),
        )
        .orderBy("day", "source_topic", "error_class")
    )


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Per topic: copies read at the same offset, and records re-sent at a new offset.

    Message texts are compared through their SHA-256 digest, taken before the first shuffle, so that
    no text leaves its task. Null and empty texts have no digest and are never re-sent.
    """
    digest = F.when(F.col("message") != "", F.sha2("message", 256))
    per_offset = raw.select(*RAW_KEY, digest.alias("h")).groupBy(*RAW_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.max("h").alias("h")
    )
    per_topic = per_offset.groupBy("topic").agg(
        F.sum("copies").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.count("h").alias("_texts"),
    )
    distinct_texts = (
        per_offset.filter(F.col("h").isNotNull()).select("topic", "h").distinct()
        .groupBy("topic").agg(F.count(F.lit(1)).alias("_distinct_texts"))
    )
    return (
        per_topic.join(distinct_texts, "topic", "left")
        .select(
            "topic", "records", "distinct_records",
            (F.col("records") - F.col("distinct_records")).alias("reread"),
            (F.col("_texts") - F.coalesce("_distinct_texts", F.lit(0))).cast("bigint").alias("resent"),
        )
        .orderBy("topic")
    )


def offset_gaps(raw: DataFrame) -> DataFrame:
    offsets = raw.select("topic", "partition", "offset").distinct()
    return (
        offsets.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.count(F.lit(1)).alias("distinct_offsets"),
        )
        .withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets"))
        .orderBy("topic", "partition")
    )


def change_receipts(parsed: DataFrame) -> DataFrame:
    """Distinct changes (table, row, version, op) with their first receipt and commit time."""
    return parsed.groupBy("table_name", "row_id", "_version", "op").agg(
        F.min("received_at").alias("first_receipt"),
        F.min("event_time").alias("event_time"),
        F.max(F.when(F.col("version_source") == "ts_ms", 1).otherwise(0)).alias("fallback"),
    )


def version_receipts(parsed: DataFrame) -> DataFrame:
    """One narrow row for each version of a row: its first receipt, and receipt and commit time of each
    operation (there are four at most)."""
    return change_receipts(parsed).groupBy("table_name", "row_id", "_version").agg(
        F.min("first_receipt").alias("vmin"),
        F.collect_list(F.struct("first_receipt", "event_time")).alias("changes"),
    )


def late_arrivals(receipts: DataFrame, version_bucket: int = 10**12) -> DataFrame:
    """Per table: changes overtaken by a newer version of the same row, and the worst delay.

    ``receipts`` comes from :func:`version_receipts`. It is read twice, so store it first. A change
    without a version is counted, but is never out of order.

    A change is out of order when some greater version of its row was first received strictly
    earlier, i.e. when the minimum first receipt over all greater versions is earlier than its own.
    That suffix minimum is computed in two levels so that a hot row (a flash-sale product) is never
    sorted in one task: rows are cut into contiguous version buckets, a window inside each bucket
    gives the in-bucket part, and a window over the small per-bucket minima gives the rest.
    """
    bucket = F.floor(F.col("_version") / F.lit(version_bucket)).cast("bigint")
    without_version = F.lit(-(2**63)).cast("bigint")
    per_version = receipts.withColumn("bucket", F.coalesce(bucket, without_version))
    in_bucket = Window.partitionBy("table_name", "row_id", "bucket").orderBy(F.desc("_version")).rowsBetween(
        Window.unboundedPreceding, -1)
    per_version = per_version.withColumn("later_in_bucket", F.min("vmin").over(in_bucket))
    buckets = per_version.groupBy("table_name", "row_id", "bucket").agg(F.min("vmin").alias("bmin"))
    across = Window.partitionBy("table_name", "row_id").orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("later_buckets", F.min("bmin").over(across)).drop("bmin")
    suffix = per_version.join(buckets, ["table_name", "row_id", "bucket"]).select(
        "table_name",
        F.when(F.col("_version").isNotNull(), F.least("later_in_bucket", "later_buckets")).alias("later_min"),
        F.inline("changes"),
    )
    delay = (F.unix_micros("first_receipt") - F.unix_micros("event_time")) / F.lit(1e6)
    return (
        suffix.groupBy("table_name")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.count_if(F.col("later_min") < F.col("first_receipt")).cast("bigint").alias("out_of_order"),
            F.max(delay).cast("double").alias("max_delay_seconds"),
        )
        .orderBy("table_name")
    )


def topic_message_rates(raw: DataFrame) -> DataFrame:
    # Only the length of a message is needed, so no text is shuffled.
    per_record = raw.select(*RAW_KEY, "received_at", F.octet_length("message").alias("bytes")).dropDuplicates(list(RAW_KEY))
    return (
        per_record.groupBy("topic", F.date_trunc("minute", "received_at").alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        )
        .orderBy("topic", "minute")
    )


_IMAGE_MAPS = T.StructType([
    T.StructField("payload", T.StructType([
        T.StructField("before", T.MapType(T.StringType(), T.StringType())),
        T.StructField("after", T.MapType(T.StringType(), T.StringType())),
    ])),
    T.StructField("before", T.MapType(T.StringType(), T.StringType())),
    T.StructField("after", T.MapType(T.StringType(), T.StringType())),
])


def _declared_fields() -> Column:
    """Declared fields of the row's table."""
    return F.create_map(*[
        x for spec in SHOP_TABLES.values() for x in (F.lit(spec.table), F.array(*[F.lit(n) for n in spec.field_names]))
    ])[F.col("table_name")]


def _as_written(name: Column, value: Column) -> Column:
    """The number that the message has under ``name`` in the row image, where the parsed ``value`` is that number.

    JSON parsers write numbers anew, 1.50 as 1.5; only the text has them as they were sent.
    """
    side = F.when(F.col("op") == "d", "before").otherwise("after")
    pattern = F.concat(F.lit('(?s)"'), side, F.lit(r'"\s*:\s*\{.*?"\Q'), name, F.lit(r'\E"\s*:\s*(-?[0-9][0-9.eE+-]*)'))
    text = F.call_function("regexp_extract", F.col("message"), pattern, F.lit(1))
    return F.when(text.try_cast("double") == value.try_cast("double"), text).otherwise(value)


def with_new_fields(parsed: DataFrame) -> DataFrame:
    """Add ``new_fields``: name and text of each field of the row image that its table does not declare.

    A JSON string is given as its content, numbers and booleans as written, nested values as compact
    JSON, JSON null as null. ``parsed`` has the records' messages.
    """
    image = lambda of: F.when(F.col("op") == "d", of["before"]).otherwise(of["after"])
    rows = parsed.withColumn("_maps", F.from_json("message", _IMAGE_MAPS))
    found = F.when(F.col("_maps.payload").isNotNull(), image(F.col("_maps.payload"))).otherwise(image(F.col("_maps")))
    new = F.map_filter(found, lambda name, _: ~F.array_contains(_declared_fields(), name))
    new = F.transform_values(new, lambda name, value: F.when(value.rlike(r"^-?\d"), _as_written(name, value)).otherwise(value))
    return rows.withColumn("new_fields", new).drop("_maps")


def unknown_field_report(parsed: DataFrame) -> DataFrame:
    """Fields of row images that the table's declared schema does not know (schema drift).

    Copies of one record count once. They are told apart after the fields are found, so only records
    with an unknown field are shuffled, without their text.
    """
    j = F.from_json("message", _IMAGE_MAPS)
    rows = parsed.select("table_name", *RAW_KEY, j.alias("j"))
    wrapped = F.col("j.payload").isNotNull()
    before = F.when(wrapped, F.col("j.payload.before")).otherwise(F.col("j.before"))
    after = F.when(wrapped, F.col("j.payload.after")).otherwise(F.col("j.after"))
    keys = F.array_union(F.coalesce(F.map_keys(before), F.array().cast("array<string>")),
                         F.coalesce(F.map_keys(after), F.array().cast("array<string>")))
    unknown = F.array_except(keys, _declared_fields())
    return (
        rows.select("table_name", *RAW_KEY, F.explode(unknown).alias("field")).distinct()
        .groupBy("table_name", "field")
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy("table_name", "field")
    )


def most_changed_keys(parsed: DataFrame, n: int = 20) -> DataFrame:
    changes = change_receipts(parsed)
    return (
        changes.groupBy("table_name", "row_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
        .orderBy(F.desc("versions"), "table_name", "row_id")
        .limit(n)
    )


def version_anomalies(parsed: DataFrame) -> DataFrame:
    """Versions that cannot order changes: commit-time fallbacks and ops sharing one version."""
    per_version = change_receipts(parsed).groupBy("table_name", "row_id", "_version").agg(
        F.count(F.lit(1)).alias("changes"),
        F.max("fallback").alias("fallback"),
        F.count_distinct("op").alias("ops"),
    )
    anomalies = F.array(
        F.when(F.col("fallback") == 1, F.lit("fallback_version")),
        F.when(F.col("ops") >= 2, F.lit("version_tie")),
    )
    return (
        per_version.filter((F.col("fallback") == 1) | (F.col("ops") >= 2))
        .select("table_name", "row_id", "_version", F.explode(F.array_compact(anomalies)).alias("anomaly"), "changes")
    )


def incomplete_transactions(changes: DataFrame) -> DataFrame:
    """Order-creating transactions whose item or payment inserts never arrived."""
    inserts = changes.filter((F.col("op") == "c") & F.col("tx_id").isNotNull())
    orders = inserts.filter(F.col("table_name") == "orders").select(F.col("row_id").alias("order_id"), "tx_id").distinct()
    parts = (
        inserts.filter(F.col("table_name").isin("order_items", "payments"))
        .groupBy("tx_id")
        .agg(
            F.count_if(F.col("table_name") == "order_items").cast("bigint").alias("items"),
            F.count_if(F.col("table_name") == "payments").cast("bigint").alias("payments"),
        )
    )
    return (
        orders.join(parts, "tx_id", "left")
        .select("order_id", "tx_id",
                F.coalesce("items", F.lit(0).cast("bigint")).alias("items"),
                F.coalesce("payments", F.lit(0).cast("bigint")).alias("payments"))
        .filter((F.col("items") == 0) | (F.col("payments") == 0))
        .orderBy("order_id", "tx_id")
    )


def committed_positions(offsets: DataFrame, group: str) -> DataFrame:
    """The offset from which a consumer group reads each topic partition on: its latest commit."""
    return (
        offsets.filter(F.col("group_id") == group)
        .groupBy("topic", "partition")
        .agg(F.max(F.struct("committed_at", "committed_offset")).alias("c"))
        .select("topic", "partition", F.col("c.committed_offset").alias("current_offset"))
    )


def ingest_lag(raw: DataFrame, offsets: DataFrame, group: str = "analytics-ingest") -> DataFrame:
    """Committed position, end of log and backlog of one consumer group per topic partition."""
    commits = committed_positions(offsets, group)
    distinct_offsets = raw.select("topic", "partition", "offset").distinct()
    # One row per topic partition: bounded by the topics' partition counts, not by the data, so it
    # is broadcast; joining it by shuffle would put each partition's offsets in one task.
    with_pos = distinct_offsets.join(F.broadcast(commits), ["topic", "partition"], "left").withColumn(
        "current_offset", F.coalesce("current_offset", F.lit(0).cast("bigint"))
    )
    return (
        with_pos.groupBy("topic", "partition", "current_offset")
        .agg(
            (F.max("offset") + 1).alias("end_offset"),
            F.count_if(F.col("offset") < F.col("current_offset")).cast("bigint").alias("num_messages_read"),
        )
        .select("topic", "partition", "current_offset", "end_offset",
                (F.col("end_offset") - F.col("current_offset")).alias("lag"), "num_messages_read")
        .orderBy("topic", "partition")
    )


def recent_errors(dead: DataFrame, dead_letters: DataFrame, n: int = 20) -> DataFrame:
    decoder = dead.select(
        F.lit("decoder").alias("source"), "partition", "offset",
        F.col("received_at").alias("event_time"), "topic", "reason", "message",
    )
    connector = connector_errors(dead_letters).select(
        F.lit("connector").alias("source"), "partition", "offset",
        F.col("received_at").alias("event_time"),
        F.col("source_topic").alias("topic"), F.col("error_class").alias("reason"), "message",
    )
    return (
        decoder.unionByName(connector)
        .orderBy(F.desc("event_time"), "source", "partition", "offset")
        .limit(n)
    )


def record_outcomes(env: DataFrame) -> DataFrame:
    """One narrow row for each record that is a row change or was quarantined, with the row it is about.

    ``env`` has the row ids that the records' keys name. A quarantined record is known by that id alone.
    """
    lost = F.col("outcome") == "dead"
    return env.filter("outcome != 'skipped'").select(
        *RAW_KEY, "table_name", "received_at", lost.alias("lost"),
        F.when(lost, F.col("key_id")).otherwise(F.col("row_id")).alias("row_id"), *RANK)


def rows_to_refetch(outcomes: DataFrame) -> DataFrame:
    """Rows that may be stale or missing because a change of theirs was quarantined.

    ``outcomes`` comes from :func:`record_outcomes`. It is read more than once, so store it first. A quarantined
    record does no harm any more once its row's current version was committed after the record arrived.
    Records whose key names no row are counted together for each table.
    """
    row = F.concat_ws(" ", "table_name", "row_id")
    # Records that name no row match nothing; a value of their own keeps them from meeting in one task.
    lost = outcomes.filter("lost").dropDuplicates(list(RAW_KEY)).select(
        F.when(F.col("row_id").isNull(), F.concat_ws(" ", "topic", "partition", "offset", F.lit("?"))).otherwise(row).alias("row"),
        "table_name", "row_id", "received_at")
    newest = outcomes.filter("not lost").groupBy(row.alias("row")).agg(F.max(F.struct(*RANK)).alias("w")).select(
        "row", F.col("w.event_time").alias("newest"))
    heavy = heavy_keys(lost, {"row": F.when(F.col("row_id").isNotNull(), F.col("row"))})["row"]
    return (
        join_spread(lost, newest, "row", "left", heavy)
        .filter(~F.coalesce(F.col("newest") > F.col("received_at"), F.lit(False)))
        .groupBy("table_name", "row_id")
        .agg(F.count(F.lit(1)).alias("lost_records"), F.max("received_at").alias("last_lost"))
    )


def storage_stats(files: dict[str, DataFrame]) -> DataFrame:
    """Rows, data files and readable size per stored table, largest first.

    Input: per table, one row per stored row with its ``file_path`` and ``file_size`` (a scan's
    file metadata), so no file listing runs on the driver.
    """
    from tidemark.functions import readable_size

    parts = []
    for name, df in files.items():
        per_file = df.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"), F.max("file_size").alias("size"))
        parts.append(per_file.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("active_parts"),
            F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(F.desc("bytes"), "table_name").select(
        "table_name", "rows", "active_parts", readable_size(F.col("bytes")).alias("size_on_disk")
    )


# DuckDB SQL for the monitoring reports that read raw tables directly. Times are naive UTC.
OFFSET_GAPS_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS distinct_offsets,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM cdc_messages GROUP BY topic, "partition" ORDER BY topic, "partition"
"""

TOPIC_MESSAGE_RATES_SQL = """
WITH records AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", message, received_at
    FROM cdc_messages
)
SELECT topic, date_trunc('minute', received_at AT TIME ZONE 'UTC') AS minute, count(*) AS records,
       coalesce(sum(strlen(message)), 0) AS bytes
FROM records GROUP BY 1, 2 ORDER BY 1, 2
"""

DUPLICATE_DELIVERIES_SQL = """
WITH per_offset AS (
    SELECT topic, "partition", "offset", count(*) AS copies, any_value(message) AS message
    FROM cdc_messages GROUP BY 1, 2, 3
)
SELECT topic, sum(copies) AS records, count(*) AS distinct_records, sum(copies) - count(*) AS reread,
       count(*) FILTER (WHERE message IS NOT NULL AND message <> '')
         - count(DISTINCT message) FILTER (WHERE message IS NOT NULL AND message <> '') AS resent
FROM per_offset GROUP BY topic ORDER BY topic
"""

INGEST_LAG_SQL = """
WITH commits AS (
    SELECT topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS current_offset
    FROM consumer_offsets WHERE group_id = 'analytics-ingest' GROUP BY 1, 2
), offsets AS (
    SELECT DISTINCT topic, "partition", "offset" FROM cdc_messages
)
SELECT o.topic, o."partition", coalesce(c.current_offset, 0) AS current_offset, max(o."offset") + 1 AS end_offset,
       max(o."offset") + 1 - coalesce(c.current_offset, 0) AS lag,
       count(*) FILTER (WHERE o."offset" < coalesce(c.current_offset, 0)) AS num_messages_read
FROM offsets o LEFT JOIN commits c USING (topic, "partition")
GROUP BY o.topic, o."partition", c.current_offset ORDER BY 1, 2
"""

CONNECTOR_ERROR_SUMMARY_SQL = """
WITH records AS (
    SELECT DISTINCT ON ("partition", "offset") * FROM dead_letters
)
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day,
       list_filter(headers, lambda h: h.key = '__connect.errors.topic')[1].value AS source_topic,
       list_filter(headers, lambda h: h.key = '__connect.errors.exception.class.name')[1].value AS error_class,
       count(*) AS errors,
       count(*) FILTER (WHERE coalesce(len(list_filter(headers, lambda h: h.key = '__connect.errors.exception.stacktrace')), 0) > 0)
         AS with_stacktrace
FROM records GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def _changes_sql() -> str:
    from tidemark.operators.decode import changes_sql

    return changes_sql()


def _dead_letter_sql() -> str:
    from tidemark.operators.decode import DEAD_LETTER_SQL

    return DEAD_LETTER_SQL


DEAD_LETTER_SUMMARY_SQL = f"""
WITH dead AS ({_dead_letter_sql()})
SELECT split_part(topic, '.', -1) AS table_name, reason, count(*) AS records,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM dead GROUP BY 1, 2 ORDER BY 1, 2
"""

MOST_CHANGED_KEYS_SQL = f"""
SELECT table_name, row_id, count(*) AS versions, min(event_time) AS first_event, max(event_time) AS last_event
FROM ({_changes_sql()}) GROUP BY 1, 2 ORDER BY versions DESC, table_name, row_id LIMIT 20
"""

VERSION_ANOMALIES_SQL = f"""
WITH per_version AS (
    SELECT table_name, row_id, _version, count(*) AS changes,
           bool_or(version_source = 'ts_ms') AS fallback, count(DISTINCT op) AS ops
    FROM ({_changes_sql()}) GROUP BY 1, 2, 3
)
SELECT table_name, row_id, _version, 'fallback_version' AS anomaly, changes FROM per_version WHERE fallback
UNION ALL
SELECT table_name, row_id, _version, 'version_tie', changes FROM per_version WHERE ops >= 2
"""

RECENT_ERRORS_SQL = f"""
WITH decoder AS (
    SELECT 'decoder' AS source, "partition", "offset", received_at AS event_time, topic, reason, message
    FROM ({_dead_letter_sql()})
), connector AS (
    SELECT 'connector' AS source, "partition", "offset", received_at AT TIME ZONE 'UTC' AS event_time,
           list_filter(headers, lambda h: h.key = '__connect.errors.topic')[1].value AS topic,
           list_filter(headers, lambda h: h.key = '__connect.errors.exception.class.name')[1].value AS reason,
           message
    FROM (SELECT DISTINCT ON ("partition", "offset") * FROM dead_letters)
)
SELECT * FROM (SELECT * FROM decoder UNION ALL SELECT * FROM connector)
ORDER BY event_time DESC, source, "partition", "offset" LIMIT 20
"""


def _unknown_fields_sql() -> str:
    from tidemark.operators.decode import classified_sql

    declared = " ".join(
        f"WHEN '{spec.table}' THEN [{', '.join(repr(n) for n in spec.field_names)}]" for spec in SHOP_TABLES.values()
    )
    return f"""
WITH c AS ({classified_sql()}),
k AS (
    SELECT table_name, unnest(list_distinct(list_concat(
        CASE WHEN json_type(e, '$.before') = 'OBJECT' THEN json_keys(e, '$.before') ELSE []::VARCHAR[] END,
        CASE WHEN json_type(e, '$.after') = 'OBJECT' THEN json_keys(e, '$.after') ELSE []::VARCHAR[] END))) AS field
    FROM c WHERE reason IS NULL AND op IN ('c', 'u', 'd', 'r')
)
SELECT table_name, field, count(*) AS records FROM k
WHERE NOT list_contains(CASE table_name {declared} END, field)
GROUP BY 1, 2 ORDER BY 1, 2
"""


# DuckDB SQL for fields of row images outside their table's declared columns.
UNKNOWN_FIELDS_SQL = _unknown_fields_sql()


def _late_arrivals_sql() -> str:
    from tidemark.operators.decode import _good_records_sql

    return f"""
WITH ch AS (
    SELECT table_name, row_id, _version, op, min(received_at) AS fr, min(event_time) AS et
    FROM ({_good_records_sql()}) GROUP BY 1, 2, 3, 4
), pv AS (
    SELECT table_name, row_id, _version, min(fr) AS vmin FROM ch GROUP BY 1, 2, 3
), sfx AS (
    SELECT *, min(vmin) OVER (PARTITION BY table_name, row_id ORDER BY _version DESC
                              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS later_min
    FROM pv
)
SELECT ch.table_name, count(*) AS changes, count(*) FILTER (WHERE sfx.later_min < ch.fr) AS out_of_order,
       max(epoch_us(ch.fr) - epoch_us(ch.et)) / 1e6 AS max_delay_seconds
FROM ch LEFT JOIN sfx USING (table_name, row_id, _version) GROUP BY 1 ORDER BY 1
"""


# DuckDB SQL for changes overtaken by newer versions and the worst delivery delay per table.
LATE_ARRIVALS_SQL = _late_arrivals_sql()


def _rows_to_refetch_sql() -> str:
    from tidemark.operators.decode import PARSE_ENVELOPE_SQL, VERSION_SQL

    return f"""
WITH lost AS (
    SELECT DISTINCT d.topic, d."partition", d."offset", d.received_at, split_part(d.topic, '.', -1) AS table_name,
           CASE WHEN json_valid(m.msg_key) AND json_type(m.msg_key, '$.id') IN ('UBIGINT', 'BIGINT')
                THEN CAST(m.msg_key ->> '$.id' AS BIGINT) END AS row_id
    FROM ({_dead_letter_sql()}) d JOIN cdc_messages m USING (topic, "partition", "offset")
), winners AS (
    SELECT table_name, row_id, arg_max_null(event_time, (
        coalesce(_version, -9223372036854775808), CASE WHEN op = 'd' THEN 1 ELSE 0 END, coalesce(event_time, TIMESTAMP '0001-01-01'))) AS newest
    FROM ({PARSE_ENVELOPE_SQL}) JOIN ({VERSION_SQL}) USING (topic, "partition", "offset") GROUP BY ALL
)
SELECT l.table_name, l.row_id, count(*) AS lost_records, max(l.received_at) AS last_lost
FROM lost l LEFT JOIN winners w ON w.table_name = l.table_name AND w.row_id = l.row_id
WHERE w.newest IS NULL OR w.newest <= l.received_at
GROUP BY l.table_name, l.row_id
"""


# DuckDB SQL for rows whose newest version is not surely newer than a quarantined change of theirs.
ROWS_TO_REFETCH_SQL = _rows_to_refetch_sql()
