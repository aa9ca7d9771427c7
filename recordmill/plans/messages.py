"""Jobs over message topics (``topic_messages``): decoding, audits,
rejections, histories and the two keyed loads in batch form.

Decoding and checking are projections.  The keyed loads are one
aggregation by key each (see ``recordmill.operators.upsert``), so the hot
company is reduced inside every map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.functions.messages import body_text, utf8_valid
from recordmill.functions.text import extract_city, extract_country
from recordmill.operators import messages as msg
from recordmill.operators import upsert
from recordmill.operators.history import with_values_before
from recordmill.operators.policy import FAIL, QUARANTINE, check_policy
from recordmill.plans.records import strict_long_sql
from recordmill.schema import DERIVED_FIELDS, KEY, RECORD_FIELDS, TYPED_COLUMNS
from recordmill.sinks.tables import append_batch, overwrite_snapshot, read_appended
from recordmill.tables import fresh_dir, read_table

COMPANY_TOPIC = "company_data_new"
RECORD_TOPIC = "lakh_data3"
POSITION_COLS = ("topic", "partition", "offset")


def _messages(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    df = read_table(spark, tables_dir, "topic_messages")
    return df if topic is None else df.where(F.col("topic") == topic)


# ----------------------------------------------------------------- decoding


def bytes_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each body as UTF-8 text, with a flag for bodies that are not valid UTF-8."""
    valid = utf8_valid("value")
    return _messages(spark, tables_dir).select(
        *POSITION_COLS, valid.alias("valid"), F.when(valid, body_text("value")).alias("text")
    )


BYTES_TO_TEXT_SQL = """
SELECT topic, partition, "offset",
       CASE WHEN value IS NOT NULL THEN try(decode(value)) IS NOT NULL END AS valid,
       try(decode(value)) AS text
FROM topic_messages
"""


def decode_dynamic(df: DataFrame, on_error: str = FAIL) -> DataFrame:
    """Messages with ``fields``: every member of the body, explicit nulls included.

    A null, non-UTF-8 or non-object body is rejected: under ``fail`` the job
    stops, under ``quarantine`` such messages are left out (see
    ``rejected_bodies`` for them).
    """
    check_policy(on_error)
    decoded = msg.with_fields(df)
    if on_error == QUARANTINE:
        return decoded.where(F.col(msg.FIELDS).isNotNull())
    fail = F.raise_error(F.concat(F.lit("message is not a JSON object: "), F.col("topic")))
    return decoded.withColumn(msg.FIELDS, F.when(F.col(msg.FIELDS).isNull(), fail).otherwise(F.col(msg.FIELDS)))


def rejected_bodies(df: DataFrame) -> DataFrame:
    """Messages whose body is null, not UTF-8 or not one JSON object."""
    return msg.with_fields(df).where(F.col(msg.FIELDS).isNull()).drop(msg.FIELDS)


def json_decode_dynamic(spark: SparkSession, tables_dir: str, on_error: str = QUARANTINE) -> DataFrame:
    """Every decodable message as a map of its members."""
    return decode_dynamic(_messages(spark, tables_dir), on_error).select(*POSITION_COLS, msg.FIELDS)


def field_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decodable company message, which typed fields its body has."""
    names = {"has_company_id": KEY, "has_employees": "Employees", "has_revenue": "Revenue",
             "has_siccode": "Siccode", "has_naicscode": "Naicscode"}
    decoded = decode_dynamic(_messages(spark, tables_dir, COMPANY_TOPIC), QUARANTINE)
    return decoded.select(*POSITION_COLS, *[msg.has(n).alias(a) for a, n in names.items()])


def _object_sql(t: str) -> str:
    return f"CASE WHEN {t} IS NOT NULL AND json_valid({t}) THEN json_type({t}) = 'OBJECT' ELSE false END"


FIELD_PRESENT_SQL = f"""
SELECT topic, partition, "offset",
       list_contains(json_keys(t), 'Company_ID') AS has_company_id,
       list_contains(json_keys(t), 'Employees') AS has_employees,
       list_contains(json_keys(t), 'Revenue') AS has_revenue,
       list_contains(json_keys(t), 'Siccode') AS has_siccode,
       list_contains(json_keys(t), 'Naicscode') AS has_naicscode
FROM (SELECT topic, partition, "offset", CASE WHEN {_object_sql('try(decode(value))')} THEN decode(value) END AS t
      FROM topic_messages WHERE topic = '{COMPANY_TOPIC}')
WHERE t IS NOT NULL
"""


def flatten_struct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record-topic messages decoded into the sixteen text fields."""
    return msg.decode_records(_messages(spark, tables_dir, RECORD_TOPIC))


# ------------------------------------------------------------------- audits


def message_decode_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: counts of null, non-UTF-8, non-object and keyless
    bodies, and the offset and time ranges."""
    decoded = msg.with_fields(_messages(spark, tables_dir))
    body, fields = F.col("value"), F.col(msg.FIELDS)
    valid = utf8_valid("value")
    return decoded.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(body.isNull()).alias("null_bodies"),
        F.count_if(body.isNotNull() & ~valid).alias("not_utf8"),
        F.count_if(valid & fields.isNull()).alias("not_object"),
        F.count_if(fields.isNotNull()).alias("objects"),
        F.count_if(fields.isNotNull() & msg.field(KEY).isNull()).alias("without_company_id"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )


MESSAGE_DECODE_AUDIT_SQL = f"""
WITH d AS (
  SELECT topic, partition, "offset", timestamp, value, try(decode(value)) AS t FROM topic_messages),
c AS (
  SELECT *, {_object_sql('t')} AS obj FROM d)
SELECT topic, partition, count(*) AS messages,
       count(*) FILTER (WHERE value IS NULL) AS null_bodies,
       count(*) FILTER (WHERE value IS NOT NULL AND t IS NULL) AS not_utf8,
       count(*) FILTER (WHERE t IS NOT NULL AND NOT obj) AS not_object,
       count(*) FILTER (WHERE obj) AS objects,
       count(*) FILTER (WHERE CASE WHEN obj THEN json_extract(t, '$.Company_ID') IS NULL
                                       OR json_type(json_extract(t, '$.Company_ID')) = 'NULL' END)
         AS without_company_id,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min(timestamp) AS min_timestamp, max(timestamp) AS max_timestamp
FROM c GROUP BY topic, partition
"""


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies delivered two or more times in a topic, byte for byte.

    Repeats within a task are counted there, so a much-repeated body is
    shuffled once per task.
    """
    bodies = _messages(spark, tables_dir).where(F.col("value").isNotNull())
    return bodies.groupBy("topic", "value").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


DUPLICATE_MESSAGES_SQL = """
SELECT topic, value, count(*) AS copies FROM topic_messages
WHERE value IS NOT NULL GROUP BY topic, value HAVING count(*) > 1
"""


# ----------------------------------------------------------- the typed load


def checked_company_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company-topic messages with ``fields`` and the first rejection ``reason``."""
    return msg.check_messages(_messages(spark, tables_dir, COMPANY_TOPIC))


def quarantine(spark: SparkSession, tables_dir: str, quarantine_root: str | None = None) -> DataFrame:
    """Write every company message the typed load rejects to a quarantine table, and read that."""
    root = quarantine_root or fresh_dir(spark, "quarantine")
    append_batch(msg.quarantined(checked_company_messages(spark, tables_dir)), root, 0)
    return read_appended(spark, root)


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every company message the typed load rejects, with its first reason."""
    return quarantine(spark, tables_dir).select(*POSITION_COLS, msg.REASON)


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected company messages counted by first reason."""
    return quarantine(spark, tables_dir).groupBy(msg.REASON).agg(F.count(F.lit(1)).alias("messages"))


def recheck(quarantined: DataFrame, empty_codes: bool) -> DataFrame:
    """Quarantined messages checked again under other rules: which are accepted now, and why the rest are not."""
    again = msg.check_messages(quarantined.withColumnRenamed(msg.REASON, "old_reason"), empty_codes)
    return again.select(
        *POSITION_COLS,
        F.col("old_reason").alias(msg.REASON),
        F.col(msg.REASON).isNull().alias("accepted"),
        F.col(msg.REASON).alias("new_reason"),
    )


def quarantine_replay(spark: SparkSession, tables_dir: str, empty_codes: bool = True) -> DataFrame:
    """What becomes of the rejected company messages once empty industry codes are allowed."""
    return recheck(quarantine(spark, tables_dir), empty_codes)


def _member(name: str) -> str:
    return f"json_extract_string(t, '$.\"{name}\"')"


def _has_member(name: str) -> str:
    return f"list_contains(json_keys(t), '{name}')"


def _strict_nc(expr: str) -> str:
    return strict_long_sql(f"replace({expr}, ',', '')")


CHECKED_COMPANY_MESSAGES_SQL = f"""
WITH d AS (
  SELECT *, try(decode(value)) AS t FROM topic_messages WHERE topic = '{COMPANY_TOPIC}'),
o AS (
  SELECT * REPLACE (CASE WHEN {_object_sql('t')} THEN t END AS t), {_object_sql('t')} AS obj FROM d)
SELECT *, CASE
  WHEN value IS NULL THEN 'null_body'
  WHEN try(decode(value)) IS NULL THEN 'not_utf8'
  WHEN NOT obj THEN 'not_json'
  WHEN {strict_long_sql(_member(KEY))} IS NULL THEN 'bad_company_id'
  WHEN {strict_long_sql(_member('Id'))} IS NULL THEN 'bad_id'
  WHEN {_has_member('Revenue')} AND {_member('Revenue')} IS NOT NULL AND {_member('Revenue')} <> ''
       AND {_strict_nc(_member('Revenue'))} IS NULL THEN 'bad_revenue'
  WHEN {_has_member('Siccode')} AND {_strict_nc(_member('Siccode'))} IS NULL THEN 'bad_siccode'
  WHEN {_has_member('Naicscode')} AND {_strict_nc(_member('Naicscode'))} IS NULL THEN 'bad_naicscode'
  END AS reason
FROM o
"""

REJECTED_MESSAGES_SQL = f"""
SELECT topic, partition, "offset", reason FROM ({CHECKED_COMPANY_MESSAGES_SQL}) WHERE reason IS NOT NULL
"""

QUARANTINE_REPORT_SQL = f"""
SELECT reason, count(*) AS messages FROM ({CHECKED_COMPANY_MESSAGES_SQL}) WHERE reason IS NOT NULL
GROUP BY reason
"""


def company_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company: accepted versions, distinct names, first and last message time."""
    checked = checked_company_messages(spark, tables_dir)
    accepted = checked.where(F.col(msg.REASON).isNull()).select(
        msg.strict_long(msg.field(KEY)).alias(KEY), msg.field("Company_Name").alias("name"), "timestamp"
    )
    return accepted.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("name").alias("names"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


COMPANY_HISTORY_SQL = f"""
SELECT {strict_long_sql(_member(KEY))} AS Company_ID, count(*) AS versions,
       count(DISTINCT {_member('Company_Name')}) AS names,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM ({CHECKED_COMPANY_MESSAGES_SQL}) WHERE reason IS NULL GROUP BY 1
"""


def typed_patch_table(checked: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The typed company table patched with the accepted messages of ``checked``.

    ``stored`` is an optional starting table without position columns.
    """
    changes = msg.typed_changes(checked)
    base = None if stored is None else upsert.stored_as_patch_base(stored, KEY, msg.oldest_position())
    merged = upsert.patch_merge(base, changes, KEY)
    return upsert.public_columns(merged).select(*[n for n, _ in TYPED_COLUMNS])


def topic_to_table_and_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the typed patch load: the final table from all company messages."""
    return typed_patch_table(checked_company_messages(spark, tables_dir))


def merged_store(spark: SparkSession, tables_dir: str, checked: DataFrame) -> DataFrame:
    """The stored company table patched with the accepted messages of ``checked``."""
    stored = read_table(spark, tables_dir, "company_store").withColumns(
        {"Employees_raw": F.lit(None).cast("string"), "Revenue_raw": F.lit(None).cast("string")}
    )
    return typed_patch_table(checked, stored.select(*[F.col(n).cast(t).alias(n) for n, t in TYPED_COLUMNS]))


def store_merge_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Patch the stored company table with the company topic into a new table.

    The merged table is written to ``<out_dir>/table`` (never over the stored
    table it reads) and rejected messages to ``<out_dir>/quarantine``; the
    merged table is returned as written.
    """
    target = out_dir or fresh_dir(spark, "store-merge")
    checked = checked_company_messages(spark, tables_dir).persist()
    try:
        overwrite_snapshot(merged_store(spark, tables_dir, checked), f"{target}/table")
        overwrite_snapshot(msg.quarantined(checked), f"{target}/quarantine")
    finally:
        checked.unpersist()
    return spark.read.parquet(f"{target}/table")


def store_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field, how many stored companies the company topic would set, change or erase.

    Compares the stored table with the merged one, which is not written.
    Text kept in place of a number counts as the field's value.
    """
    store = read_table(spark, tables_dir, "company_store")
    merged = merged_store(spark, tables_dir, checked_company_messages(spark, tables_dir))
    fields = [c for c in store.columns if c != KEY]
    pairs = store.alias("old").join(merged.alias("new"), KEY)
    counts = []
    for f in fields:
        before, after = F.col(f"old.{f}").cast("string"), F.col(f"new.{f}").cast("string")
        if f"{f}_raw" in merged.columns:
            after = F.coalesce(after, F.col(f"new.{f}_raw"))
        kinds = {
            "newly_set": before.isNull() & after.isNotNull(),
            "changed": before != after,
            "erased": before.isNotNull() & after.isNull(),
        }
        counts.append(F.struct(F.lit(f).alias("field"), *(F.count_if(c).alias(n) for n, c in kinds.items())))
    return pairs.agg(F.array(*counts).alias("fields")).select(F.inline("fields"))


def message_extra_fields(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Message fields outside the company record, kept in the company table as the map ``extra``.

    The whole table is written to ``out_dir``; the key and ``extra`` are returned.
    """
    target = out_dir or fresh_dir(spark, "companies-with-extra-fields")
    checked = checked_company_messages(spark, tables_dir).persist()
    try:
        extra = msg.extra_fields(checked, RECORD_FIELDS + DERIVED_FIELDS)
        overwrite_snapshot(typed_patch_table(checked).join(extra, KEY), target)
    finally:
        checked.unpersist()
    return spark.read.parquet(target).select(KEY, "extra")


def company_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a company field that an accepted message made, with old and new value as text.

    Typed values are compared, so another spelling of a number is no change.
    """
    checked = checked_company_messages(spark, tables_dir)
    values, present = msg.typed_values()
    entries = []
    for name, value in values.items():
        if not name.endswith("_raw"):
            text = F.coalesce(*(values[n].cast("string") for n in (name, f"{name}_raw") if n in values))
            entries.append(F.when(present[name], F.struct(F.lit(name).alias("field"), text.alias("new_value"))))
    carried = (
        checked.where(F.col(msg.REASON).isNull())
        .select("partition", "offset", "timestamp", msg.strict_long(msg.field(KEY)).alias(KEY), F.array_compact(F.array(*entries)).alias("set"))
        .select("partition", "offset", "timestamp", KEY, F.inline("set"))
    )
    carried = carried.withColumn("set", F.struct("new_value"))  # a set null is a value too
    known = with_values_before(carried, [KEY, "field"], msg.POSITION, ["set"]).withColumn("old_value", F.col("before_set.new_value"))
    changes = known.where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    return changes.select("partition", "offset", "field", KEY, F.col("timestamp").alias("changed_at"), "old_value", "new_value")


def company_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each company's row held over time, from when until when, by its accepted messages.

    The record number ``Id`` is left out.  Messages with the same time count
    as one, and those that change nothing start no version.
    """
    checked = checked_company_messages(spark, tables_dir)
    values, present = msg.typed_values()
    names = [n for n in values if n != "Id"]
    carried = [F.when(present[n], F.struct(values[n].alias("value"))).alias(n) for n in names]
    sets = checked.where(F.col(msg.REASON).isNull()).select(msg.strict_long(msg.field(KEY)).alias(KEY), *msg.POSITION, *carried)
    place = F.struct("partition", "offset")
    moments = sets.groupBy(KEY, "timestamp").agg(*(F.max_by(n, F.when(F.col(n).isNotNull(), place)).alias(n) for n in names))
    moments = with_values_before(moments.withColumn("row", F.lit(True)), [KEY], ["timestamp"], ["row", *names])
    now = {n: F.coalesce(n, f"before_{n}")["value"] for n in names}
    differs = F.exists(F.array(*(~now[n].eqNullSafe(F.col(f"before_{n}.value")) for n in names)), lambda x: x)
    versions = moments.where(F.isnull("before_row") | differs).select(KEY, "timestamp", *(now[n].alias(n) for n in names))
    versions = with_values_before(versions.withColumn("valid_from", F.col("timestamp")), [KEY], ["timestamp"], ["valid_from"], after=True)
    return versions.select(KEY, "valid_from", F.col("before_valid_from").alias("valid_to"), *names)


def _typed_member_sql(name: str, kind: str) -> str:
    if name == "Id":
        return strict_long_sql(_member("Id"))
    if name == "Employees":
        return _strict_nc(_member("Employees"))
    if name == "Employees_raw":
        return f"CASE WHEN {_member('Employees')} IS NOT NULL AND {_strict_nc(_member('Employees'))} IS NULL THEN {_member('Employees')} END"
    if name == "Revenue":
        return f"CASE WHEN {_member('Revenue')} <> '' THEN {_strict_nc(_member('Revenue'))} END"
    if name == "Revenue_raw":
        return f"CASE WHEN {_member('Revenue')} = '' THEN '' END"
    if name in ("Siccode", "Naicscode"):
        return _strict_nc(_member(name))
    return _member(name)


def _presence_member(name: str) -> str:
    return {"Employees_raw": "Employees", "Revenue_raw": "Revenue"}.get(name, name)


_MSG_ORDER = 'timestamp, partition, "offset"'

TOPIC_TO_TABLE_AND_INDEX_SQL = (
    f"SELECT {strict_long_sql(_member(KEY))} AS Company_ID, "
    + ", ".join(
        f"last({_typed_member_sql(n, k)} ORDER BY {_MSG_ORDER}) FILTER (WHERE {_has_member(_presence_member(n))}) AS {n}"
        for n, k in TYPED_COLUMNS
        if n != KEY
    )
    + f" FROM ({CHECKED_COMPANY_MESSAGES_SQL}) WHERE reason IS NULL GROUP BY 1"
)


def stale_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies of the patched table whose Country or City doesn't fit their headquarters, with the right values.

    A patch that brings a shorter address leaves the old city in place.
    """
    table = topic_to_table_and_index(spark, tables_dir).where(F.col("Headquarters").isNotNull())
    right = {"Country": extract_country("Headquarters"), "City": extract_city("Headquarters")}
    stale = F.exists(F.array(*(~F.col(c).eqNullSafe(value) for c, value in right.items())), lambda x: x)
    old = (F.col(c).alias(f"old_{c.lower()}") for c in right)
    return table.where(stale).select(KEY, "Headquarters", *old, *(value.alias(c) for c, value in right.items()))


STALE_LOCATIONS_SQL = f"""
SELECT Company_ID, Headquarters, old_country, old_city, Country, City
FROM (SELECT Company_ID, Headquarters, Country AS old_country, City AS old_city, string_split(Headquarters, ', ')[-1] AS Country,
             CASE WHEN len(string_split(Headquarters, ', ')) >= 3 THEN string_split(Headquarters, ', ')[-3] END AS City
      FROM ({TOPIC_TO_TABLE_AND_INDEX_SQL}) WHERE Headquarters IS NOT NULL)
WHERE old_country IS DISTINCT FROM Country OR old_city IS DISTINCT FROM City
"""


def replace_record_table(messages: DataFrame) -> DataFrame:
    """Record-topic messages replace-upserted by their lenient INT Company_ID."""
    rows = msg.fixed_load_rows(messages)
    changes = upsert.replace_changes(rows, KEY, RECORD_FIELDS, msg.position())
    return upsert.replace_reduce(changes, KEY).select(*TOPIC_TO_TABLE_COLUMNS)


TOPIC_TO_TABLE_COLUMNS = ("Id", "Company_ID") + tuple(f for f in RECORD_FIELDS if f not in ("Id", "Company_ID"))


def topic_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the record-topic load: the final replace-upserted table."""
    return replace_record_table(_messages(spark, tables_dir, RECORD_TOPIC))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages stamped earlier than the message at the previous offset of
    their topic partition, with how far back they are.

    Each message is paired with its predecessor by an equi-join on
    (topic, partition, offset - 1), so the work spreads by offset instead of
    putting a whole topic partition into one window task.
    """
    # A message is identified by its position; redelivered copies count once.
    position = ["topic", "partition", "offset"]
    msgs = _messages(spark, tables_dir).select(*position, "timestamp").dropDuplicates(position)
    previous = msgs.select(
        "topic", "partition", (F.col("offset") + 1).alias("offset"), F.col("timestamp").alias("previous_timestamp")
    )
    paired = msgs.join(previous, ["topic", "partition", "offset"])
    late = paired.where(F.col("timestamp") < F.col("previous_timestamp"))
    seconds = (F.unix_micros("previous_timestamp") - F.unix_micros("timestamp")) / F.lit(1_000_000)
    return late.select(
        "topic", "partition", "offset", "timestamp", "previous_timestamp", seconds.alias("seconds_earlier")
    )


LATE_MESSAGES_SQL = """
SELECT topic, partition, "offset", timestamp, previous_timestamp,
       (epoch_us(previous_timestamp) - epoch_us(timestamp)) / 1000000.0 AS seconds_earlier
FROM (SELECT *, lag(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset") AS previous_timestamp,
             lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS previous_offset
      FROM (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp
            FROM topic_messages))
WHERE previous_offset = "offset" - 1 AND timestamp < previous_timestamp
"""
