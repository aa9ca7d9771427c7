"""Decoding, checking and typing of company messages.

A message is a row in the column layout of a topic source (``key``,
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``).  Its body is
one JSON object.  Two loads read messages:

* the fixed load decodes the sixteen record fields as text and casts the
  keys leniently (``decode_records``);
* the typed load keeps every member of the body, rejects messages it cannot
  type, and types ids, head counts, revenue and codes
  (``check_messages`` and ``typed_changes``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordmill.functions.messages import body_text, decode_fixed, decode_map, lenient_text, utf8_valid
from recordmill.functions.numbers import strict_long, strict_long_after_commas
from recordmill.operators.keys import cast_keys_lenient
from recordmill.operators.upsert import patch_changes
from recordmill.schema import KEY, TYPED_COLUMNS, record_schema

# Where a message stands in a topic: producer time, then partition and offset.
POSITION = ("timestamp", "partition", "offset")
POSITION_TYPE = "struct<timestamp:timestamp,partition:int,offset:bigint>"

# Rejection reasons of the typed load, in the order they are tested; a
# rejected message carries the first that applies.
REASONS = (
    "null_body",
    "not_utf8",
    "not_json",
    "bad_company_id",
    "bad_id",
    "bad_revenue",
    "bad_siccode",
    "bad_naicscode",
)

FIELDS = "fields"
REASON = "reason"


def position() -> Column:
    """The arrival position of a message, as a sortable struct."""
    return F.struct(*[F.col(c) for c in POSITION])


def oldest_position() -> Column:
    """A position that sorts before every message: a struct whose fields are
    null (nulls sort first).  The struct itself must not be null, since
    ``max_by`` ignores rows whose ordering is null."""
    return F.struct(
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
    )


def field(name: str) -> Column:
    """Member ``name`` of the decoded body (null when absent or JSON null)."""
    return F.col(FIELDS).getItem(name)


def has(name: str) -> Column:
    """Whether the decoded body has a member named exactly ``name``."""
    return F.map_contains_key(F.col(FIELDS), F.lit(name))


# --------------------------------------------------------------- fixed load


def decode_records(df: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Bodies decoded leniently into the sixteen record fields, as text.

    Invalid UTF-8 is replaced with U+FFFD before parsing; a null, malformed
    or non-object body gives sixteen nulls.
    """
    record = decode_fixed(lenient_text("value"), record_schema())
    return df.select(*keep, record.alias("record")).select(*keep, "record.*")


def fixed_load_rows(df: DataFrame) -> DataFrame:
    """Rows of the fixed load: decoded records with ``Id`` and ``Company_ID`` as INT."""
    return cast_keys_lenient(decode_records(df, keep=POSITION))


# --------------------------------------------------------------- typed load


def with_fields(df: DataFrame) -> DataFrame:
    """Add ``fields``: the body as a map of every member, or null when it is
    null, not UTF-8, or not one JSON object."""
    text = body_text("value")
    return df.withColumn(FIELDS, F.when(utf8_valid("value"), decode_map(text)))


class Access:
    """How the typed rules read a record: member values and presence.

    Messages read members of the decoded body (a JSON null is present);
    cleaned rows read columns (a null column is absent, as it would be once
    the row is encoded as a message with null fields left out).
    """

    def __init__(self, get, present):
        self.get = get
        self.has = present


MESSAGE = Access(field, has)
ROW = Access(F.col, lambda name: F.col(name).isNotNull())


def typed_reason(access: Access = MESSAGE, empty_codes: bool = False) -> Column:
    """The first rule a decoded record breaks, or null when it can be typed.

    With ``empty_codes``, a code that is the empty string is accepted (as null).
    """
    get, has_ = access.get, access.has

    def bad_code(name: str) -> Column:
        bad = has_(name) & strict_long_after_commas(get(name)).isNull()
        return bad & ~get(name).eqNullSafe("") if empty_codes else bad

    revenue = get("Revenue")
    bad_revenue = revenue.isNotNull() & (revenue != "") & strict_long_after_commas(revenue).isNull()
    return (
        F.when(strict_long(get(KEY)).isNull(), F.lit("bad_company_id"))
        .when(strict_long(get("Id")).isNull(), F.lit("bad_id"))
        .when(has_("Revenue") & bad_revenue, F.lit("bad_revenue"))
        .when(bad_code("Siccode"), F.lit("bad_siccode"))
        .when(bad_code("Naicscode"), F.lit("bad_naicscode"))
    )


def rejection_reason(empty_codes: bool = False) -> Column:
    """The first rejection reason of a message with ``fields``, or null."""
    return (
        F.when(F.col("value").isNull(), F.lit("null_body"))
        .when(~utf8_valid("value"), F.lit("not_utf8"))
        .when(F.col(FIELDS).isNull(), F.lit("not_json"))
        .otherwise(typed_reason(MESSAGE, empty_codes))
    )


def observe_checks(checked: DataFrame, name: str = "record_checks") -> DataFrame:
    """Record how many rows were checked and rejected, as observed metrics.

    Besides reporting, the observation is where later filters on ``reason``
    stop: Catalyst does not push predicates through it, so the body is
    decoded once per message instead of once per rule that reads it.
    """
    return checked.observe(
        f"{name}_{uuid.uuid4().hex[:8]}",
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col(REASON).isNotNull()).alias("rejected"),
    )


def check_messages(df: DataFrame, empty_codes: bool = False) -> DataFrame:
    """Add ``fields`` and ``reason`` (null for an accepted message)."""
    return observe_checks(with_fields(df).withColumn(REASON, rejection_reason(empty_codes)), "message_checks")


def typed_values(access: Access = MESSAGE) -> tuple[dict[str, Column], dict[str, Column]]:
    """Typed values and presence flags of an accepted record, per output column."""
    get, has_ = access.get, access.has
    employees, revenue = get("Employees"), get("Revenue")
    employees_value = strict_long_after_commas(employees)
    special: dict[str, tuple[Column, Column]] = {
        "Id": (strict_long(get("Id")), has_("Id")),
        "Employees": (employees_value, has_("Employees")),
        "Employees_raw": (F.when(employees.isNotNull() & employees_value.isNull(), employees), has_("Employees")),
        "Revenue": (F.when(revenue != "", strict_long_after_commas(revenue)), has_("Revenue")),
        "Revenue_raw": (F.when(revenue == "", F.lit("")), has_("Revenue")),
        "Siccode": (strict_long_after_commas(get("Siccode")), has_("Siccode")),
        "Naicscode": (strict_long_after_commas(get("Naicscode")), has_("Naicscode")),
    }
    values, present = {}, {}
    for name, kind in TYPED_COLUMNS:
        if name == KEY:
            continue
        value, flag = special.get(name, (get(name), has_(name)))
        values[name] = value.cast(kind)
        present[name] = flag
    return values, present


def typed_changes(checked: DataFrame, access: Access = MESSAGE, order: Column | None = None) -> DataFrame:
    """Accepted records as patch changes keyed by the integer ``Company_ID``.

    ``checked`` has a ``reason`` column; rows with a reason are left out.
    """
    accepted = checked.where(F.col(REASON).isNull()).withColumn(KEY, strict_long(access.get(KEY)))
    values, present = typed_values(access)
    return patch_changes(accepted, KEY, values, present, position() if order is None else order)


def history_documents(checked: DataFrame, accepted_only: bool = True) -> DataFrame:
    """Messages as history documents: position and the member map.

    With ``accepted_only`` only messages the typed load accepts are kept,
    else every message whose body is one JSON object.
    """
    keep = F.col(REASON).isNull() if accepted_only else F.col(FIELDS).isNotNull()
    return checked.where(keep).select(
        "topic", "partition", "offset", F.col(FIELDS).alias("doc")
    )


def quarantined(checked: DataFrame) -> DataFrame:
    """Rejected messages, whole, with their first reason."""
    return checked.where(F.col(REASON).isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "key", "value", REASON
    )


def last_members(checked: DataFrame, known: tuple[str, ...] = ()) -> DataFrame:
    """(``Company_ID``, name, text, at) of the last value of each member, but for ``known`` ones, in accepted messages.

    A company whose messages hold no such member has one row with null values.
    """
    others = F.map_filter(FIELDS, lambda name, _: ~name.isin(*known)) if known else F.col(FIELDS)
    accepted = checked.where(F.col(REASON).isNull()).select(
        strict_long(field(KEY)).alias(KEY), position().alias("at"), F.explode_outer(others).alias("name", "text")
    )
    return accepted.groupBy(KEY, "name").agg(F.max_by("text", "at").alias("text"), F.max("at").alias("at"))


def extra_fields(checked: DataFrame, known: tuple[str, ...]) -> DataFrame:
    """Per ``Company_ID``, the members of accepted messages that are not ``known``, as the map ``extra``.

    Each has the value of the company's last message that holds it; a company
    without any has an empty map.
    """
    entry = F.when(F.col("name").isNotNull(), F.struct("name", "text"))
    return last_members(checked, known).groupBy(KEY).agg(F.map_from_entries(F.collect_list(entry)).alias("extra"))


def document_patches(checked: DataFrame) -> DataFrame:
    """Per ``Company_ID``, what accepted messages set in a document store: the map ``fields`` from name to (value, at).

    Numbers that the typed load would parse are written in plain decimal, all
    else as in the message.  ``at`` is the position of the message that a value
    is from, by which a store can tell it from a newer one.
    """
    name, text = F.col("name"), F.col("text")
    number = F.when(name.isin("Id", KEY), strict_long(text)).when(
        name.isin("Employees", "Revenue", "Siccode", "Naicscode"), strict_long_after_commas(text)
    )
    value = F.coalesce(number.cast("string"), text).alias("value")
    entries = F.collect_list(F.struct(name, F.struct(value, "at")))
    return last_members(checked).groupBy(KEY).agg(F.map_from_entries(entries).alias("fields"))
