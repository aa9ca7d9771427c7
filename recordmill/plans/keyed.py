"""Keyed views of the CSV rows: upserts, the patched company table and its
summaries, and profiles of the raw fields.

Rows arrive in the order (file_time, source_file, line_no).  Every upsert is
one aggregation by key with map-side combining, so a company that appears in
a large share of the rows costs one row per map task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordmill.functions.messages import body_text, decode_map
from recordmill.functions.text import digits_only, extract_country, trim_ascii
from recordmill.operators import messages as msg
from recordmill.operators import upsert
from recordmill.operators.cleaning import clean_for_publish
from recordmill.plans.records import strict_long_sql
from recordmill.schema import KEY, RECORD_FIELDS
from recordmill.sinks.tables import read_appended
from recordmill.sinks.topics import file_topic_writer, in_key_order
from recordmill.streaming.jobs import patched_table, replaced_table
from recordmill.tables import fresh_dir, read_table

# Arrival position of a parsed CSV row.
ARRIVAL = ("file_time", "source_file", "line_no")
VALUE_FIELDS = tuple(f for f in RECORD_FIELDS if f != KEY)
_ORDER_SQL = "file_time, source_file, line_no"


def arrival() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL])


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "company_rows")


# ------------------------------------------------------------------ upserts


def replace_changes(rows: DataFrame) -> DataFrame:
    """Rows as changes that set every field of their Company_ID text, nulls included."""
    return upsert.replace_changes(rows, KEY, RECORD_FIELDS, arrival())


def patch_changes(rows: DataFrame) -> DataFrame:
    """Rows as changes that set the non-null fields of their Company_ID text."""
    values = {f: F.col(f) for f in VALUE_FIELDS}
    present = {f: F.col(f).isNotNull() for f in VALUE_FIELDS}
    return upsert.patch_changes(rows, KEY, values, present, arrival())


def upsert_replace(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """A stored keyed table after every CSV row has replaced all fields of its company."""
    table = replaced_table(spark, table_root or fresh_dir(spark, "replaced-companies"))
    table.apply(replace_changes(_rows(spark, tables_dir)), 0)
    return table.read().select(*RECORD_FIELDS)


UPSERT_REPLACE_SQL = f"""
SELECT {", ".join(RECORD_FIELDS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY Company_ID ORDER BY {_ORDER_SQL.replace(",", " DESC,")} DESC) AS rn
  FROM company_rows) WHERE rn = 1
"""


def upsert_patch(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """A stored keyed table after every CSV row has set its non-null fields."""
    table = patched_table(spark, table_root or fresh_dir(spark, "patched-companies"))
    table.apply(patch_changes(_rows(spark, tables_dir)), 0)
    return table.read().select(*RECORD_FIELDS)


def _last_present(f: str, order: str = _ORDER_SQL) -> str:
    return f"last({f} ORDER BY {order}) FILTER (WHERE {f} IS NOT NULL)"


UPSERT_PATCH_SQL = "SELECT " + ", ".join(
    KEY if f == KEY else f"{_last_present(f)} AS {f}" for f in RECORD_FIELDS
) + " FROM company_rows GROUP BY Company_ID"


def topic_publish_keyed(spark: SparkSession, tables_dir: str, topic_dir: str | None = None, topic: str = "company_data_new") -> DataFrame:
    """Publish every CSV row with its Company_ID as message key, so that a company's messages stay in order.

    Returns the messages read back: key, position among those of the key, and fields.
    """
    folder = topic_dir or fresh_dir(spark, "keyed-topic")
    body = F.to_json(F.struct(*RECORD_FIELDS))
    rows = _rows(spark, tables_dir).select(F.col(KEY).alias("key"), body.alias("value"), *ARRIVAL)
    file_topic_writer(folder, topic)(in_key_order(rows, list(ARRIVAL)), 0)
    sent = read_appended(spark, folder)
    keyed = F.col("key").isNotNull()
    # Messages without a key are not numbered, so each may go anywhere.
    of_key = Window.partitionBy("key", F.when(~keyed, F.struct("partition", "offset"))).orderBy("offset")
    seq = F.when(keyed, F.row_number().over(of_key)).cast("bigint")
    return sent.select(F.col("key").cast("string").alias("key"), seq.alias("seq"), decode_map(body_text("value")).alias("fields"))


def upsert_semantics_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field, how many companies end with a different value under replace
    and patch upserts of the same rows.

    Both results come out of one aggregation by key, so the rows are
    shuffled once.
    """
    rows = _rows(spark, tables_dir)
    order = arrival()
    per_key = rows.groupBy(KEY).agg(
        F.max_by(F.struct(*VALUE_FIELDS), order).alias("replaced"),
        *[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), order)).alias(f) for f in VALUE_FIELDS],
    )
    differs = [
        F.sum(F.when(~F.col("replaced." + f).eqNullSafe(F.col(f)), 1).otherwise(0)).alias(f)
        for f in VALUE_FIELDS
    ]
    totals = per_key.agg(*differs)
    pairs = ", ".join(f"'{f}', `{f}`" for f in VALUE_FIELDS)
    return totals.selectExpr(f"stack({len(VALUE_FIELDS)}, {pairs}) AS (field, differing_keys)").select(
        "field", F.col("differing_keys").cast("bigint").alias("differing_keys")
    )


UPSERT_SEMANTICS_DIFF_SQL = (
    "WITH r AS (" + UPSERT_REPLACE_SQL + "), p AS (" + UPSERT_PATCH_SQL + ") "
    + " UNION ALL ".join(
        f"SELECT '{f}' AS field, CAST(count(*) FILTER (WHERE r.{f} IS DISTINCT FROM p.{f}) AS BIGINT) "
        f"AS differing_keys FROM r JOIN p ON r.Company_ID IS NOT DISTINCT FROM p.Company_ID"
        for f in VALUE_FIELDS
    )
)


# ------------------------------------------------------- the patched table


def typed_patch_of_rows(rows: DataFrame) -> DataFrame:
    """The typed company table that results when CSV rows, cleaned for
    publishing, are loaded like messages of the company topic.

    A cleaned row carries exactly its non-null fields, so the typed rules
    read columns directly; no JSON is encoded or parsed.  Rejected rows are
    left out.
    """
    cleaned = clean_for_publish(rows.select(*RECORD_FIELDS, arrival().alias("_arrival")), keep=("_arrival",))
    checked = msg.observe_checks(cleaned.withColumn(msg.REASON, msg.typed_reason(msg.ROW)), "row_checks")
    changes = msg.typed_changes(checked, msg.ROW, order=F.col("_arrival"))
    return upsert.public_columns(upsert.patch_reduce(changes, KEY))


def _figures_by(patched: DataFrame, group: str) -> DataFrame:
    return patched.groupBy(group).agg(
        F.count(F.lit(1)).alias("companies"),
        F.sum("Employees").alias("employees"),
        F.sum("Revenue").alias("revenue"),
    )


def country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies, employees and revenue per country after all CSV updates."""
    return _figures_by(typed_patch_of_rows(_rows(spark, tables_dir)), "Country")


def industry_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies, employees and revenue per industry after all CSV updates."""
    return _figures_by(typed_patch_of_rows(_rows(spark, tables_dir)), "Industry")


def _magnitude_sql(c: str) -> str:
    return (
        f"(regexp_replace({c}, '[^0-9]', '', 'g') || CASE WHEN contains({c}, 'Million') THEN '000000' "
        f"WHEN contains({c}, 'Billion') THEN '000000000' ELSE '' END)"
    )


def _strict_nc(c: str) -> str:
    return strict_long_sql(f"replace({c}, ',', '')")


TYPED_PATCH_OF_ROWS_SQL = f"""
WITH cleaned AS (
  SELECT file_time, source_file, line_no, Company_ID, Id, Industry,
         regexp_replace(coalesce(Employees, '0'), '[^0-9]', '', 'g') AS emp,
         {_magnitude_sql("coalesce(Revenue, '0')")} AS rev,
         {_magnitude_sql("coalesce(Siccode, '0')")} AS sic,
         {_magnitude_sql("coalesce(Naicscode, '0')")} AS naics,
         string_split(Headquarters, ', ')[-1] AS Country
  FROM company_rows),
accepted AS (
  SELECT *, {strict_long_sql('Company_ID')} AS cid FROM cleaned
  WHERE {strict_long_sql('Company_ID')} IS NOT NULL AND {strict_long_sql('Id')} IS NOT NULL
    AND (rev = '' OR {_strict_nc('rev')} IS NOT NULL)
    AND {_strict_nc('sic')} IS NOT NULL AND {_strict_nc('naics')} IS NOT NULL)
SELECT cid AS Company_ID,
       {_last_present('Country')} AS Country,
       {_last_present('Industry')} AS Industry,
       last({_strict_nc('emp')} ORDER BY {_ORDER_SQL}) AS Employees,
       last(CASE WHEN rev <> '' THEN {_strict_nc('rev')} END ORDER BY {_ORDER_SQL}) AS Revenue
FROM accepted GROUP BY cid
"""


def _figures_sql(group: str) -> str:
    return (
        f"SELECT {group}, count(*) AS companies, CAST(sum(Employees) AS BIGINT) AS employees, "
        f"CAST(sum(Revenue) AS BIGINT) AS revenue FROM ({TYPED_PATCH_OF_ROWS_SQL}) GROUP BY {group}"
    )


COUNTRY_SUMMARY_SQL = _figures_sql("Country")
INDUSTRY_SUMMARY_SQL = _figures_sql("Industry")


# ----------------------------------------------------------------- profiles


def top_updated_companies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` companies with the most CSV rows; ties go to the smaller key.

    Counting is a combinable aggregation; the top ``k`` is taken per
    partition and then merged, so only ``k`` rows per partition reach the
    final step.
    """
    key = trim_ascii(KEY)
    counts = (
        _rows(spark, tables_dir)
        .select(key.alias(KEY))
        .where(F.col(KEY).isNotNull() & (F.col(KEY) != ""))
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("updates"))
    )
    top = counts.orderBy(F.desc("updates"), F.asc(KEY)).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(_whole_window().orderBy(F.desc("updates"), F.asc(KEY))).cast("int")
    )
    return ranked.select("rank", KEY, "updates")


def _whole_window():
    from pyspark.sql import Window

    return Window.partitionBy(F.lit(0))


_ASCII_SPACE_SQL = "chr(32) || chr(9) || chr(10) || chr(13)"

TOP_UPDATED_COMPANIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY updates DESC, Company_ID) AS INTEGER) AS rank, Company_ID, updates
FROM (SELECT trim(Company_ID, {_ASCII_SPACE_SQL}) AS Company_ID, count(*) AS updates
      FROM company_rows WHERE trim(Company_ID, {_ASCII_SPACE_SQL}) <> ''
      GROUP BY 1 ORDER BY updates DESC, Company_ID LIMIT 10)
"""

# Unicode white space, as Java's (?U)\\s matches it.
_BLANK = "(?U)^\\s+\\z"


def field_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record field: rows, nulls, empty strings, blank strings and distinct values."""
    rows = _rows(spark, tables_dir).select(*RECORD_FIELDS)
    pairs = ", ".join(f"'{f}', `{f}`" for f in RECORD_FIELDS)
    long = rows.selectExpr(f"stack({len(RECORD_FIELDS)}, {pairs}) AS (field, v)")
    v = F.col("v")
    return long.groupBy("field").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(v == "").alias("empties"),
        F.count_if(v.rlike(_BLANK)).alias("blanks"),
        F.count_distinct(v).alias("distinct_values"),
    )


FIELD_FILL_RATES_SQL = """
SELECT field, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE v = '') AS empties,
       count(*) FILTER (WHERE regexp_full_match(v, '[\\t\\n\\v\\f\\r\\x{85}\\p{Z}]+')) AS blanks,
       count(DISTINCT v) AS distinct_values
FROM company_rows UNPIVOT INCLUDE NULLS (v FOR field IN (""" + ", ".join(RECORD_FIELDS) + """))
GROUP BY field
"""


def approx_distinct_companies_by_country(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Rows and an estimate of distinct companies per country.

    Uses the DataSketches HLL sketch built into Spark: small groups are kept
    as exact lists of hash coupons, large ones as 2^lg_k registers (relative
    standard error about 0.8% at lg_k = 14).  Sketches are merged map-side,
    so each task ships at most a few kilobytes per country.
    """
    company = trim_ascii(KEY)
    rows = _rows(spark, tables_dir).select(
        extract_country("Headquarters").alias("Country"),
        F.when(company != "", company).alias("company"),
    )
    return rows.groupBy("Country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("company", lg_k)).cast("double").alias("companies_estimate"),
    )


def approx_employee_quantiles_by_industry(
    spark: SparkSession, tables_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Count, median and 90th percentile of head counts per industry.

    ``percentile_approx`` keeps a mergeable quantile summary per group; with
    ``accuracy`` A the rank error is at most n / A.
    """
    count = digits_only("Employees")
    rows = _rows(spark, tables_dir).select(
        "Industry", F.when(count != "", count.try_cast("bigint")).alias("employees")
    )
    rows = rows.where(F.col("employees").isNotNull())
    q = F.percentile_approx("employees", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("Industry")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("Industry", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )
