"""The company record and the column layouts the jobs exchange."""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen fields of a company record, in record order.
RECORD_FIELDS: tuple[str, ...] = (
    "Id",
    "Company_url",
    "Company_ID",
    "Company_Name",
    "Headquarters",
    "Website",
    "Employees",
    "Stock_Symbol",
    "Ticker",
    "Revenue",
    "Phone",
    "Siccode",
    "Naicscode",
    "Description",
    "Industry",
    "Company_Logo_URL",
)

# The upsert key of every keyed company table.
KEY = "Company_ID"

# Fields derived from Headquarters when a record is cleaned for publishing.
DERIVED_FIELDS: tuple[str, ...] = ("Country", "City")

# Text columns whose double quotes are removed when workbooks are converted.
QUOTED_TEXT_FIELDS: tuple[str, ...] = ("Company_Name", "Headquarters", "Description", "Industry")

# Columns that the publishing cleaner defaults to "0" when null.
NUMERIC_TEXT_FIELDS: tuple[str, ...] = ("Employees", "Revenue", "Siccode", "Naicscode")

# Columns of a message-topic source (the layout of Spark's Kafka source).
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Columns of a file listing (the layout of Spark's binaryFile source).
FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Columns of the typed keyed table kept by the patch load of cleaned messages,
# in output order, with their types.
TYPED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("Company_ID", "bigint"),
    ("Id", "bigint"),
    ("Company_url", "string"),
    ("Company_Name", "string"),
    ("Headquarters", "string"),
    ("Website", "string"),
    ("Employees", "bigint"),
    ("Employees_raw", "string"),
    ("Stock_Symbol", "string"),
    ("Ticker", "string"),
    ("Revenue", "bigint"),
    ("Revenue_raw", "string"),
    ("Phone", "string"),
    ("Siccode", "bigint"),
    ("Naicscode", "bigint"),
    ("Description", "string"),
    ("Industry", "string"),
    ("Company_Logo_URL", "string"),
    ("Country", "string"),
    ("City", "string"),
)


def record_schema(extra: tuple[str, ...] = ()) -> T.StructType:
    """All sixteen record fields (and any ``extra`` names) as nullable text."""
    return T.StructType([T.StructField(name, T.StringType()) for name in RECORD_FIELDS + extra])


def typed_schema() -> T.StructType:
    """Schema of the typed keyed table, built from TYPED_COLUMNS."""
    kinds = {"bigint": T.LongType(), "string": T.StringType()}
    return T.StructType([T.StructField(n, kinds[k]) for n, k in TYPED_COLUMNS])
