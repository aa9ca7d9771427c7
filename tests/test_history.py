"""Earlier and later values in histories, one of which holds a third of all rows."""

import datetime as dt
import json
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from recordmill.operators.history import with_values_before
from recordmill.plans import messages
from recordmill.schema import TOPIC_SCHEMA


def test_same_as_a_window_over_each_key(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["hot"] * 5 + list("abcdefghij")), i, rng.choice([None, None, f"v{i}"]), i % 7 or None) for i in range(1500)]
    df = spark.createDataFrame(rows, "k string, at int, v string, w int").repartition(3)
    for after in (False, True):
        order = Window.partitionBy("k").orderBy(F.col("at").desc() if after else "at").rowsBetween(Window.unboundedPreceding, -1)
        want = df.select("k", "at", *(F.last(c, True).over(order) for c in ("v", "w")))
        got = with_values_before(df, ["k"], ["at"], ["v", "w"], after).select("k", "at", "before_v", "before_w")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_versions_follow_the_row_of_each_company(spark, scratch_dir):
    # Made-up messages: changes, repeats, an erased value, an older late one, and two at the same second.
    start = dt.datetime(2026, 3, 1)
    sets = [
        (0, {"Company_ID": "10", "Ticker": "A", "Employees": "1,200"}),
        (1, {"Company_ID": "10", "Employees": "1200"}),
        (5, {"Company_ID": "10", "Ticker": None}),
        (3, {"Company_ID": "10", "Ticker": "B"}),
        (7, {"Company_ID": "10", "Ticker": "C", "Website": "w"}),
        (7, {"Company_ID": "10", "Ticker": None}),
        (2, {"Company_ID": "20"}),
        (4, {"Company_ID": "20", "Website": None}),
        (6, {"Company_ID": "20", "Employees": "many"}),
    ]
    rows = [(None, json.dumps({"Id": str(i), **s}).encode(), "company_data_new", 0, i, start + dt.timedelta(seconds=t), 0) for i, (t, s) in enumerate(sets)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(f"{scratch_dir}/topic_messages.parquet")
    second = lambda t: t and int((t - start).total_seconds())
    got = sorted(
        ((r.Company_ID, second(r.valid_from), second(r.valid_to), r.Ticker, r.Website, r.Employees, r.Employees_raw)
         for r in messages.company_versions(spark, scratch_dir).collect()),
        key=lambda r: r[:2],
    )
    assert got == [
        (10, 0, 3, "A", None, 1200, None),
        (10, 3, 5, "B", None, 1200, None),
        (10, 5, 7, None, None, 1200, None),
        (10, 7, None, None, "w", 1200, None),
        (20, 2, 6, None, None, None, None),
        (20, 6, None, None, None, None, "many"),
    ]


def test_current_versions_are_the_typed_table(spark, data_root):
    tables = f"{data_root}/sf0.001"
    table = messages.topic_to_table_and_index(spark, tables).drop("Id")
    versions = messages.company_versions(spark, tables).where("valid_to is null").select(*table.columns)
    assert sorted(map(str, versions.collect())) == sorted(map(str, table.collect()))
