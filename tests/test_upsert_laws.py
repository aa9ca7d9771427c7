"""Batch-cutting and replay laws of the keyed upserts, on rows the test builds."""

import glob
import os
import shutil
from functools import partial

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordmill.operators import upsert
from recordmill.sinks import tables
from recordmill.sinks.tables import KeyedTable

KEYS = st.sampled_from(["10", "20", " 10", None])
VALUES = st.sampled_from(["a", "b", "", None])
ROWS = st.lists(st.tuples(KEYS, VALUES, VALUES), min_size=1, max_size=12)


def _frame(spark, rows, start=0):
    data = [(k, w, t, start + i) for i, (k, w, t) in enumerate(rows)]
    return spark.createDataFrame(data, "k string, website string, ticker string, pos bigint")


def _replace_changes(df):
    return upsert.replace_changes(df, "k", ["k", "website", "ticker"], F.struct("pos"))


def _patch_changes(df):
    values = {"website": F.col("website"), "ticker": F.col("ticker")}
    present = {f: F.col(f).isNotNull() for f in values}
    return upsert.patch_changes(df, "k", values, present, F.struct("pos"))


def _rows(df):
    return sorted((tuple(r) for r in upsert.public_columns(df).collect()), key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, cut=st.integers(min_value=0, max_value=12))
def test_replace_is_independent_of_batches_and_replays(spark, rows, cut):
    cut = min(cut, len(rows))
    whole = upsert.replace_reduce(_replace_changes(_frame(spark, rows)), "k")
    first = upsert.replace_merge(None, _replace_changes(_frame(spark, rows[:cut])), "k")
    second_batch = _replace_changes(_frame(spark, rows[cut:], cut))
    stepped = upsert.replace_merge(first, second_batch, "k")
    replayed = upsert.replace_merge(stepped, second_batch, "k")
    assert _rows(stepped) == _rows(whole) == _rows(replayed)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, cut=st.integers(min_value=0, max_value=12))
def test_patch_is_independent_of_batches_order_and_replays(spark, rows, cut):
    cut = min(cut, len(rows))
    whole = upsert.patch_reduce(_patch_changes(_frame(spark, rows)), "k")
    later = _patch_changes(_frame(spark, rows[cut:], cut))
    earlier = _patch_changes(_frame(spark, rows[:cut]))
    # The later rows arrive in the first batch: positions still decide.
    swapped = upsert.patch_merge(upsert.patch_merge(None, later, "k"), earlier, "k")
    replayed = upsert.patch_merge(swapped, earlier, "k")
    assert _rows(swapped) == _rows(whole) == _rows(replayed)


def test_the_four_write_semantics(spark):
    # Made-up change sequence: two batches touching company 10 twice.
    rows = [("10", "a.example", "AAA", 1), ("20", "b.example", None, 2), ("10", None, "AAB", 3), ("30", "c.example", "CCC", 4)]
    df = spark.createDataFrame(rows, "k string, website string, ticker string, pos bigint")
    replaced = {r.k: r for r in upsert.replace_reduce(_replace_changes(df), "k").collect()}
    patched = {r.k: r for r in upsert.patch_reduce(_patch_changes(df), "k").collect()}
    assert (replaced["10"].website, replaced["10"].ticker) == (None, "AAB")
    assert (patched["10"].website, patched["10"].ticker) == ("a.example", "AAB")
    assert sorted(replaced) == sorted(patched) == ["10", "20", "30"]


def test_a_stored_table_merges_compacts_and_replays(spark, scratch_dir):
    reduce = partial(upsert.patch_reduce, key="k")
    table = KeyedTable(spark, f"{scratch_dir}/table", reduce, compact_every=2)
    assert table.read() is None
    rows = [("10", "a", None), ("20", "b", "x"), ("10", None, "y"), (None, "c", ""), ("20", None, None), ("10", "d", None)]
    for i, row in enumerate(rows):
        table.apply(_patch_changes(_frame(spark, [row], i)), i)
        if i in (2, 5):  # written with a new base, and then written again
            table.apply(_patch_changes(_frame(spark, [row], i)), i)
        assert _rows(table.read()) == _rows(reduce(_patch_changes(_frame(spark, rows[: i + 1]))))
    bases = sorted(os.path.relpath(p, f"{scratch_dir}/table") for p in glob.glob(f"{scratch_dir}/table/*/base"))
    assert bases == ["since=2/base", "since=4/base"]


def test_an_old_stream_costs_as_much_as_a_young_one(spark, scratch_dir, monkeypatch):
    table = KeyedTable(spark, f"{scratch_dir}/table", partial(upsert.patch_reduce, key="k"), compact_every=50)
    change = lambda i: _patch_changes(_frame(spark, [(str(i % 3), f"v{i}", None)], i))
    calls = []
    real = tables.file_system
    monkeypatch.setattr(tables, "file_system", lambda *a: calls.append(a) or real(*a))

    def looked(i: int) -> int:
        calls.clear()
        table.apply(change(i), i)
        return len(calls)

    young = [looked(i) for i in (0, 1, 50, 51)]
    for first in range(100, 20_000, 50):  # copies stand for the stretches of thousands of batches
        shutil.copytree(f"{scratch_dir}/table/since=50", f"{scratch_dir}/table/since={first}")
    old = [looked(i) for i in (20_000, 20_001)]
    assert old[0] <= young[2] + 1 and old[1] == young[3] == 1
    state, counts = _rows(table.read()), sorted(map(tuple, table.batches().collect()))
    assert counts == [(i, 1) for i in (0, 1, 50, 51, 20_000, 20_001)]
    os.rename(f"{scratch_dir}/table/since=0", f"{scratch_dir}/removed")
    for first in range(50, 19_950, 50):
        os.rename(f"{scratch_dir}/table/since={first}", f"{scratch_dir}/removed-{first}")
    assert (_rows(table.read()), sorted(map(tuple, table.batches().collect()))) == (state, counts)
