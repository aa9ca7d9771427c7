"""Archives give back all pages, wherever the ranges that are read begin."""

import gzip
import hashlib

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from recordmill.llm.warc import MEMBER, read_warc, write_warc


@pytest.fixture(scope="module")
def pages():
    rng = np.random.default_rng(9)
    html = lambda n: "".join(rng.choice(list("<p>éa b\r\n\r\nWARC/1.0"), n))
    rows = [(i, f"http://host.example/{i}\r\nX: y", html(int(rng.integers(0, 3000)))) for i in range(80)]
    copies = [(i, None, rows[3][2] + "x" * 100) for i in (205, 201, 203)] + [(300, "u", "short"), (301, "u", "short")]
    return rows + copies + [(400, "u", None), (None, "u", None), (500, "u", "é" * 900_000)]


@pytest.mark.parametrize("split_bytes", [700, 5000, 1 << 25])
def test_round_trip(spark, pages, split_bytes):
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(1)).coalesce(2)
    got = read_warc(write_warc(df), split_bytes).collect()
    assert len(got) == len(pages)
    by_id = {r.record_id: r for r in got}
    for i, _, html in pages:
        r, payload = by_id[f"<urn:page:{'' if i is None else i}>"], (html or "").encode()
        assert r.payload_length == len(payload)
        assert r.payload_digest == "sha256:" + hashlib.sha256(payload).hexdigest()
        if i in (203, 205):
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", "<urn:page:201>", None)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("response", None, payload)


def test_damaged_and_foreign_members_are_passed_over(spark, scratch_dir):
    record = lambda n: gzip.compress(b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\n%02d\r\n\r\n" % n)
    # made up for the test: a member that is not WARC, a bare start, and one cut short
    data = record(1) + gzip.compress(b"other") + MEMBER + b"\0\0" + record(2) + record(3)[:-9] + record(4) + record(5)[:30]
    with open(f"{scratch_dir}/a.warc.gz", "wb") as f:
        f.write(data)
    files = spark.createDataFrame([(f"{scratch_dir}/a.warc.gz", len(data))], "file string, bytes long")
    for split_bytes in (40, 1 << 20):
        checks = Observation()
        assert sorted(r.payload for r in read_warc(files, split_bytes, checks).collect()) == [b"01", b"02", b"04"]
        assert checks.get == {"damaged": 1}  # too little is left of the last one to tell what it was


@pytest.mark.parametrize("size", [300_000, 1_000_000])
def test_large_records_survive_every_range(spark, size):
    rng = np.random.default_rng(size)
    # random code points hardly compress, so the archived records are large too
    html = ["".join(map(chr, rng.integers(0x4E00, 0x9FFF, size // 3))) for _ in range(5)]
    pages = spark.createDataFrame(list(enumerate(html)), "page_id long, html string").withColumn("url", F.lit("u")).coalesce(1)
    files = write_warc(pages)
    for split_bytes in (70_000, 500_000, 1 << 20):
        assert sorted(r.payload.decode() for r in read_warc(files, split_bytes).collect()) == sorted(html)


def test_empty_table(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_warc(write_warc(none)).count() == 0
