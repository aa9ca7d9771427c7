import pytest

from recordmill.plans import messages as m
from tests.oracle import assert_same, duck

CASES = [
    (m.bytes_to_text, m.BYTES_TO_TEXT_SQL),
    (m.field_present, m.FIELD_PRESENT_SQL),
    (m.message_decode_audit, m.MESSAGE_DECODE_AUDIT_SQL),
    (m.duplicate_messages, m.DUPLICATE_MESSAGES_SQL),
    (m.rejected_messages, m.REJECTED_MESSAGES_SQL),
    (m.quarantine_report, m.QUARANTINE_REPORT_SQL),
    (m.company_history, m.COMPANY_HISTORY_SQL),
    (m.topic_to_table_and_index, m.TOPIC_TO_TABLE_AND_INDEX_SQL),
    (m.stale_locations, m.STALE_LOCATIONS_SQL),
    (m.late_messages, m.LATE_MESSAGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_message_plan_matches_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), duck(tables), sql)


def test_store_merge_keeps_untouched_companies_and_writes_apart(spark, data_root, scratch_dir):
    tables = f"{data_root}/sf0.01"
    merged = messages_module().store_merge_changes(spark, tables, scratch_dir)
    stored = spark.read.parquet(f"{tables}/company_store.parquet")
    touched = messages_module().topic_to_table_and_index(spark, tables).select("Company_ID")
    untouched = stored.join(touched, "Company_ID", "left_anti")
    cols = [c for c in stored.columns]
    got = {tuple(r) for r in merged.join(untouched.select("Company_ID"), "Company_ID").select(*cols).collect()}
    assert got == {tuple(r) for r in untouched.select(*cols).collect()}
    assert merged.count() == stored.select("Company_ID").union(touched).distinct().count()
    assert spark.read.parquet(f"{scratch_dir}/quarantine").count() > 0


def messages_module():
    return m
