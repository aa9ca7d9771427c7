import pytest

from recordmill.plans import records
from tests.oracle import assert_same, duck

CASES = [
    (records.strip_quotes, records.STRIP_QUOTES_SQL),
    (records.strip_name_commas, records.STRIP_NAME_COMMAS_SQL),
    (records.strip_special_chars, records.STRIP_SPECIAL_CHARS_SQL),
    (records.digits_only, records.DIGITS_ONLY_SQL),
    (records.expand_magnitude, records.EXPAND_MAGNITUDE_SQL),
    (records.normalize_codes, records.NORMALIZE_CODES_SQL),
    (records.extract_country, records.EXTRACT_COUNTRY_SQL),
    (records.extract_city, records.EXTRACT_CITY_SQL),
    (records.fill_numeric_defaults, records.FILL_NUMERIC_DEFAULTS_SQL),
    (records.fill_name_default, records.FILL_NAME_DEFAULT_SQL),
    (records.project_company, records.PROJECT_COMPANY_SQL),
    (records.cast_keys_lenient, records.CAST_KEYS_LENIENT_SQL),
    (records.cast_keys_strict, records.CAST_KEYS_STRICT_SQL),
    (records.parse_employees, records.PARSE_EMPLOYEES_SQL),
    (records.parse_revenue, records.PARSE_REVENUE_SQL),
    (records.parse_codes, records.PARSE_CODES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_record_plan_matches_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), duck(tables), sql)
