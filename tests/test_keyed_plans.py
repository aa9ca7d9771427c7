import math

import pytest

from recordmill.plans import keyed
from tests.oracle import assert_same, duck, sql_rows

CASES = [
    (keyed.upsert_replace, keyed.UPSERT_REPLACE_SQL),
    (keyed.upsert_patch, keyed.UPSERT_PATCH_SQL),
    (keyed.upsert_semantics_diff, keyed.UPSERT_SEMANTICS_DIFF_SQL),
    (keyed.country_summary, keyed.COUNTRY_SUMMARY_SQL),
    (keyed.industry_summary, keyed.INDUSTRY_SUMMARY_SQL),
    (keyed.top_updated_companies, keyed.TOP_UPDATED_COMPANIES_SQL),
    (keyed.field_fill_rates, keyed.FIELD_FILL_RATES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_keyed_plan_matches_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), duck(tables), sql)


def test_distinct_estimate_within_five_percent(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = {r.Country: (r.rows, r.companies_estimate) for r in keyed.approx_distinct_companies_by_country(spark, tables).collect()}
    exact = sql_rows(
        duck(tables),
        """SELECT string_split(Headquarters, ', ')[-1] AS c, count(*),
                  count(DISTINCT nullif(trim(Company_ID, chr(32)||chr(9)||chr(10)||chr(13)), ''))
           FROM company_rows GROUP BY 1""",
    )
    assert len(got) == len(exact)
    for country, rows, distinct in exact:
        n, est = got[country]
        assert n == rows
        assert abs(est - distinct) <= 0.05 * distinct


def test_quantiles_within_rank_error(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = {r.Industry: r for r in keyed.approx_employee_quantiles_by_industry(spark, tables).collect()}
    con = duck(tables)
    groups = con.execute(
        """SELECT Industry, list(CAST(d AS BIGINT) ORDER BY CAST(d AS BIGINT)) FROM (
             SELECT Industry, regexp_replace(Employees, '[^0-9]', '', 'g') AS d FROM company_rows)
           WHERE d <> '' GROUP BY Industry"""
    ).fetchall()
    assert len(got) == len(groups)
    for industry, values in groups:
        r = got[industry]
        n = len(values)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(x - target) for x in ranks) <= max(1, 0.01 * n)
