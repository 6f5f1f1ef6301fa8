"""Every report equals its reference SQL on the small and the odd tables."""

import pytest

from roadsense.plans import reports, reports_sql
from tests.sqlcheck import duck_rows, same_rows

PAIRS = {
    name: getattr(reports_sql, name.upper() + "_SQL")
    for name in dir(reports)
    if hasattr(reports_sql, name.upper() + "_SQL")
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_report_matches_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    got = getattr(reports, name)(spark, path)
    cols, expected = duck_rows(path, PAIRS[name])
    assert list(got.columns) == cols
    ok, why = same_rows([tuple(r) for r in got.collect()], expected)
    assert ok, why
