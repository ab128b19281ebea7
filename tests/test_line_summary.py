"""Every report computed from the line summary equals the report computed
from the lines, on normal and odd tables."""

import pytest

from conftest import rows_of
from salesdiag.plans import diagnosis
from salesdiag.sources.schema import conform_schema, read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_from_summary_equal_reports_from_lines(spark, data_root, folder):
    base = conform_schema(read_table(spark, f"{data_root}/{folder}", "territory_rows"))
    direct = diagnosis.diagnosis(base)
    summary = diagnosis.line_summary(base).checkpoint()
    from_summary = diagnosis.diagnosis_from_summary(summary)
    for name, df in direct.items():
        assert from_summary[name].columns == df.columns, name
        assert rows_of(from_summary[name]) == rows_of(df), name
    assert summary.count() <= base.count()
