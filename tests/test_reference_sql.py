"""Every query with reference SQL equals it on the small and the odd tables."""

import pytest

from cohortlens import queries, reference_sql
from tests.compare import assert_same, data_dir, duck_rows, spark_rows

NAMES = reference_sql.names()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, name, tables):
    d = data_dir(tables)
    actual = spark_rows(getattr(queries, name)(spark, d))
    expected = duck_rows(reference_sql.render(name), d)
    assert_same(actual, expected, f"{name}@{tables}")


def test_report_columns_are_the_declared_ones(spark):
    from cohortlens.sources.schemas import COHORT_REPORT_COLUMNS

    df = queries.cohort_report(spark, data_dir("sf0.001"))
    assert df.columns == COHORT_REPORT_COLUMNS
    types = dict(df.dtypes)
    assert types["collection_date"] == "date" and types["acquired"] == "bigint"
    assert types["pct_active"] == "double"
