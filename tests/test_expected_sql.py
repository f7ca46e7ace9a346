"""Every catalog query that has expected-result SQL returns the same bag of rows as
DuckDB running that SQL over the same tables."""

import os

import pytest
from compare import duck_rows, normalize, same_bag, spark_rows

from wordloom import catalog
from wordloom.plans.sql import load_expected_sql

SQL = {k: v for k, v in load_expected_sql().items() if hasattr(catalog, k)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_expected_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    df = getattr(catalog, name)(spark, root)
    got = normalize(spark_rows(df))
    cols, rows = duck_rows(SQL[name], root)
    assert df.columns == cols
    assert same_bag(got, normalize(rows))
