"""Each catalogue query agrees with its reference SQL run on DuckDB, on the
sf0.01 tables and on the odd tables (nulls, repeated rows, dirty text)."""

import pytest

from ledgerstar import catalog
from tests.compare import diff_rows, duck_connection


@pytest.mark.parametrize("name", sorted(catalog.REFERENCE_SQL))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, which):
    tables_dir = f"{data_root}/{which}"
    got = [tuple(r) for r in getattr(catalog, name)(spark, tables_dir).collect()]
    want = duck_connection(tables_dir).execute(catalog.REFERENCE_SQL[name]).fetchall()
    assert diff_rows(got, want) == []
