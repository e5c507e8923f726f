"""Each query over a folder equals its reference SQL run by DuckDB over the same tables.

Run over the small scale and over the folder of odd rows (NULLs, repeated rows
and keys, misspelt labels), which exercises the cleaning rules.
"""

import os

import pytest

from conftest import data_root, duck, rows_of, sql_rows
from reference_pairs import PAIRS


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not found")
    return path


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_reference_sql(spark, folder, name):
    fn, sql = PAIRS[name]
    df = fn(spark, folder)
    con = duck(folder)
    expected_cols = [d[0] for d in con.execute(sql).description]
    assert df.columns == expected_cols
    assert rows_of(df) == sql_rows(con, sql)
