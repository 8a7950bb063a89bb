"""Every query with reference SQL returns the same rows as the SQL, at sf0.01 and on the odd tables."""

import pytest

from palletwise import jobs
from palletwise.sql import reference_sql
from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_dir

SQL = reference_sql()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = data_dir(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference(spark, tables, name):
    folder, con = tables
    got = rows_of_spark(getattr(jobs, name)(spark, folder))
    want = rows_of_duck(con, SQL[name])
    assert got == want, diff(got, want)
