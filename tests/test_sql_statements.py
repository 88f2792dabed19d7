"""Tests that each job with a reference SQL statement returns the same result as that statement."""

import re

import pytest

from hearthline import jobs
from hearthline.statements import get_sql_statements
from tests.support.compare import assert_matches_sql
from tests.support.folders import run_on_all_datasets
from tests.support.plans import get_query_plan

STATEMENTS = get_sql_statements()


def test_every_sql_statement_has_matching_job():
    assert set(STATEMENTS) <= set(jobs.__all__)


@pytest.mark.parametrize("name", STATEMENTS)
@run_on_all_datasets
def test_job_matches_reference_sql(spark, name, data_dir):
    result_df = getattr(jobs, name)(spark, data_dir)
    assert_matches_sql(result_df, STATEMENTS[name], data_dir)
    assert not re.search(
        "EvalPython|InPandas|CartesianProduct|NestedLoopJoin", get_query_plan(result_df)
    )
