"""Every job that has reference SQL matches it on the smallest sample and on
the sample with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from oracle_compare import compare, duck_rows
from zonepulse.plans import jobs, oracles

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(oracles.ORACLES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    d = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, d)
    rows = df.collect()
    cols, expected = duck_rows(d, oracles.ORACLES[name])
    problems = compare(rows, df.columns, cols, expected)
    assert not problems, "\n".join(problems)
