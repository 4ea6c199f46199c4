"""Every query that has reference SQL, compared with it on generated tables.

The ``odd`` table set carries NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from prognos import jobs
from prognos.plans.sql import available, reference_sql
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, root, scale, name):
    source = os.path.join(root, scale)
    if not os.path.isdir(source):
        pytest.skip(f"no {scale} tables")
    assert_same(getattr(jobs, name)(spark, source), source, reference_sql(name))
