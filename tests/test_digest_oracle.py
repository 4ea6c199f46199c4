"""The stored digest against its reference SQL, comparing payloads as JSON values."""

from __future__ import annotations

import json
import os

import pytest

from prognos import jobs
from prognos.plans.sql import reference_sql
from tests.oracle import duck, normalized


def as_values(rows):
    out = []
    for run_date, section_no, section, row_no, restaurant, payload, message in rows:
        fields = None
        if payload is not None:
            fields = tuple(sorted((k, _plain(v)) for k, v in json.loads(payload).items() if v is not None))
        out.append((str(run_date), section_no, section, row_no, restaurant, fields, message))
    return sorted(out, key=repr)


def _plain(v):
    return round(v, 6) if isinstance(v, float) else v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_digest_matches_reference_sql(spark, root, scale):
    source = os.path.join(root, scale)
    got = as_values(tuple(r) for r in jobs.daily_digest(spark, source).collect())
    expected = as_values(duck(source).execute(reference_sql("daily_digest")).fetchall())
    assert got == expected
