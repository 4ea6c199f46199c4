"""Approximate error quantiles stay within the rank tolerance of the exact ones."""

from __future__ import annotations

import bisect
import math
import os

import pytest

from prognos import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantile_ranks_within_one_percent(spark, root, scale):
    source = os.path.join(root, scale)
    errors = {}
    for r in jobs.daily_forecast_error(spark, source).where("abs_pct_error IS NOT NULL").collect():
        errors.setdefault((r["restaurant"], r["day"].replace(day=1)), []).append(r["abs_pct_error"])
    got = {(r["restaurant"], r["month_start"]): r for r in jobs.error_quantiles_approx(spark, source).collect()}
    assert set(got) == set(errors)
    for key, values in errors.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row["n"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(q * n)
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            assert v in values
            assert min(abs(rank - target) for rank in range(lo, hi + 1)) <= 0.01 * n + 1e-9, (key, q)
