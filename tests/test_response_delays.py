"""Quantiles of response delays, with a day of few requests.  The log rows are made up for the test."""

import datetime as dt

from leadmend.plans.reports import approx_response_delay_quantiles
from leadmend.schemas import LOOKUP_RESPONSES


def test_ranks_stay_within_one_percent(spark):
    day = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)
    sizes = {0: 39, 1: 1, 2: 200}
    rows = [(1000 * d + i, "a@x", 1, day + dt.timedelta(days=d), day + dt.timedelta(days=d, milliseconds=10 * (i // (1 + d))), 200, None)
            for d, n in sizes.items() for i in range(n)]
    found = {r.day: r for r in approx_response_delay_quantiles(spark.createDataFrame(rows + rows[:20], LOOKUP_RESPONSES)).collect()}
    for d, n in sizes.items():
        delays = [10.0 * (i // (1 + d)) for i in range(n)]
        row = found[(day + dt.timedelta(days=d)).date()]
        for q, value in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            best = min(abs(r - q * n) for r in range(1, n + 1))
            assert min(abs(r - q * n) for r, v in enumerate(delays, 1) if v == value) == best
