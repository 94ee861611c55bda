"""Returns after screening against a plain loop over the same prices."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import defaultdict

import pytest

from mintlens.operators import backtest
from mintlens.plans import monitor as plans

T0 = dt.datetime(2026, 11, 3)


def plain_backtest(decisions: list, quotes: list) -> dict:
    prices = defaultdict(lambda: defaultdict(list))
    for q in quotes:
        if q.price_usd is not None and math.isfinite(q.price_usd) and q.price_usd > 0:
            prices[q.mint][q.timestamp].append(q.price_usd)
    groups = defaultdict(list)
    for d in decisions:
        seen = sorted((t, min(p)) for t, p in prices[d.mint].items() if d.decided_at <= t < d.created_at + dt.timedelta(days=8))
        groups[d.checks_passed, d.tier].append([p for _, p in seen])
    out = {}
    for key, tokens in groups.items():
        priced = [p for p in tokens if len(p) > 1]
        out[key] = (len(tokens), len(priced), sum(p[-1] > p[0] for p in priced),
                    statistics.median([p[-1] / p[0] - 1 for p in priced]) if priced else None,
                    statistics.median([max(p) / p[0] - 1 for p in priced]) if priced else None)
    return out


def same(found: list, want: dict) -> bool:
    got = {(r.checks_passed, r.tier): tuple(r)[2:] for r in found}
    return len(got) == len(found) and got.keys() == want.keys() and all(
        a == (b if b is None else pytest.approx(b)) for k in want for a, b in zip(got[k], want[k], strict=True))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_backtest_matches_a_plain_loop(spark, data_root, scale):
    folder = str(data_root / scale)
    want = plain_backtest(plans.delayed_admission(spark, folder).collect(), plans.price_quotes(spark, folder).collect())
    assert same(plans.screen_backtest_job(spark, folder).collect(), want) and sum(r[1] for r in want.values()) > 5


def test_backtest_at_the_edges_of_a_token_life(spark):
    hour = dt.timedelta(hours=1)
    tokens = [(m, T0, T0 + hour, checks, 3) for m, checks in (("a", 5), ("b", 5), ("once", 5), ("none", 1))]
    end = T0 + dt.timedelta(days=8)
    quotes = [("a", T0, 9.0), ("a", T0 + hour, 2.0), ("a", T0 + hour, 1.0), ("a", T0 + 2 * hour, 8.0), ("a", end - hour, 3.0), ("a", end, 99.0),
              ("b", T0 + hour, 4.0), ("b", T0 + 3 * hour, 0.0), ("b", T0 + 4 * hour, float("nan")), ("b", T0 + 5 * hour, 2.0),
              ("once", T0 + hour, 1.0), ("once", T0 + hour, 2.0), ("stranger", T0 + hour, 1.0)]
    decisions = spark.createDataFrame(tokens, "mint string, created_at timestamp, decided_at timestamp, checks_passed int, tier int")
    found = backtest.screen_backtest(decisions, spark.createDataFrame(quotes, "mint string, timestamp timestamp, price_usd double"))
    assert same(found.collect(), {(5, 3): (3, 2, 1, 0.75, 3.5), (1, 3): (1, 0, 0, None, None)})
