"""Reused token names and pair trends against plain loops."""

from __future__ import annotations

import datetime as dt
import json
import random
import re

import pytest
from pyspark.sql import functions as F

from mintlens.functions.names import name_key, plain_name
from mintlens.operators import chain, copycats, ingest, pairs
from mintlens.plans import chain as chain_plans
from mintlens.plans import pairs as pair_plans
from mintlens.sources.tables import read_table
from test_trades import landed

T0 = dt.datetime(2026, 11, 5)


def test_names_compare_without_case_accents_blanks_and_symbols():
    assert plain_name("Cát Inu ") == plain_name("CAT-inu") == plain_name("Ｃａｔ🐱İnu") == "catinu"
    assert plain_name("ΣΑΣ") == plain_name("σασ")  # each letter by itself, without the form for word ends
    assert plain_name("x²") == "x2" and plain_name("中本") == "中本"
    assert [plain_name(n) for n in (None, "", " 🚀\n", "́")] == [None] * 4


def plain_copycats(launches: list[tuple], coins: list[tuple]) -> dict[str, tuple]:
    out = {}
    for mint, at, name in launches:
        key = plain_name(name)
        same = sorted((t, m) for m, t, n in launches if key and plain_name(n) == key)
        ids = [i for i, n in coins if i is not None and key and plain_name(n) == key]
        earlier = sum(s < (at, mint) for s in same)
        if earlier or ids:
            out[mint] = (at, name, same[0][1] if earlier else None, earlier, min(ids, key=str.encode, default=None))
    return out


def test_reused_names_match_plain_loops(spark):
    pick = random.Random(2)
    names = ["Pepe", "pépé", "PEPE 🚀", "Doge", "d.o.g.e", "Moon", None, "!!", "Only"]
    launches = [(f"m{i:03}", T0 + dt.timedelta(minutes=pick.randrange(40)), pick.choice(names[:8])) for i in range(200)]
    launches += [("single", T0, "Only"), ("listed", T0, "Béta")]
    coins = [("zz-moon", "MOON"), ("é-moon", "Moon"), ("b", "beta"), ("b", "beta"), ("none", None), ("sign", "!")]
    found = copycats.copycat_launches(spark.createDataFrame(launches, "mint string, created_at timestamp, name string"),
                                      spark.createDataFrame(coins, "id string, name string")).collect()
    want = plain_copycats(launches, coins)
    assert {r.mint: tuple(r)[1:] for r in found} == want and len(found) == len(want) > 100
    assert want["listed"][2:] == (None, 0, "b") and "single" not in want


def test_reused_names_of_landed_launches(spark, data_root):
    folder = str(data_root / "sf0.1")
    first = chain.earliest_launch_per_mint(chain_plans.token_launches(spark, folder))
    coins = ingest.ranked_listing(read_table(spark, folder, "listing_pages")).select("id", "name").collect()
    want = plain_copycats([(r.mint, r.timestamp, r["name"]) for r in first.collect()], [tuple(r) for r in coins])
    assert {r.mint: tuple(r)[1:] for r in chain_plans.copycat_launches(spark, folder).collect()} == want


def plain_amount(text: str | None) -> float | None:
    text = re.sub(r"[\s$,]", "", text or "")
    scale = {"K": 1e3, "M": 1e6, "B": 1e9}.get(text[-1:].upper())
    text = text[:-1] if scale else text
    return float(text) * (scale or 1.0) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", text, re.ASCII) else None


def plain_trends(rows: list[dict]) -> dict[str, tuple]:
    shown = {}
    for row in rows:
        if row["status"] != 200 or row["priority"] not in (1, 2):
            continue
        for position, pair in enumerate(((json.loads(row["body"]) or {}).get("data") or {}).get("newPairs") or []):
            if pair.get("address") is not None:
                shown.setdefault((pair["address"], row["capture_id"]), []).append(
                    ((row["priority"], row["source"], position, row["observed_at"]), pair, row["observed_at"]))
    series = {}
    for (address, capture), copies in shown.items():
        _, pair, at = min(copies, key=lambda c: c[0])
        series.setdefault(address, []).append((at, capture, pair["pairName"], *[plain_amount(pair[c]) for c in ("price", "liquidity", "volume")]))
    out = {}
    for address, rows in series.items():
        a, z = min(rows), max(rows)
        growth = [None if None in (a[i], z[i]) or not a[i] else z[i] / a[i] - 1 for i in (3, 4)]
        out[address] = (z[2], len(rows), a[0], z[0], *z[3:], *growth)
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_pair_trends_match_plain_loops(spark, data_root, scale):
    folder = str(data_root / scale)
    want = plain_trends(landed(folder, "pair_captures"))
    found = {r.address: tuple(r)[1:] for r in pair_plans.pair_trend_report(spark, folder).collect()}
    assert found.keys() == want.keys() and len(want) > 10
    for address, row in want.items():
        assert found[address][:4] == row[:4] and found[address][4:] == pytest.approx(row[4:])


def test_shown_amounts_are_numbers_or_nothing(spark):
    texts = ["$12.3K", "$1,234.5", " -2.6 m", "+.5b", "7.", "1e5", "12KK", "K", "", "$", None, "n/a", "1.2.3", "5 k", "--1", "3 USD"]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", pairs._amount(F.col("t"))).collect()
    assert [r[1] for r in sorted(found)] == pytest.approx([plain_amount(t) for t in texts])


def test_a_pair_shown_twice_in_a_capture_counts_once(spark):
    def body(*rows: tuple) -> str:
        return json.dumps({"data": {"newPairs": [dict(zip(("address", "pairName", "price", "liquidity", "volume"), r)) for r in rows]}})

    rows = [(1, "b", 1, 200, body(("x", "second", "1", "1", "1")), T0), (1, "a", 1, 200, body(("x", "first", "$2", "0", "1"), ("x", "again", "9", "9", "9")), T0),
            (1, "0", 2, 200, body(("x", "later", "1", "1", "1")), T0), (2, "a", 1, 200, body(("x", " last ", "$3", "5K", "?"), (None, "none", "1", "1", "1")), T0),
            (3, "a", 1, 500, body(("x", "failed", "1", "1", "1")), T0)]
    frame = spark.createDataFrame(rows, "capture_id long, source string, priority int, status int, body string, observed_at timestamp")
    assert [tuple(r) for r in pairs.pair_trends(frame).collect()] == [("x", " last ", 2, T0, T0, 3.0, 5000.0, None, 0.5, None)]


def test_names_are_read_once(spark):
    coins = spark.createDataFrame([], "id string, name string")
    plan = coins.select(name_key("name").alias("key")).where("key IS NOT NULL")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("EvalPython") == 1
