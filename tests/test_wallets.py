"""Wallet profits and linked buyers against plain loops over the same rows."""

from __future__ import annotations

import random
from collections import defaultdict, deque
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from mintlens.functions import solana as S
from mintlens.operators import wallets
from mintlens.operators.components import connected_components
from mintlens.plans import monitor as monitor_plans
from mintlens.session import scratch_path
from test_trades import  landed, plain_trades

TRADES = "wallet string, mint string, slot long, signature string, position int, kind string, units decimal(20), lamports decimal(20)"


def plain_profits(rows: list[dict]) -> dict[str, tuple]:
    """Every sell takes units from a queue of earlier buys."""
    queues, facts = defaultdict(deque), defaultdict(lambda: [set(), 0, 0, 0, 0, Fraction(0), Fraction(0)])
    for t in sorted(rows, key=lambda t: (t["slot"], t["signature"], t["position"])):
        queue, fact, units, lamports = queues[t["wallet"], t["mint"]], facts[t["wallet"]], int(t["units"]), int(t["lamports"])
        fact[0].add(t["mint"])
        fact[1 if t["kind"] == "buy" else 2] += 1
        fact[3 if t["kind"] == "buy" else 4] += lamports
        if not units:
            continue
        price = Fraction(lamports, units)
        if t["kind"] == "buy":
            queue.append([units, price])
            continue
        while units and queue:
            used = min(units, queue[0][0])
            fact[5] += used * queue[0][1]
            fact[6] += used * price
            units -= used
            queue[0][0] -= used
            if not queue[0][0]:
                queue.popleft()
    return {w: (len(m), b, s, spent / 1e9, got / 1e9, float(cost) / 1e9, float(back) / 1e9, float(back - cost) / 1e9)
            for w, (m, b, s, spent, got, cost, back) in facts.items()}


def assert_profits(found, want: dict[str, tuple]) -> None:
    rows = found.collect()
    assert len(rows) == len(want)
    for r in rows:
        assert tuple(r)[1:4] == want[r.wallet][:3]
        assert tuple(r)[4:] == pytest.approx(want[r.wallet][3:], rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_profits_match_queues_of_buys(spark, data_root, scale):
    folder = str(data_root / scale)
    want = plain_profits(plain_trades(landed(folder, "chain_txs")))
    assert len(want) > 20
    assert_profits(monitor_plans.wallet_profit_job(spark, folder), want)


@pytest.mark.parametrize("most", [0, 50, 10_000])
def test_profits_of_busy_wallets_carry_over_spans(spark, monkeypatch, most):
    monkeypatch.setattr(wallets, "BUSY_TRADES", most)
    pick = random.Random(4)
    rows = [{"wallet": pick.choice("aaab"), "mint": pick.choice("xxy"), "slot": pick.randrange(6 * wallets.SPAN_SLOTS), "signature": f"s{i}",
             "position": 0, "kind": pick.choice(["buy", "sell"]), "units": pick.choice([0, 1, 7, 50, 2**64 - 1 if i % 97 == 0 else 13]),
             "lamports": pick.randrange(10**10)} for i in range(600)]
    # Same slot: the signature decides, then the position.
    rows += [{"wallet": "c", "mint": "x", "slot": 5, "signature": s, "position": p, "kind": k, "units": 10, "lamports": n}
             for s, p, k, n in (("k", 1, "sell", 900), ("k", 0, "buy", 500), ("a", 0, "sell", 700))]
    frame = spark.createDataFrame([tuple(r.values()) for r in rows], "wallet string, mint string, slot long, signature string, position int, "
                                  "kind string, units string, lamports string").selectExpr(
        "wallet", "mint", "slot", "signature", "position", "kind", "CAST(units AS decimal(20)) units", "CAST(lamports AS decimal(20)) lamports")
    want = plain_profits(rows)
    assert want["c"][5:] == pytest.approx((5e-7, 9e-7, 4e-7))
    assert_profits(wallets.wallet_profits(frame), want)
    unknown = frame.limit(5).withColumn("wallet", F.lit(None).cast("string")).union(frame.limit(5).withColumn("slot", F.lit(None).cast("long")))
    assert_profits(wallets.wallet_profits(frame.union(unknown)), want)
    assert wallets.wallet_profits(spark.createDataFrame([], TRADES)).isEmpty()


def test_trades_of_a_wallet_and_mint_are_shuffled_once(spark):
    frame = spark.createDataFrame([("a", "x", 1, "s", 0, "buy", Decimal(5), Decimal(7))], TRADES)
    plan = wallets._matched(wallets._settled_at_once(frame))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def plain_groups(rows: list[dict]) -> dict[str, str]:
    parent = {}

    def root(w):
        while parent.setdefault(w, w) != w:
            w = parent[w]
        return w

    for row in rows:
        keys = row["account_keys"]
        for ins in row["instructions"] if row["err"] is None else ():
            program, *ends = [keys[i] if i is not None and 0 <= i < len(keys) else None
                              for i in [ins["program_id_index"], *(ins["accounts"] or [])[:2]]]
            transfer = program == S.SYSTEM_PROGRAM and (S.b58decode(ins["data"]) or b"")[:4] == b"\2\0\0\0"
            if transfer and len(ends) == 2 and None not in ends:
                low, high = sorted(map(root, ends))
                parent[high] = low
    return {w: root(w) for w in list(parent)}


def plain_linked(rows: list[dict]) -> dict[str, tuple]:
    groups, mints = plain_groups(rows), defaultdict(lambda: defaultdict(lambda: [set(), 0]))
    for t in plain_trades(rows):
        if t["kind"] == "buy":
            part = mints[t["mint"]][groups.get(t["wallet"], t["wallet"])]
            part[0].add(t["wallet"])
            part[1] += t["lamports"]
    out = {}
    for mint, parts in mints.items():
        sizes, paid = [len(p[0]) for p in parts.values()], [p[1] for p in parts.values()]
        out[mint] = (sum(sizes), len(sizes), max(sizes), round(max(paid) / sum(paid), 12) if sum(paid) else None)
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_linked_buyers_match_plain_union(spark, data_root, scale):
    folder, output = str(data_root / scale), scratch_path(spark, "linked")
    rows = landed(folder, "chain_txs")
    found = {r.mint: (r.buyers, r.groups, r.largest_group, r.top_share if r.top_share is None else round(r.top_share, 12))
             for r in monitor_plans.linked_buyers_job(spark, folder, output).collect()}
    assert found == plain_linked(rows) and len(found) > 5
    stored = {r.wallet: r.wallet_group for r in spark.read.parquet(f"{output}/wallet_groups").collect()}
    groups = plain_groups(rows)
    shared = {g for w, g in groups.items() if w != g}
    assert stored == {w: g for w, g in groups.items() if g in shared}


def test_long_chains_and_loops_are_one_component(spark):
    chain = [(f"n{i:03}", f"n{i + 1:03}") for i in range(60)]
    edges = spark.createDataFrame([*chain, ("z", "y"), ("y", "z"), ("q", "q"), (None, "z")], "a string, b string")
    found = {tuple(r) for r in connected_components(edges).collect()}
    assert found == {(f"n{i:03}", "n000") for i in range(61)} | {("y", "y"), ("z", "y")}
    assert connected_components(edges.limit(0)).isEmpty()
