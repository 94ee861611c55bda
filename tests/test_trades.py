"""Trades, price history and launch outcomes against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import struct
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from mintlens.functions import solana as S
from mintlens.plans import chain as chain_plans
from mintlens.plans import monitor as monitor_plans

T0 = dt.datetime(2026, 12, 5, 10)
TX = ("signature string, slot long, err string, account_keys array<string>, "
      "instructions array<struct<program_id_index: int, accounts: array<int>, data: string>>, observed_at timestamp")


def base58(data: bytes) -> str:
    value, text = int.from_bytes(data, "big"), ""
    while value:
        value, digit = divmod(value, 58)
        text = S.BASE58_ALPHABET[digit] + text
    return "1" * (len(data) - len(data.lstrip(b"\0"))) + text


def order(kind: str, units: int, lamports: int, mint: int = 1, cut: int = 24) -> tuple:
    """A made-up buy or sell of the key at ``mint``; its program is the key at 0."""
    head = S.BUY_DISCRIMINATOR if kind == "buy" else S.SELL_DISCRIMINATOR
    return 0, [mint], base58((bytes.fromhex(head) + struct.pack("<QQ", units, lamports))[:cut])


def plain_trades(rows: list[dict]) -> list[dict]:
    """(signature, position) once, at its first sighting, decoded without the library."""
    first = {}
    for row in rows:
        if row["signature"] not in first or row["observed_at"] < first[row["signature"]]["observed_at"]:
            first[row["signature"]] = row
    out = []
    for row in first.values():
        keys = row["account_keys"]
        for position, ins in enumerate(row["instructions"]):
            program, accounts = ins["program_id_index"], ins["accounts"]
            if row["err"] is not None or not 0 <= program < len(keys) or keys[program] != S.LAUNCH_PROGRAM:
                continue
            value = 0
            if ins["data"] is None or any(c not in S.BASE58_ALPHABET for c in ins["data"]):
                continue
            for c in ins["data"]:
                value = value * 58 + S.BASE58_ALPHABET.index(c)
            data = b"\0" * (len(ins["data"]) - len(ins["data"].lstrip("1"))) + value.to_bytes((value.bit_length() + 7) // 8, "big")
            kind = {S.BUY_DISCRIMINATOR: "buy", S.SELL_DISCRIMINATOR: "sell"}.get(data[:8].hex())
            if kind and len(data) >= 24 and accounts and 0 <= accounts[0] < len(keys):
                units, lamports = struct.unpack("<QQ", data[8:24])
                out.append({"signature": row["signature"], "position": position, "mint": keys[accounts[0]], "kind": kind, "units": units,
                            "lamports": lamports, "wallet": keys[0], "at": row["observed_at"], "slot": row["slot"]})
    return out


def landed(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, data_root) -> str:
    return str(data_root / request.param)


def plain_history(samples: list, traded: list[dict], metrics: list[dict], supply: dict) -> dict:
    by_mint, measures = defaultdict(list), defaultdict(list)
    for t in traded:
        by_mint[t["mint"]].append(t)
    for m in metrics:
        measures[m["mint"]].append((m["observed_at"], m["liquidity_sol"] or 0, m["holder_count"] or 0))
    out = {}
    for s in samples:
        now = s.timestamp
        day = [t for t in by_mint[s.mint] if now - dt.timedelta(days=1) < t["at"] <= now]
        short = [t for t in day if t["at"] > now - dt.timedelta(minutes=5)]
        latest = max((m for m in measures[s.mint] if m[0] <= now), default=(None, 0, 0))
        buys = [t["lamports"] for t in short if t["kind"] == "buy"]
        out[s.mint, now] = (s.price_usd * supply.get(s.mint, 0), sum(t["lamports"] for t in day) / 1e9, latest[1], latest[2],
                            len({t["signature"] for t in short}), len(buys), len(short) - len(buys), max(buys, default=0) / 1e9)
    return out


def facts(rows: list) -> dict:
    return {(r.mint, r.timestamp): (r.market_cap_usd, r.volume_24h, r.liquidity_sol, r.holder_count, r.tx_count_5min, r.buy_count_5min,
                                    r.sell_count_5min, r.largest_buy_5min) for r in rows}


def test_price_history_job_matches_plain_windows(spark, folder):
    samples = monitor_plans.tiered_sampling(spark, folder).collect()
    found = monitor_plans.price_history_job(spark, folder).collect()
    want = plain_history(samples, plain_trades(landed(folder, "chain_txs")), landed(folder, "token_metrics"),
                         {r["mint"]: r["supply"] for r in landed(folder, "mint_supply")})
    got = facts(found)
    assert len(found) == len(want) > 10 and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-12) for k in want)


def test_launch_outcomes_match_plain_loops(spark, folder):
    found = {r.mint: r for r in monitor_plans.launch_outcome_job(spark, folder).collect()}
    created = {}
    for r in chain_plans.token_launches(spark, folder).collect():
        created[r.mint] = min(created.get(r.mint, r.timestamp), r.timestamp)
    decided = {r.mint: (r.admitted, r.tier) for r in monitor_plans.delayed_admission(spark, folder).collect()}
    pools = {r.new_token: r.observed_at for r in chain_plans.pool_discovery_job(spark, folder).collect()}
    done = {}
    for r in landed(folder, "curve_states"):
        if r["virtual_token_reserves"] == 0:
            done[r["mint"]] = min(done.get(r["mint"], r["observed_at"]), r["observed_at"])
    early = defaultdict(list)
    for t in plain_trades(landed(folder, "chain_txs")):
        if t["mint"] in created and created[t["mint"]] <= t["at"] < created[t["mint"]] + dt.timedelta(hours=1):
            early[t["mint"]].append(t)
    assert found.keys() == created.keys() and any(early.values())
    for mint, at in created.items():
        r, buys = found[mint], [t for t in early[mint] if t["kind"] == "buy"]
        assert (r.created_at, (r.admitted, r.tier), r.buys_1h, r.sells_1h, r.buyers_1h, r.completed_at, r.pool_at) == (
            at, decided[mint], len(buys), len(early[mint]) - len(buys), len({t["wallet"] for t in buys}), done.get(mint), pools.get(mint))
        assert r.hours_to_pool == (pytest.approx((pools[mint] - at).total_seconds() / 3600) if mint in pools else None)


def test_price_bars_match_plain_hours(spark, folder):
    decimals = {r["mint"]: r["decimals"] for r in landed(folder, "mint_supply")}
    hours = defaultdict(lambda: defaultdict(list))
    for t in sorted(plain_trades(landed(folder, "chain_txs")), key=lambda t: (t["slot"], t["signature"], t["position"])):
        if t["units"]:
            amount, sol = t["units"] / 10 ** decimals.get(t["mint"], 6), t["lamports"] / 1e9
            hours[t["mint"]][t["at"].replace(minute=0, second=0, microsecond=0)].append((sol / amount, amount, sol))
    want = {}
    for mint, by_hour in hours.items():
        hour, close = min(by_hour), None
        while hour <= max(by_hour):
            prices, amounts, sols = zip(*by_hour[hour]) if hour in by_hour else ((close,), (), ())
            close = prices[-1]
            want[mint, hour] = (prices[0], max(prices), min(prices), close, sum(amounts), sum(sols), len(sols))
            hour += dt.timedelta(hours=1)
    found = [((r.mint, r.hour), tuple(r)[2:]) for r in monitor_plans.trade_price_bars(spark, folder).collect()]
    assert len(found) == len(want) and any(bar[-1] == 0 for _, bar in found)
    for key, bar in found:
        assert bar == pytest.approx(want[key], rel=1e-12)
