"""Launch discovery agrees with a plain per-transaction scan of the rules."""

from __future__ import annotations

import base64
import binascii

import pyarrow.parquet as pq
import pytest

from mintlens.functions import solana as S
from mintlens.operators import chain
from mintlens.sources.tables import read_table


def test_base58_and_discriminators():
    create = S.b58decode("FPYyHJ4nfQFRSCgU9W4JdWL8Jy8yNgX3WBn1hW")
    assert create[:8].hex() == S.CREATE_DISCRIMINATOR
    assert S.parse_create_metadata(create) == ("Cat", "CAT", "u")
    assert S.b58decode("J4mKiQqJzCZ")[:8].hex() == S.BUY_DISCRIMINATOR
    assert S.b58decode("9gVynCQsA1A")[:8].hex() == S.SELL_DISCRIMINATOR
    assert S.b58decode("WPNHsFPyEMr")[:8].hex() == S.POOL_INIT_DISCRIMINATOR
    assert S.b58decode("0OIl") is None
    assert S.b58decode("") == b""
    assert S.b58decode("11") == b"\x00\x00"


def test_metadata_edge_cases():
    disc = bytes.fromhex(S.CREATE_DISCRIMINATOR)

    def field(b: bytes) -> bytes:
        return len(b).to_bytes(4, "little") + b

    # Invalid UTF-8 byte dropped, Unicode blanks stripped, inner text kept.
    data = disc + field(b"\xe2\x80\x83Ca\xfft\t") + field("Ä 🐸".encode()) + field(b"uri")
    assert S.parse_create_metadata(data) == ("Cat", "Ä 🐸", "uri")
    # A truncated length prefix nulls all three fields.
    assert S.parse_create_metadata(disc + field(b"a") + b"\x01\x00") == (None, None, None)
    # A truncated body is just shorter.
    assert S.parse_create_metadata(disc + field(b"a") + field(b"b") + b"\x09\x00\x00\x00ab") \
        == ("a", "b", "ab")
    assert S.parse_create_metadata(disc) == (None, None, None)


def _rows(folder: str):
    firsts: dict[str, dict] = {}
    for r in pq.read_table(f"{folder}/chain_txs.parquet").to_pylist():
        cur = firsts.get(r["signature"])
        if cur is None or r["observed_at"] < cur["observed_at"]:
            firsts[r["signature"]] = r
    return firsts


def _key(keys, idx):
    if idx is None or idx < 0 or idx >= len(keys):
        return None
    return keys[idx]


def _expected_launches(txs):
    out = {}
    for sig, t in txs.items():
        keys = t["account_keys"]
        for ins in t["instructions"]:
            if _key(keys, ins["program_id_index"]) != S.LAUNCH_PROGRAM:
                continue
            data = S.b58decode(ins["data"])
            if data is None or data[:8].hex() != S.CREATE_DISCRIMINATOR:
                continue
            accounts = ins["accounts"] or []
            mint = _key(keys, accounts[0]) if accounts else None
            if mint is None:
                continue
            out[sig] = (mint,) + S.parse_create_metadata(data)
            break
    return out


def _expected_pools(txs):
    out = {}
    for sig, t in txs.items():
        keys = t["account_keys"]
        for ins in t["instructions"]:
            if _key(keys, ins["program_id_index"]) != S.POOL_PROGRAM:
                continue
            data = S.b58decode(ins["data"])
            if data is None or data[:8].hex() != S.POOL_INIT_DISCRIMINATOR:
                continue
            accounts = ins["accounts"] or []
            if len(accounts) < 17:
                continue
            a, b = _key(keys, accounts[8]), _key(keys, accounts[9])
            if a is None or b is None:
                continue
            if a == S.SOL_MINT:
                out[sig] = b
                break
            if b == S.SOL_MINT:
                out[sig] = a
                break
    return out


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def landed(request, spark, data_root):
    folder = str(data_root / request.param)
    return _rows(folder), read_table(spark, folder, "chain_txs")


def test_token_launches_match(landed):
    txs, df = landed
    want = _expected_launches(txs)
    got = {r.signature: r for r in chain.token_launches(df).collect()}
    assert set(got) == set(want)
    for sig, r in got.items():
        assert (r.mint, r.name, r.symbol, r.uri) == want[sig]
        assert r.timestamp.replace(tzinfo=None) == txs[sig]["observed_at"]


def test_pool_launches_match(landed):
    txs, df = landed
    want = _expected_pools(txs)
    got = {r.pool_tx: r.new_token for r in chain.pool_launches(df).collect()}
    assert got == want


def test_transaction_summary_sizes(landed):
    txs, df = landed
    for r in chain.transaction_summary(df).collect():
        raw = txs[r.signature]["raw_base64"]
        try:
            want = None if raw is None else len(base64.b64decode(raw, validate=True))
        except (binascii.Error, ValueError):
            want = None
        assert r.size_bytes == want, r.signature
        assert r.instruction_count == len(txs[r.signature]["instructions"])


def _kind(program, data):
    disc = None if data is None else data[:8].hex()
    if program == S.LAUNCH_PROGRAM:
        return {S.CREATE_DISCRIMINATOR: "create", S.BUY_DISCRIMINATOR: "buy",
                S.SELL_DISCRIMINATOR: "sell"}.get(disc, "other")
    if program == S.POOL_PROGRAM and disc == S.POOL_INIT_DISCRIMINATOR:
        return "pool_init"
    return "other"


def _instructions(txs):
    """(signature, position, program, kind) of every top-level instruction."""
    for sig, t in txs.items():
        for pos, ins in enumerate(t["instructions"]):
            program = _key(t["account_keys"], ins["program_id_index"])
            yield sig, pos, program, _kind(program, S.b58decode(ins["data"]))


def test_instruction_kinds_match(landed):
    txs, df = landed
    want = {(s, p): (prog, k) for s, p, prog, k in _instructions(txs)}
    got = {(r.signature, r.position): (r.program, r.kind)
           for r in chain.instruction_kinds(df).collect()}
    assert got == want


def test_program_instructions_match(landed):
    txs, df = landed
    want = {(s, p) for s, p, prog, _ in _instructions(txs) if prog == S.LAUNCH_PROGRAM}
    got = {(r.signature, r.position) for r in chain.program_instructions(df).collect()}
    assert got == want


def test_instruction_kind_daily_match(landed):
    txs, df = landed
    counts: dict = {}
    for sig, _, _, kind in _instructions(txs):
        if kind == "other":
            continue
        t = txs[sig]
        k = (t["observed_at"].date(), kind, t["err"] is None)
        n, sigs = counts.get(k, (0, set()))
        counts[k] = (n + 1, sigs | {sig})
    want = {k: (n, len(s)) for k, (n, s) in counts.items()}
    got = {(r.day, r.kind, r.success): (r.instructions, r.transactions)
           for r in chain.instruction_kind_daily(df).collect()}
    assert got == want


def test_pool_scan_stats_and_launch_summary_match(landed):
    txs, df = landed
    pool_txs = [s for s, t in txs.items() if S.POOL_PROGRAM in t["account_keys"]]
    pools = _expected_pools(txs)
    stats = chain.pool_scan_stats(df).first()
    assert (stats.transactions, stats.launches) == (len(pool_txs), len(pools))
    launches = _expected_launches(txs)
    got = {r.kind: (r.launches, r.tokens) for r in chain.launch_summary(
        chain.token_launches(df), chain.pool_launches(df)).collect()}
    assert got == {"token": (len(launches), len({v[0] for v in launches.values()})),
                   "pool": (len(pools), len(set(pools.values())))}


def test_decode_and_metadata_match(landed):
    txs, df = landed
    want_bytes = {}
    want_meta = {}
    for sig, t in txs.items():
        for pos, ins in enumerate(t["instructions"]):
            data = S.b58decode(ins["data"])
            want_bytes[(sig, pos)] = data
            program = _key(t["account_keys"], ins["program_id_index"])
            if _kind(program, data) == "create":
                want_meta[(sig, pos)] = S.parse_create_metadata(data)
    got = {(r.signature, r.position): None if r.bytes is None else bytes(r.bytes)
           for r in chain.decode_instructions(df).collect()}
    assert got == want_bytes
    meta = {(r.signature, r.position): (r.name, r.symbol, r.uri)
            for r in chain.launch_metadata(df).collect()}
    assert meta == want_meta


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_launch_valuation_matches_latest_read(spark, data_root, scale):
    from mintlens.operators import curve

    folder = str(data_root / scale)
    latest: dict = {}
    reads: dict = {}
    for r in pq.read_table(f"{folder}/curve_states.parquet").to_pylist():
        m = r["mint"]
        reads[m] = reads.get(m, 0) + 1
        key = (r["observed_at"], r["virtual_sol_reserves"])
        if m not in latest or key > (latest[m]["observed_at"], latest[m]["virtual_sol_reserves"]):
            latest[m] = r
    txs = read_table(spark, folder, "chain_txs")
    first = chain.earliest_launch_per_mint(chain.token_launches(txs))
    names = {r.mint: (r.name, r.symbol) for r in first.collect()}
    got = {r.mint: r for r in curve.launch_valuation(
        read_table(spark, folder, "curve_states"), first).collect()}
    assert set(got) == set(latest)
    for m, s in latest.items():
        price = 0.0 if s["virtual_token_reserves"] == 0 else \
            s["virtual_sol_reserves"] / s["virtual_token_reserves"]
        r = got[m]
        assert r.observed_at == s["observed_at"]
        assert r.price_sol == pytest.approx(price)
        assert r.market_cap_sol == pytest.approx(price * s["total_supply"])
        assert r.completed == (s["virtual_token_reserves"] == 0)
        assert (r.name, r.symbol) == names.get(m, (None, None))
        assert r.reads == reads[m]
