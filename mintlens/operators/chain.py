"""Token and pool launches found in landed Solana transactions.

A transaction lists ``account_keys`` and top-level ``instructions`` whose
``program_id_index`` and ``accounts`` index into those keys (0-based); an index
out of range resolves to NULL and matches nothing.

Per-transaction logic (first usable create, first SOL-paired pool) is written
with array higher-order functions on the transaction row, so it needs no
explode/re-group shuffle and runs unchanged on a stream.  Only instructions
of the launch and pool programs reach the base58 UDF.

A signature names one immutable transaction: a repeated fetch differs only in
its detection time.  Jobs therefore compute their per-transaction result on
every landed copy, map-side, and keep the earliest copy of each *result* row
(:func:`earliest_copy`), so only the few narrow result rows are shuffled
rather than every full transaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import solana as S


def earliest_copy(rows: DataFrame, key: tuple[str, ...] = ("signature",),
                  time_col: str = "observed_at") -> DataFrame:
    """One row per ``key``: the row with the earliest ``time_col``.

    Copies with the same key and time are identical, so ties need no rule.
    The aggregate combines map-side, so a key repeated many times costs one
    partial row per task before the shuffle.
    """
    key = list(key)
    cols = [c for c in rows.columns if c not in key]
    first = F.min_by(F.struct(*cols), F.col(time_col))
    return rows.groupBy(*key).agg(first.alias("_r")).select(*key, "_r.*")


def _program_of(index: Column) -> Column:
    return F.get(F.col("account_keys"), index)


def resolved_instructions() -> Column:
    """Instructions with their 0-based ``position`` and resolved ``program``."""
    return F.transform(
        "instructions",
        lambda x, i: F.struct(
            i.alias("position"),
            _program_of(x["program_id_index"]).alias("program"),
            x["accounts"].alias("accounts"),
            x["data"].alias("data"),
        ))


def explode_instructions(txs: DataFrame) -> DataFrame:
    """One row per top-level instruction, with position and program."""
    return txs.select(
        "signature", "slot", "err", "observed_at", "account_keys",
        F.explode(resolved_instructions()).alias("ins"),
    ).select("signature", "slot", "err", "observed_at", "account_keys", "ins.*")


def program_instructions(txs: DataFrame, program: str = S.LAUNCH_PROGRAM) -> DataFrame:
    """Instructions of one program (exact match), failed transactions included."""
    ins = explode_instructions(txs).where(F.col("program") == program).select(
        "signature", "position", "slot", "observed_at", "accounts", "data")
    return earliest_copy(ins, ("signature", "position")).select(
        "signature", "position", "slot", "observed_at", "accounts", "data")


def discriminator(data: Column) -> Column:
    """Lower-case hex of the first 8 bytes (fewer if shorter)."""
    return F.lower(F.hex(F.substring(data, 1, 8)))


def instruction_kind(program: Column, disc: Column) -> Column:
    return (F.when((program == S.LAUNCH_PROGRAM) & (disc == S.CREATE_DISCRIMINATOR), "create")
            .when((program == S.LAUNCH_PROGRAM) & (disc == S.BUY_DISCRIMINATOR), "buy")
            .when((program == S.LAUNCH_PROGRAM) & (disc == S.SELL_DISCRIMINATOR), "sell")
            .when((program == S.POOL_PROGRAM) & (disc == S.POOL_INIT_DISCRIMINATOR), "pool_init")
            .otherwise("other"))


def decode_instructions(txs: DataFrame) -> DataFrame:
    """Every top-level instruction with its data decoded from base58."""
    ins = explode_instructions(txs).select("signature", "position", "program", "data", "observed_at")
    return earliest_copy(ins, ("signature", "position")).select("signature", "position", "program",
                      S.base58_bytes(F.col("data")).alias("bytes"))


def instruction_kinds(txs: DataFrame) -> DataFrame:
    """Class every instruction as create, buy, sell, pool_init or other."""
    dec = decode_instructions(txs)
    disc = discriminator(F.col("bytes"))
    return dec.select("signature", "position", "program", disc.alias("discriminator"),
                      instruction_kind(F.col("program"), disc).alias("kind"))


def launch_metadata(txs: DataFrame) -> DataFrame:
    """Name, symbol and URI of every create instruction."""
    ins = explode_instructions(txs).where(F.col("program") == S.LAUNCH_PROGRAM)
    meta = ins.select("signature", "position", "observed_at", S.create_metadata(F.col("data")).alias("m")).where(
        F.col("m").isNotNull()).select("signature", "position", "observed_at", "m.name", "m.symbol", "m.uri")
    return earliest_copy(meta, ("signature", "position")).select(
        "signature", "position", "name", "symbol", "uri")


def with_decoded_programs(txs: DataFrame,
                          programs: tuple[str, ...] = (S.LAUNCH_PROGRAM, S.POOL_PROGRAM)) -> DataFrame:
    """Add ``ins``: instructions of ``programs`` with decoded bytes and kind.

    The UDF sees one array per transaction holding only those instructions.
    """
    wanted = F.filter(resolved_instructions(),
                      lambda x: x["program"].isin(*programs))
    staged = txs.withColumn("_f", wanted)
    staged = staged.withColumn("_b", S.base58_bytes_array(
        F.transform("_f", lambda x: x["data"])))
    zipped = F.arrays_zip(F.col("_f"), F.col("_b"))
    ins = F.transform(zipped, lambda z: F.struct(
        z["_f"]["position"].alias("position"),
        z["_f"]["program"].alias("program"),
        z["_f"]["accounts"].alias("accounts"),
        z["_b"].alias("bytes"),
        instruction_kind(z["_f"]["program"], discriminator(z["_b"])).alias("kind"),
    ))
    return staged.withColumn("ins", ins).drop("_f", "_b")


def _key_at(accounts: Column, i: int) -> Column:
    return F.get(F.col("account_keys"), F.get(accounts, i))


def first_create(ins: Column) -> Column:
    """The first instruction with metadata (a create) whose ``accounts[0]`` resolves to a key, or NULL."""
    usable = F.filter(ins, lambda x: x["_m"].isNotNull() & _key_at(x["_f"]["accounts"], 0).isNotNull())
    return F.get(usable, 0)


def first_sol_pool_token(ins: Column) -> Column:
    """Non-SOL token of the first SOL-paired pool initialisation, or NULL."""
    def pair(x):
        return F.struct(_key_at(x["accounts"], S.POOL_TOKEN_A).alias("a"),
                        _key_at(x["accounts"], S.POOL_TOKEN_B).alias("b"))

    pools = F.transform(
        F.filter(ins, lambda x: (x["kind"] == "pool_init")
                 & (F.size(x["accounts"]) >= S.POOL_MIN_ACCOUNTS)),
        pair)
    tokens = F.transform(
        F.filter(pools, lambda p: p["a"].isNotNull() & p["b"].isNotNull()
                 & ((p["a"] == S.SOL_MINT) | (p["b"] == S.SOL_MINT))),
        lambda p: F.when(p["a"] == S.SOL_MINT, p["b"]).otherwise(p["a"]))
    return F.get(tokens, 0)


def launches_from(txs: DataFrame) -> DataFrame:
    """Token launches of already de-duplicated transactions (batch or stream)."""
    staged = txs.withColumn("_f", F.filter(resolved_instructions(), lambda x: x["program"] == S.LAUNCH_PROGRAM))
    staged = staged.withColumn("_m", S.launched_metadata(F.transform("_f", lambda x: x["data"])))
    found = staged.select("signature", "slot", "observed_at", "account_keys",
                          first_create(F.arrays_zip("_f", "_m")).alias("c")).where(F.col("c").isNotNull())
    return found.select(
        _key_at(F.col("c._f.accounts"), 0).alias("mint"),
        "signature", "slot", F.col("observed_at").alias("timestamp"), "c._m.name", "c._m.symbol", "c._m.uri")


def token_launches(txs: DataFrame) -> DataFrame:
    """First usable token creation of each distinct signature."""
    return earliest_copy(launches_from(txs), time_col="timestamp").select(
        "mint", "signature", "slot", "timestamp", "name", "symbol", "uri")


def pool_launches_from(txs: DataFrame) -> DataFrame:
    """Pool launches of already de-duplicated transactions (batch or stream)."""
    dec = with_decoded_programs(txs, (S.POOL_PROGRAM,))
    return (dec.select(first_sol_pool_token(F.col("ins")).alias("new_token"),
                       F.col("signature").alias("pool_tx"), "observed_at")
            .where(F.col("new_token").isNotNull()))


def pool_launches(txs: DataFrame) -> DataFrame:
    """New token of the first SOL-paired pool of each distinct signature."""
    return earliest_copy(pool_launches_from(txs), ("pool_tx",)).select(
        "new_token", "pool_tx", "observed_at")


def transaction_summary(txs: DataFrame) -> DataFrame:
    """Slot, success, instruction count, program presence, encoded size."""
    progs = F.transform("instructions", lambda x: _program_of(x["program_id_index"]))
    raw = F.col("raw_base64")
    valid = raw.rlike(r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$")
    size = F.when(valid, F.octet_length(F.try_to_binary(raw, F.lit("base64"))))
    cols = ["signature", "slot", "success", "instruction_count", "has_launch_program",
            "has_pool_program", "size_bytes"]
    summary = txs.select(
        "signature", "slot", "observed_at", F.col("err").isNull().alias("success"),
        F.size("instructions").cast("int").alias("instruction_count"),
        F.coalesce(F.exists(progs, lambda p: p == S.LAUNCH_PROGRAM), F.lit(False)).alias("has_launch_program"),
        F.coalesce(F.exists(progs, lambda p: p == S.POOL_PROGRAM), F.lit(False)).alias("has_pool_program"),
        size.cast("long").alias("size_bytes"),
    )
    return earliest_copy(summary).select(*cols)


def recent_transactions(txs: DataFrame, address: str = S.POOL_PROGRAM, n: int = 10) -> DataFrame:
    """Latest ``n`` distinct signatures mentioning ``address``, with rank."""
    t = (txs.where(F.array_contains("account_keys", address))
         .select("signature", "slot").distinct())
    top = t.orderBy(F.col("slot").desc(), "signature").limit(n)
    w = Window.orderBy(F.col("slot").desc(), "signature")
    return top.select(F.row_number().over(w).alias("rank"), "signature", "slot")


def pool_scan_stats(txs: DataFrame) -> DataFrame:
    """Pool-program transactions, pool launches among them, and the rate."""
    t = with_decoded_programs(
        txs.where(F.array_contains("account_keys", S.POOL_PROGRAM)), (S.POOL_PROGRAM,))
    t = earliest_copy(t.select("signature", "observed_at",
                               first_sol_pool_token(F.col("ins")).alias("new_token")))
    agg = t.agg(F.count(F.lit(1)).alias("transactions"),
                F.count("new_token").alias("launches"))
    return agg.select(
        "transactions", "launches",
        F.when(F.col("transactions") > 0,
               F.lit(100.0) * F.col("launches") / F.col("transactions")).alias("launch_pct"))


def launch_summary(token_launch_rows: DataFrame, pool_launch_rows: DataFrame) -> DataFrame:
    """Launch and distinct-token counts for token creations and pools."""
    tok = token_launch_rows.agg(F.lit("token").alias("kind"),
                                F.count(F.lit(1)).alias("launches"),
                                F.countDistinct("mint").alias("tokens"))
    pool = pool_launch_rows.agg(F.lit("pool").alias("kind"),
                                F.count(F.lit(1)).alias("launches"),
                                F.countDistinct("new_token").alias("tokens"))
    return tok.unionByName(pool)


def first_pool_per_token(pool_launch_rows: DataFrame) -> DataFrame:
    """Each new token once, at its earliest pool (ties by signature)."""
    first = F.min_by(F.struct("pool_tx", "observed_at"), F.struct("observed_at", "pool_tx"))
    return (pool_launch_rows.groupBy("new_token")
            .agg(first.alias("f"), F.countDistinct("pool_tx").alias("pools"))
            .select("new_token", "f.pool_tx", "f.observed_at", "pools"))


def earliest_launch_per_mint(launch_rows: DataFrame) -> DataFrame:
    """Each mint once, at its earliest launch (ties by signature)."""
    cols = [c for c in launch_rows.columns if c != "mint"]
    first = F.min_by(F.struct(*cols), F.struct("timestamp", "signature"))
    return launch_rows.groupBy("mint").agg(first.alias("f")).select("mint", "f.*")


def instruction_kind_daily(txs: DataFrame) -> DataFrame:
    """Per UTC day, kind and success: instruction and transaction counts."""
    dec = with_decoded_programs(txs)
    kinds = F.filter(F.transform("ins", lambda x: x["kind"]), lambda k: k != "other")
    per_tx = earliest_copy(dec.select("signature", "observed_at", "err",
                                      kinds.alias("kinds")).where(F.size("kinds") > 0))
    rows = per_tx.select("signature", "observed_at", "err", F.explode("kinds").alias("kind"))
    return (rows.groupBy(F.to_date("observed_at").alias("day"), "kind",
                         F.col("err").isNull().alias("success"))
            .agg(F.count(F.lit(1)).alias("instructions"),
                 F.countDistinct("signature").alias("transactions")))
