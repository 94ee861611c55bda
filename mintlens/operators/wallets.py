"""What trades and transfers say about the wallets behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import solana as S
from ..session import materialize
from . import chain
from .components import connected_components
from .trades import is_kind, sol

# Slots of about a day; the trades of a busy wallet and mint are ordered within such spans.
SPAN_SLOTS = 216_000
# A wallet and mint with more trades than this are busy.
BUSY_TRADES = 10_000


def wallet_profits(trade_rows: DataFrame) -> DataFrame:
    """What each wallet spent, received and earned on tokens it bought and sold again.

    Sells use up the units bought before them, oldest first; units sold beyond those
    stay unmatched, as do trades of no units.  Trades without a wallet or slot are left out.

    The trades of a wallet and mint are settled together, which takes one shuffle.  Where they
    are many, they are spread over tasks by spans of a day, and one small row per span carries the
    running figures on.  Busy pairs are found by a hash; two pairs that share one are spread without need.
    """
    rows = materialize(trade_rows.where(F.col("wallet").isNotNull() & F.col("slot").isNotNull()).select(
        F.xxhash64("wallet", "mint").alias("pair"), "wallet", "mint", "slot", "signature", "position", "kind", "units", "lamports"))
    busy = F.broadcast(rows.groupBy("pair").count().where(F.col("count") > BUSY_TRADES).select("pair"))
    each = _matched(_settled_at_once(rows.join(busy, "pair", "left_anti"))).unionByName(
        _matched(_settled_in_spans(rows.join(busy, "pair", "left_semi"))))

    def total(kind: str, column: str):
        return F.sum(F.when(F.col("kind") == kind, F.col(column)).otherwise(F.lit(0)))

    cost, proceeds = total("buy", "part"), total("sell", "part")
    return each.groupBy("wallet").agg(
        F.count_if("opens").alias("mints"), F.sum(is_kind("buy")).alias("buys"), F.sum(is_kind("sell")).alias("sells"),
        sol(total("buy", "lamports")).alias("spent_sol"), sol(total("sell", "lamports")).alias("received_sol"),
        cost.alias("cost_sol"), proceeds.alias("proceeds_sol"), (proceeds - cost).alias("profit_sol"))


def _running(rows: DataFrame, *key: str) -> DataFrame:
    """Add running figures within ``key``: units bought, ``net`` (bought less sold) and its lowest value before each trade."""
    order = Window.partitionBy(*key).orderBy("slot", "signature", "position")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    bought, sold = (F.when(F.col("kind") == kind, F.col("units")).otherwise(F.lit(0)) for kind in ("buy", "sell"))
    rows = rows.select(*key, "slot", "signature", "position", "kind", "units", "lamports", bought.alias("bought"), sold.alias("sold"))
    rows = rows.select("*", F.sum("bought").over(upto).alias("bought_upto"), F.sum(F.col("bought") - F.col("sold")).over(upto).alias("net"))
    return rows.select(*key, "kind", "units", "lamports", "bought", "sold", "bought_upto", "net", F.min("net").over(earlier).alias("low"))


def _settled_at_once(rows: DataFrame) -> DataFrame:
    """Running figures of each wallet and mint, the units that all its sells used up, and which trade ``opens`` it."""
    pair, none = Window.partitionBy("wallet", "mint"), F.lit(0)
    return _running(rows, "wallet", "mint").select(
        "*", F.col("low").isNull().alias("opens"), none.alias("bought_before"), none.alias("net_before"), none.alias("low_before"),
        (F.sum("sold").over(pair) + F.least(none, F.min("net").over(pair))).alias("used"))


def _settled_in_spans(rows: DataFrame) -> DataFrame:
    """The same, from running figures within spans and what earlier spans add to them."""
    key, none = ["wallet", "mint", "span"], F.lit(0)
    rows = materialize(_running(rows.withColumn("span", F.floor(F.col("slot") / SPAN_SLOTS)), *key))
    pair = Window.partitionBy("wallet", "mint")
    before = pair.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy(*key).agg(F.sum("bought").alias("b"), F.sum("sold").alias("s"), F.min("net").alias("low"))
    spans = spans.select(*key, "s", "low", F.coalesce(F.sum("b").over(before), none).alias("bought_before"),
                         F.coalesce(F.sum(F.col("b") - F.col("s")).over(before), none).alias("net_before"))
    spans = spans.withColumn("low", F.col("net_before") + F.col("low")).select(
        *key, (F.col("span") == F.min("span").over(pair)).alias("first_span"), "bought_before", "net_before", F.least(none, F.min("low").over(before)).alias("low_before"),
        (F.sum("s").over(pair) + F.least(none, F.min("low").over(pair))).alias("used"))
    return rows.join(spans, key).withColumn("opens", F.col("first_span") & F.col("low").isNull())


def _matched(rows: DataFrame) -> DataFrame:
    """Each trade with ``part``, the sol of its matched units.

    The units used are always the first ones bought, so no buy is paired with a
    sell: it is enough to know how many units all sells used up and how many were
    bought before each buy.  Each time ``net`` falls to a new low below 0, that fall was sold without a known cost.
    """
    none = F.lit(0)
    low = F.least("low_before", F.col("net_before") + F.col("low"))
    unmatched = low - F.least(low, F.col("net_before") + F.col("net"))
    first_unit = F.col("bought_before") + F.col("bought_upto") - F.col("bought")
    matched = F.when(F.col("kind") == "sell", F.col("units") - unmatched).otherwise(
        F.greatest(none, F.least(F.col("units"), F.col("used") - first_unit)))
    part = F.when(F.col("units") > 0, sol(F.col("lamports")) * (matched.cast("double") / F.col("units").cast("double"))).otherwise(0.0)
    return rows.select("wallet", "kind", "lamports", "opens", part.alias("part"))


def wallet_groups(txs: DataFrame) -> DataFrame:
    """Wallets connected by transfers, directly or through others: ``wallet, wallet_group``.

    A group is named by its smallest wallet.  A wallet without a transfer to or from another has no row.
    """
    decoded = chain.with_decoded_programs(txs.where(F.col("err").isNull()), (S.SYSTEM_PROGRAM,))
    transfers = F.filter("ins", lambda x: F.hex(F.substring(x["bytes"], 1, 4)) == S.TRANSFER_PREFIX)
    ends = decoded.select("account_keys", F.explode(transfers).alias("x")).select(
        *[F.get("account_keys", F.get("x.accounts", i)).alias(name) for i, name in enumerate("ab")])
    return connected_components(ends).select(F.col("node").alias("wallet"), F.col("component").alias("wallet_group"))


def linked_buyers(trade_rows: DataFrame, groups: DataFrame) -> DataFrame:
    """How concentrated the buying of each mint is among groups of linked wallets.

    ``top_share`` is the largest part of the sol that one group paid.  A buyer without a row in
    ``groups`` is a group of its own; buys without a wallet are left out.
    """
    buyers = trade_rows.where((F.col("kind") == "buy") & F.col("wallet").isNotNull()).groupBy("mint", "wallet").agg(
        F.sum("lamports").alias("paid"))
    parts = buyers.join(groups, "wallet", "left").groupBy("mint", F.coalesce("wallet_group", "wallet").alias("g")).agg(
        F.count("*").alias("buyers"), F.sum("paid").alias("paid"))
    paid = F.sum("paid")
    return parts.groupBy("mint").agg(
        F.sum("buyers").alias("buyers"), F.count("*").alias("groups"), F.max("buyers").alias("largest_group"),
        F.when(paid > 0, F.max("paid").cast("double") / paid.cast("double")).alias("top_share"))
