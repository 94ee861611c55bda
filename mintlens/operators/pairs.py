"""New trading pairs from captured screens: JSON replies and HTML tables.

Every capture of the new-pairs screen has up to four sources in priority
order (two JSON endpoints, then a live and a saved HTML page).  Pair fields
stay strings exactly as shown (``$12.3K``); :func:`typed_pairs` parses them
for screening.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAIR_FIELDS = ("pair_name", "price", "price_change", "liquidity", "volume")
JSON_FIELDS = {"pair_name": "pairName", "price": "price", "price_change": "priceChange",
               "liquidity": "liquidity", "volume": "volume", "chain": "chain",
               "address": "address"}

PAIRS_BODY = T.StructType([T.StructField("data", T.StructType([
    T.StructField("newPairs", T.ArrayType(T.StructType(
        [T.StructField(v, T.StringType()) for v in JSON_FIELDS.values()]))),
]))])


def _captures(captures: DataFrame, priorities: tuple[int, ...]) -> DataFrame:
    return (captures.where((F.col("status") == 200) & F.col("priority").isin(*priorities))
            .select("capture_id", "priority", "body").distinct())


def pairs_from_json(captures: DataFrame) -> DataFrame:
    """Pair rows of successful JSON captures (priorities 1 and 2)."""
    parsed = _captures(captures, (1, 2)).select(
        "capture_id", "priority", F.from_json("body", PAIRS_BODY)["data"]["newPairs"].alias("p"))
    rows = parsed.select("capture_id", "priority", F.posexplode("p").alias("position", "e"))
    return rows.select("capture_id", "priority", "position",
                       *[F.col(f"e.{src}").alias(dst) for dst, src in JSON_FIELDS.items()])


def _strip(c: Column) -> Column:
    """Remove tags, then leading and trailing white space."""
    text = F.regexp_replace(c, r"<[^>]*>", "")
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def html_table_rows(html: Column) -> Column:
    """Cells (raw inner HTML) of every ``tr`` inside a ``tbody``, in order.

    End tags may be missing: a cell also ends at the next cell, a row at the next row.
    """
    bodies = F.regexp_extract_all(html, F.lit(r"(?is)<tbody\b[^>]*>(.*?)(?=</?tbody\b|</table\b|$)"), 1)
    rows = F.flatten(F.transform(
        bodies, lambda b: F.regexp_extract_all(b, F.lit(r"(?is)<tr\b[^>]*>(.*?)(?=</?tr\b|$)"), 1)))
    return F.transform(
        rows, lambda r: F.regexp_extract_all(r, F.lit(r"(?is)<td\b[^>]*>(.*?)(?=</?t[dh]\b|$)"), 1))


def pairs_from_html(captures: DataFrame, with_age: bool = False) -> DataFrame:
    """Pair rows from captured HTML pages (priorities 3 and 4).

    Table-body rows with at least five cells give the text of the first five;
    shorter rows are dropped; ``position`` counts kept rows.  ``with_age``
    adds the sixth cell (the pair's age) when present.
    """
    pages = _captures(captures, (3, 4)).select("capture_id", "priority",
                                               html_table_rows(F.col("body")).alias("rows"))
    kept = pages.select("capture_id", "priority",
                        F.filter("rows", lambda r: F.size(r) >= 5).alias("rows"))
    rows = kept.select("capture_id", "priority", F.posexplode("rows").alias("position", "cells"))
    cols = [_strip(F.get("cells", i)).alias(name) for i, name in enumerate(PAIR_FIELDS)]
    if with_age:
        cols.append(_strip(F.get("cells", 5)).alias("age"))
    return rows.select("capture_id", "priority", "position", *cols)


def first_usable_source(captures: DataFrame) -> DataFrame:
    """All pair rows of each capture's first source that yields any row.

    Sources go by priority, then by name.  Every reply is parsed once, to an array of
    its pairs, and one aggregation per capture chooses among them.
    """
    def fields(value) -> Column:
        return F.struct(*[value(i, name).cast("string").alias(name) for i, name in enumerate(PAIR_FIELDS)])

    body = F.col("body")
    found = F.when(F.col("priority") <= 2, F.transform(
        F.from_json(body, PAIRS_BODY)["data"]["newPairs"], lambda e: fields(lambda _, name: e[JSON_FIELDS[name]]))).otherwise(
        F.transform(F.filter(html_table_rows(body), lambda r: F.size(r) >= 5),
                    lambda r: fields(lambda i, _: _strip(F.get(r, i)))))
    replies = captures.where((F.col("status") == 200) & F.col("priority").between(1, 4)).select(
        "capture_id", "source", "priority", found.alias("pairs")).where(F.size("pairs") > 0)
    first = F.min_by(F.struct("source", "priority", "pairs"), F.struct("priority", "source"))
    return replies.groupBy("capture_id").agg(first.alias("f")).select(
        "capture_id", "f.source", "f.priority", F.posexplode("f.pairs").alias("position", "p")).select(
        "capture_id", "source", "priority", "position", "p.*")


def _money(c: Column) -> Column:
    """Parse display money such as ``$12.3K``, ``$2.6M``, ``$0.0004`` to double."""
    s = F.upper(F.regexp_replace(c, r"[\s$,+]", ""))
    num = F.regexp_extract(s, r"^(-?[0-9]*\.?[0-9]+)", 1)
    unit = F.regexp_extract(s, r"([KMB])$", 1)
    scale = (F.when(unit == "K", 1e3).when(unit == "M", 1e6).when(unit == "B", 1e9)
             .otherwise(1.0))
    return F.when(num != "", num.cast("double") * scale)


def _amount(c: Column) -> Column:
    """A shown amount as a number; NULL unless all of it is one, such as ``$1,234.5`` or ``-2.6m``."""
    s = F.upper(F.regexp_replace(c, r"(?U)[\s$,]", ""))
    number = F.regexp_extract(s, r"^([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))[KMB]?$", 1)
    unit = F.right(s, F.lit(1))
    scale = F.when(unit == "K", 1e3).when(unit == "M", 1e6).when(unit == "B", 1e9).otherwise(1.0)
    return F.when(number != "", number.cast("double") * scale)


def pair_trends(captures: DataFrame) -> DataFrame:
    """How price, liquidity and volume of each pair developed from its first to its latest capture.

    Pairs come from the JSON replies and go by address.  If a capture shows an address more than once, the
    source of lowest priority counts, then by source name and position.  Growth is NULL where
    an amount is no number or the first one is 0.
    """
    replies = captures.where((F.col("status") == 200) & F.col("priority").isin(1, 2)).select(
        "capture_id", "observed_at", "priority", "source", F.posexplode(F.from_json("body", PAIRS_BODY)["data"]["newPairs"]).alias("position", "e"))
    shown = F.struct("observed_at", "capture_id", F.col("e.pairName").alias("pair_name"), *[
        _amount(F.col(f"e.{c}")).alias(c) for c in ("price", "liquidity", "volume")])
    rows = replies.where(F.col("e.address").isNotNull()).groupBy("capture_id", F.col("e.address").alias("address")).agg(
        F.min_by(shown, F.struct("priority", "source", "position", "observed_at")).alias("r"))
    place = F.struct("r.observed_at", "r.capture_id")
    ends = rows.groupBy("address").agg(F.count("*").alias("captures"), F.min_by("r", place).alias("a"), F.max_by("r", place).alias("z"))

    def growth(c: str) -> Column:
        return F.when(F.col(f"a.{c}") != 0, F.col(f"z.{c}") / F.col(f"a.{c}") - 1).alias(f"{c}_growth")

    return ends.select("address", "z.pair_name", "captures", F.col("a.observed_at").alias("first_at"), F.col("z.observed_at").alias("last_at"),
                       "z.price", "z.liquidity", "z.volume", growth("price"), growth("liquidity"))


def _hours(c: Column) -> Column:
    """Parse an age such as ``45m``, ``7h`` or ``2d`` to hours."""
    s = F.lower(F.regexp_replace(c, r"\s", ""))
    num = F.regexp_extract(s, r"^([0-9]*\.?[0-9]+)", 1)
    unit = F.regexp_extract(s, r"([smhd])$", 1)
    per = (F.when(unit == "s", 1 / 3600).when(unit == "m", 1 / 60).when(unit == "h", 1.0)
           .when(unit == "d", 24.0))
    return F.when(num != "", num.cast("double") * per)


def typed_pairs(rows: DataFrame) -> DataFrame:
    """Numeric liquidity, volume, change and age for screening.

    ``trending_score`` is the traded volume over liquidity (turnover).
    """
    liq = _money(F.col("liquidity"))
    vol = _money(F.col("volume"))
    change = F.regexp_extract(F.col("price_change"), r"(-?[0-9]*\.?[0-9]+)", 1)
    out = rows.select(
        "capture_id", "pair_name", liq.alias("liquidity_usd"), vol.alias("volume_usd"),
        F.when(change != "", change.cast("double")).alias("price_change_pct"),
        _hours(F.col("age")).alias("age_hours"))
    return out.withColumn("trending_score",
                          F.when(F.col("liquidity_usd") > 0,
                                 F.col("volume_usd") / F.col("liquidity_usd")))


def new_pairs_screen(typed: DataFrame, min_liquidity: float = 1000.0,
                     max_age_hours: float = 12.0) -> DataFrame:
    """Pairs with liquidity at least ``min_liquidity`` and age at most
    ``max_age_hours``, ranked by trending score within each capture."""
    keep = typed.where((F.col("liquidity_usd") >= min_liquidity)
                       & (F.col("age_hours") <= max_age_hours))
    w = Window.partitionBy("capture_id").orderBy(F.col("trending_score").desc_nulls_last(),
                                                 "pair_name")
    return keep.withColumn("rank", F.row_number().over(w))
