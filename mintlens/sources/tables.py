"""Readers for the landed tables.

Landed tables store wall-clock UTC times without a zone (``TIMESTAMP_NTZ``);
the readers turn them into ``TIMESTAMP`` instants in the UTC session so that
watermarks, intervals and joins with other instants work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ensure_utc


def as_instants(df: DataFrame) -> DataFrame:
    """Cast every zone-less timestamp column to a UTC timestamp."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampNTZType):
            cols.append(F.col(field.name).cast("timestamp").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with times as UTC instants."""
    ensure_utc(spark)
    return as_instants(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))


# Schema of one stored price series point (the long history table).
HISTORY_SCHEMA = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# Schema of a landed Solana transaction reply.
TRANSACTION_SCHEMA = T.StructType([
    T.StructField("signature", T.StringType()),
    T.StructField("slot", T.LongType()),
    T.StructField("err", T.StringType()),
    T.StructField("raw_base64", T.StringType()),
    T.StructField("account_keys", T.ArrayType(T.StringType())),
    T.StructField("instructions", T.ArrayType(T.StructType([
        T.StructField("program_id_index", T.IntegerType()),
        T.StructField("accounts", T.ArrayType(T.IntegerType())),
        T.StructField("data", T.StringType()),
    ]))),
    T.StructField("observed_at", T.TimestampType()),
])

# Schema of one periodic market measurement of a mint.
TOKEN_METRICS_SCHEMA = T.StructType([
    T.StructField("mint", T.StringType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("liquidity_sol", T.DoubleType()),
    T.StructField("holder_count", T.LongType()),
    T.StructField("tx_count", T.LongType()),
    T.StructField("liquidity_change", T.DoubleType()),
    T.StructField("volume_1h", T.DoubleType()),
])

# Schema of a landed price-quote reply.
QUOTE_REPLY_SCHEMA = T.StructType([
    T.StructField("mint", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("observed_at", T.TimestampType()),
])
