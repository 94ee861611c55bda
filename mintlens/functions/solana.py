"""Solana constants and the two small codecs the launch jobs need.

Spark has no base58 codec and its UTF-8 and trim built-ins differ from the
metadata rules (invalid bytes are dropped, Unicode white space is stripped),
so both run as functions of Arrow batches.  They are applied only to the
instruction rows that need them, after the cheap program filters.  Spark takes
them for not deterministic: it would otherwise run each one again, in one more
Python worker per task, for every filter on its result.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Launch (bonding-curve) program and its instruction discriminators
# (first 8 bytes of the instruction data, lower-case hex).
LAUNCH_PROGRAM = "6EF8rrecthR5Dkzon8Nwu78hRvfCKubJ14M5uBEwF6P"
CREATE_DISCRIMINATOR = "181ec85051a58626"
BUY_DISCRIMINATOR = "66063d1201daebea"
SELL_DISCRIMINATOR = "33e685a4017f83ad"
_CREATE = bytes.fromhex(CREATE_DISCRIMINATOR)

# AMM pool program, its pool-initialisation discriminator, and wrapped SOL.
POOL_PROGRAM = "675kPX9MHTjS2zt1qfr1NYHuzeLXfQM9H24wFSUt1Mp8"
POOL_INIT_DISCRIMINATOR = "afaf6d1f0d989bed"
SOL_MINT = "So11111111111111111111111111111111111111112"

# System program, and the first 4 bytes (hex) of the data of its transfer instruction.
SYSTEM_PROGRAM = "11111111111111111111111111111111"
TRANSFER_PREFIX = "02000000"

# Pool initialisation: minimum account count and positions of tokens A and B.
POOL_MIN_ACCOUNTS = 17
POOL_TOKEN_A = 8
POOL_TOKEN_B = 9

# The base58 alphabet (Bitcoin ordering).
BASE58_ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_B58_INDEX = {c: i for i, c in enumerate(BASE58_ALPHABET)}


def b58decode(text: str | None) -> bytes | None:
    """Decode base58 text; None for NULL or a character outside the alphabet.

    Each leading '1' is one zero byte; empty text gives empty bytes.
    """
    if text is None:
        return None
    value = 0
    for ch in text:
        digit = _B58_INDEX.get(ch)
        if digit is None:
            return None
        value = value * 58 + digit
    zeros = len(text) - len(text.lstrip("1"))
    body = value.to_bytes((value.bit_length() + 7) // 8, "big") if value else b""
    return b"\x00" * zeros + body


def parse_create_metadata(data: bytes | None) -> tuple[str | None, str | None, str | None]:
    """Name, symbol and URI after the 8 discriminator bytes of a create.

    Each field is a little-endian u32 length and that many bytes (fewer when
    the data ends).  Fewer than 4 bytes where a length is due nulls all three.
    Fields decode as UTF-8 dropping invalid bytes, then strip white space.
    """
    if data is None:
        return None, None, None
    off = 8
    fields: list[str] = []
    for _ in range(3):
        if len(data) - off < 4:
            return None, None, None
        length = int.from_bytes(data[off:off + 4], "little")
        off += 4
        fields.append(data[off:off + length].decode("utf-8", errors="ignore").strip())
        off += length
    return fields[0], fields[1], fields[2]


def _base58_bytes(texts: pa.Array) -> pa.Array:
    return pa.array([b58decode(t) for t in texts.to_pylist()], pa.binary())


def _base58_bytes_array(arrays: pa.Array) -> pa.Array:
    return pa.array([None if a is None else [b58decode(t) for t in a] for a in arrays.to_pylist()], pa.list_(pa.binary()))


METADATA_TYPE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("uri", T.StringType()),
])
_METADATA = pa.struct([(name, pa.string()) for name in METADATA_TYPE.fieldNames()])


def create_fields(text: str | None) -> dict[str, str | None] | None:
    """Metadata in the base58 text of a create instruction; None for other instructions."""
    data = b58decode(text)
    if data is None or data[:8] != _CREATE:
        return None
    return dict(zip(METADATA_TYPE.fieldNames(), parse_create_metadata(data)))


def _launched_metadata(arrays: pa.Array) -> pa.Array:
    return pa.array([None if a is None else [create_fields(t) for t in a] for a in arrays.to_pylist()], pa.list_(_METADATA))


def _create_metadata(texts: pa.Array) -> pa.Array:
    return pa.array([create_fields(t) for t in texts.to_pylist()], _METADATA)


# Base58 text to bytes (NULL when undecodable), and the same for arrays of texts.
base58_bytes = F.arrow_udf(_base58_bytes, T.BinaryType()).asNondeterministic()
base58_bytes_array = F.arrow_udf(_base58_bytes_array, T.ArrayType(T.BinaryType())).asNondeterministic()
# Base58 text to (name, symbol, uri) of a create (NULL for other instructions), and the same for arrays of texts.
create_metadata = F.arrow_udf(_create_metadata, METADATA_TYPE).asNondeterministic()
launched_metadata = F.arrow_udf(_launched_metadata, T.ArrayType(METADATA_TYPE)).asNondeterministic()
