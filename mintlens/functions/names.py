"""Comparison of names as people read them."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T


def plain_name(name: str | None) -> str | None:
    """Letters and digits of a name in lower case, without accents; None if there are none.

    "Cát Inu " and "CAT-inu" give the same text.  Compatible forms count as one, such as full-width letters.
    """
    if name is None:
        return None
    letters = (c.lower() for c in unicodedata.normalize("NFKD", name) if unicodedata.category(c)[0] != "M")
    return "".join(c for c in "".join(letters) if unicodedata.category(c)[0] in "LN") or None


def _name_key(names: pa.Array) -> pa.Array:
    return pa.array([plain_name(name) for name in names.to_pylist()], pa.string())


# plain_name of a column; Spark has no Unicode normal forms.  Not deterministic to Spark, so that a filter on the
# result does not run it again.
name_key = F.arrow_udf(_name_key, T.StringType()).asNondeterministic()
