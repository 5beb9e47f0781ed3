"""Portable seeded hash used for splits and folds.

``h(salt, key)`` is the integer value of the first 8 hex digits of the MD5 of
the UTF-8 text ``salt + ':' + key``. It depends only on the row's key, so a
split is repeatable across runs, engines and partitionings.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F


def h(salt: str, key: Column | str) -> Column:
    """Spark expression for ``h(salt, key)`` as a BIGINT."""
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{salt}:"), key_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def h_py(salt: str, key) -> int:
    """The same hash in plain Python, for tests and small lookups."""
    return int(hashlib.md5(f"{salt}:{key}".encode("utf-8")).hexdigest()[:8], 16)


def fold_of(salt: str, key: Column | str, k: int) -> Column:
    """Fold number ``h(salt, key) mod k`` as an INT."""
    return F.pmod(h(salt, key), F.lit(k)).cast("int")
