"""Repeatable pseudo-random draws from seeded MD5 digests.

A digest of ``"<seed>:<key>..."`` is a fixed function of the row's ids, so a
draw does not depend on partitioning, row order or how often a job ran.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
# Lower-case hex prefix for 0.9 of the 32-bit range: digests below it train.
TRAIN_CUTOFF_90 = "e6666666"


def seeded_digest(seed: int, *cols: Column | str) -> Column:
    """Lower-case MD5 hex of ``seed:col1:col2...`` (ids written in decimal)."""
    parts = [F.lit(str(seed))] + [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))


def fraction_cutoff(fraction: float) -> str:
    """The 8-digit hex prefix below which a digest falls with probability ``fraction``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    value = min(int(round(fraction * 2**32)), 2**32)
    return "g" if value == 2**32 else f"{value:08x}"
