"""Row hashes and checksums."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64


def fingerprint(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of up to 63 columns, consistent with ``groupBy`` equality.

    Spark's hashes skip nulls, so ``(1, null)`` and ``(null, 1)`` would collide. A bitmask
    of the null positions is hashed too, to distinguish them.
    """
    null_mask_sql = " + ".join(
        f"IF(`{name}` IS NULL, {1 << bit}L, 0L)" for bit, name in enumerate(columns)
    )
    return xxhash64(lit(seed), expr(null_mask_sql), *columns)


def checksum(columns: Sequence[str]) -> Column:
    """Aggregate a group's rows, including duplicates, into an order-independent checksum."""
    # Use a sum rather than XOR so that duplicate rows do not cancel out.
    return F.sum(fingerprint(columns).cast("decimal(28, 0)"))
