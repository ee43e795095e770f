"""Join a large, possibly skewed DataFrame to a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct

from tallyweir.operators.skew import compute_salt_counts, salted_join
from tallyweir.session import materialize

BROADCAST_BYTES_SETTING = "spark.tallyweir.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20
# Per-row and per-field overhead in a join's hash table, on top of the values' size as strings.
_ROW_BYTES = 48
_FIELD_BYTES = 16


class LookupTable:
    """A lookup table that is materialized and measured once, then joined to any number of large DataFrames.

    Spark cannot estimate the size of an aggregate in advance, so it starts shuffling the large side
    even when the other side turns out to be tiny. This class broadcasts the table only if its measured size
    is within `spark.tallyweir.broadcastBytes`. Otherwise it uses a shuffle join and salts the hot keys.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], stored: bool = False):
        """Set `stored` to skip materialization when the table is a plain scan that is cheap to read twice."""
        self.keys = list(keys)
        self.rows = table if stored else materialize(table)
        broadcast_threshold = int(
            table.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        overhead = _ROW_BYTES + _FIELD_BYTES * len(table.columns)
        row_bytes = octet_length(struct(*table.columns).cast("string")) + overhead
        self.fits_in_memory = (
            self.rows.agg(F.sum(row_bytes)).first()[0] or 0
        ) <= broadcast_threshold

    def join(
        self, df: DataFrame, how: str = "left", unique_keys: bool = False
    ) -> DataFrame:
        """Join `df` to this table; `how` must be left, inner, left_semi or left_anti.

        Set `unique_keys` to skip hot key detection when the join keys are unique in `df`.
        """
        if how not in ("left", "inner", "left_semi", "left_anti"):
            raise ValueError(f"A lookup cannot be a {how} join")
        if self.fits_in_memory:
            return df.join(broadcast(self.rows), self.keys, how)
        # Hot keys are identified by hash, so the join key types must match on both sides.
        key_types_match = all(
            dict(df.dtypes)[key] == dict(self.rows.dtypes)[key] for key in self.keys
        )
        salt_counts = (
            compute_salt_counts(df, self.keys)
            if key_types_match and not unique_keys
            else None
        )
        # Force a sort-merge join: Spark would otherwise broadcast a large table whose files compress well.
        return salted_join(df, self.rows.hint("merge"), self.keys, salt_counts, how)


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `table` through a single-use `LookupTable`."""
    return LookupTable(table, keys).join(df, how)
