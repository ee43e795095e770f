"""Document keys, and helpers for dropping or replicating rows by key.

`doc_id` may be null or duplicated, so a document is identified by its ID together with its text.
Operators work on narrow rows that carry only this key. The caller's other columns are packed into
a single struct to avoid column name collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from tallyweir.operators.lookup import LookupTable
from tallyweir.operators.numbering import with_group_positions


def document_key(*columns: str) -> Column:
    """Build the `doc` key from the ID, a text hash and any extra `columns`. The struct makes joins null-safe."""
    key_fields = [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]
    return struct(*key_fields, *columns).alias("doc")


KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def drop_documents(docs: DataFrame, key: Column, keys_to_drop: DataFrame) -> DataFrame:
    """Drop rows of `docs` whose `key` appears in the `doc` column of the materialized table `keys_to_drop`."""
    keyed_rows = docs.select(key, struct("*").alias("row"))
    return (
        LookupTable(keys_to_drop.select("doc").distinct(), ["doc"])
        .join(keyed_rows, "left_anti")
        .select("row.*")
    )


def replicate_documents(docs: DataFrame, key: Column, quotas: DataFrame) -> DataFrame:
    """Replicate documents according to the materialized table `quotas`, dropping those it does not list.

    `quotas` has one row per `doc`, with `n_rows` (the number of input rows with that key) and `copies`
    (the number of output rows). Copies are distributed evenly across rows with the same key.
    """
    keyed_rows = docs.select(key, struct("*").alias("row"))
    positive_quotas = quotas.filter(col("copies") > 0).select("doc", "n_rows", "copies")
    unique_quotas = positive_quotas.filter(col("n_rows") == 1)
    duplicate_quotas = positive_quotas.filter(col("n_rows") > 1)
    with_copies = (
        LookupTable(unique_quotas.drop("n_rows"), ["doc"], stored=True)
        .join(keyed_rows, "inner")
        .select("row", "copies")
    )
    if not duplicate_quotas.isEmpty():
        duplicates = LookupTable(duplicate_quotas, ["doc"], stored=True).join(
            keyed_rows, "inner"
        )
        duplicates = duplicates.withColumn(
            "variant", xxhash64(col("row").cast("string"))
        )
        copies_per_row = expr("copies div n_rows") + (
            col("position") < col("copies") % col("n_rows")
        ).cast("int")
        with_copies = with_copies.union(
            with_group_positions(duplicates, ["doc"], ["variant"]).select(
                "row", copies_per_row
            )
        )
    return with_copies.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")
