"""Apply change logs to table snapshots and detect changed items between runs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecontext.operators.frames import latest_per_key

# Metadata columns that a change log adds to the table schema. The first two order the revisions.
REVISION_ORDER = ("changed_at", "revision_id")
REVISION_COLUMNS = (*REVISION_ORDER, "deleted")


def is_missing_key(key_columns: Sequence[str]) -> Column:
    """Return a predicate that is true if any of a revision's key columns is null."""
    return reduce(
        lambda left, right: left | right, [F.col(name).isNull() for name in key_columns]
    )


def apply_revisions(
    snapshot_df: DataFrame, revisions_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Apply the latest upsert or delete per key to a snapshot, adding the applied `revision_id`."""
    latest_df = latest_per_key(
        revisions_df.filter(~is_missing_key(key_columns)), key_columns, REVISION_ORDER
    )
    unchanged_df = snapshot_df.join(
        revisions_df.select(*key_columns).distinct(), list(key_columns), "left_anti"
    )
    upserts_df = latest_df.filter(~F.col("deleted")).select(
        *snapshot_df.columns, "revision_id"
    )
    return unchanged_df.unionByName(upserts_df, allowMissingColumns=True)


def compare_items(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each item's `id`, `pg_table`, sizes and `change`: added, stale, changed or unchanged.

    Texts are compared by SHA-256 digest to avoid shuffling them in the join.
    """

    def compute_digests(items_df: DataFrame, prefix: str) -> DataFrame:
        return items_df.select(
            "id",
            "pg_table",
            F.unhex(F.sha2("text", 256)).alias(f"{prefix}_digest"),
            F.octet_length("text").cast("bigint").alias(f"{prefix}_bytes"),
        )

    old_digest = F.col("old_digest")
    new_digest = F.col("new_digest")
    change_type = (
        F.when(old_digest.isNull(), "added")
        .when(new_digest.isNull(), "stale")
        .when(old_digest == new_digest, "unchanged")
        .otherwise("changed")
    )
    joined_df = compute_digests(old_df, "old").join(
        compute_digests(new_df, "new"), ["id", "pg_table"], "full"
    )
    return joined_df.select(
        "id", "pg_table", change_type.alias("change"), "old_bytes", "new_bytes"
    )


def select_items_to_send(new_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the items in `new_df` that `compare_items` classified as added or changed."""
    return new_df.join(
        changes_df.filter(F.col("change").isin("added", "changed")), "id", "left_semi"
    )
