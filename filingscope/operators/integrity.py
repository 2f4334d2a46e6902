"""Key and reference rules of the dimension tables, as whole-table operators.

A relational database checks these row by row on insert.  Here each rule is a
join or an aggregate over the whole table that returns the kept rows and the
rejected rows (with a ``reason``), so a load can publish one and report the
other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_KEY = "null_key"
MISSING_PARENT = "missing_parent"
DUPLICATE_KEY = "duplicate_key"


def _any_null(keys: list[str]):
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def flag_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``reason`` = ``null_key`` where a key part is NULL (else NULL)."""
    return df.withColumn("reason", F.when(_any_null(keys), F.lit(NULL_KEY)))


def flag_missing_parent(df: DataFrame, parent: DataFrame, child_key: str,
                        parent_key: str | None = None, nullable: bool = True) -> DataFrame:
    """Set ``reason`` = ``missing_parent`` on rows not yet rejected whose
    reference has no parent row.  A NULL reference passes when ``nullable``.

    The parent side is reduced to its distinct keys before the join.
    """
    parent_key = parent_key or child_key
    marker = parent.select(F.col(parent_key).alias("__parent")).distinct() \
        .withColumn("__found", F.lit(True))
    joined = df.join(marker, F.col(child_key) == F.col("__parent"), "left")
    missing = F.col("__found").isNull()
    if nullable:
        missing = missing & F.col(child_key).isNotNull()
    return joined.withColumn(
        "reason", F.coalesce(F.col("reason"), F.when(missing, F.lit(MISSING_PARENT)))
    ).drop("__parent", "__found")


def flag_duplicate_keys(df: DataFrame, keys: list[str], order_by: str = "line_no") -> DataFrame:
    """Set ``reason`` = ``duplicate_key`` on rows not yet rejected that an
    earlier row (smaller ``order_by``) with the same key outranks.

    The first row per key comes from a two-phase ``min`` aggregate joined
    back, so a key with very many copies is reduced map-side instead of being
    sorted in one task (as a window would).
    """
    first = (df.where(F.col("reason").isNull()).groupBy(*keys)
             .agg(F.min(order_by).alias("__first")))
    joined = df.join(first, keys, "left")
    later = F.col("reason").isNull() & (F.col(order_by) != F.col("__first"))
    return joined.withColumn(
        "reason", F.coalesce(F.col("reason"), F.when(later, F.lit(DUPLICATE_KEY)))
    ).drop("__first")


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept rows without ``reason``, rejected rows with it)."""
    return (checked.where(F.col("reason").isNull()).drop("reason"),
            checked.where(F.col("reason").isNotNull()))


def keep_referenced(df: DataFrame, parent: DataFrame, child_key: str,
                    parent_key: str | None = None, nullable: bool = True) -> DataFrame:
    """Rows whose reference has a parent row (or is NULL, when ``nullable``)."""
    parent_key = parent_key or child_key
    marker = parent.select(F.col(parent_key).alias("__parent")).distinct() \
        .withColumn("__found", F.lit(True))
    joined = df.join(marker, F.col(child_key) == F.col("__parent"), "left")
    ok = F.col("__found").isNotNull()
    if nullable:
        ok = ok | F.col(child_key).isNull()
    return joined.where(ok).drop("__parent", "__found")


def first_per_key(df: DataFrame, keys: list[str], order_by: str = "line_no") -> DataFrame:
    """One row per non-NULL key: the one with the smallest ``order_by``.

    A single two-phase ``min_by`` aggregate: each task keeps one candidate per
    key before the shuffle, so a key with very many copies costs no more than
    one with a single row, and no join back to the input is needed.
    """
    cols = df.columns
    valid = df.where(~_any_null(keys))
    return (valid.groupBy(*keys)
            .agg(F.min_by(F.struct(*cols), F.col(order_by)).alias("__row"))
            .select(*[F.col(f"__row.{c}").alias(c) for c in cols]))


def enforce_primary_key(df: DataFrame, keys: list[str], order_by: str = "line_no",
                        ) -> tuple[DataFrame, DataFrame]:
    """Make ``keys`` unique and non-NULL; the row with the smallest ``order_by`` wins.

    Returns ``(kept, rejected)``; rejected rows carry ``reason``.
    """
    return split_checked(flag_duplicate_keys(flag_null_keys(df, keys), keys, order_by))


def enforce_foreign_key(child: DataFrame, parent: DataFrame, child_key: str,
                        parent_key: str | None = None, nullable: bool = True,
                        ) -> tuple[DataFrame, DataFrame]:
    """Require a parent row for every non-NULL reference.

    A NULL reference is allowed when ``nullable`` (and rejected otherwise).
    Returns ``(kept, rejected)``; rejected rows carry ``reason``.
    """
    flagged = child.withColumn("reason", F.lit(None).cast("string"))
    if not nullable:
        flagged = flagged.withColumn(
            "reason", F.when(F.col(child_key).isNull(), F.lit(MISSING_PARENT)))
    return split_checked(flag_missing_parent(flagged, parent, child_key, parent_key, nullable))


def cascade_delete(parent: DataFrame, child: DataFrame, parent_key: str,
                   deleted_keys: DataFrame, child_key: str | None = None,
                   ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Delete parent rows whose key is in ``deleted_keys`` and the children that
    reference them.

    Returns ``(parent_remaining, parent_deleted, child_remaining, child_deleted)``.
    Children with a NULL reference always remain.  Chain calls to go down
    further levels (industry -> company -> filing).
    """
    child_key = child_key or parent_key
    keys = deleted_keys.select(F.col(parent_key).alias("__k")).distinct()
    p_cond = F.col(parent_key) == F.col("__k")
    parent_deleted = parent.join(keys, p_cond, "left_semi")
    parent_remaining = parent.join(keys, p_cond, "left_anti")
    gone = parent_deleted.select(F.col(parent_key).alias("__k")).distinct()
    c_cond = F.col(child_key) == F.col("__k")
    child_deleted = child.join(gone, c_cond, "left_semi")
    child_remaining = child.join(gone, c_cond, "left_anti")
    return parent_remaining, parent_deleted, child_remaining, child_deleted


class KeyCollision(ValueError):
    """A key mapping would make two rows share a key."""


def remap_key(df: DataFrame, key: str, mapping: DataFrame) -> DataFrame:
    """Replace ``key`` by ``mapping.new`` where ``mapping.old`` matches; else keep it."""
    m = mapping.select(F.col("old").alias("__old"), F.col("new").alias("__new"))
    out = df.join(m, F.col(key) == F.col("__old"), "left")
    return out.withColumn(key, F.coalesce(F.col("__new"), F.col(key))).drop("__old", "__new")


def cascade_update(parent: DataFrame, child: DataFrame, key: str, mapping: DataFrame,
                   child_key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Change parent keys by ``mapping(old, new)`` and carry each change to the
    children that reference them.

    A mapping that lists an old key twice, or that would make two parent rows
    share a key, is refused whole with ``KeyCollision``.  The check runs one
    small aggregate job; nothing is changed when it fails.
    """
    child_key = child_key or key
    if mapping.groupBy("old").count().where("count > 1").limit(1).count():
        raise KeyCollision("the mapping lists an old key more than once")
    new_parent = remap_key(parent, key, mapping)
    if new_parent.groupBy(key).count().where("count > 1").limit(1).count():
        raise KeyCollision("the mapping makes two rows share a key")
    return new_parent, remap_key(child, child_key, mapping)
