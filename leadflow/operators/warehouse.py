"""Keyed upsert of leads into the Leads target, with dense new ids.

The target is matched on its lower-cased email, so keys compare as a
case-insensitive collation would, while the stored spelling is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadflow.schemas import LOADED_COLUMNS, TARGET_COLUMNS
from leadflow.session import materialize


# Column in which bucketed leads store their match key.
STORED_KEY = "match_key"


def match_key(column: str = "Email") -> Column:
    """The text the target's unique key compares: the lower-cased email."""
    return F.lower(F.col(column))


def row_key(leads: DataFrame, key: str = "Email") -> Column:
    """The match key of ``leads``, as stored if it is: only then does Spark see that the rows are bucketed by it."""
    return F.col(STORED_KEY) if STORED_KEY in leads.columns else match_key(key)


def dense_rank_by_key(df: DataFrame, key: str) -> DataFrame:
    """Rank the distinct values of ``key`` 1..n in ascending code-point order.

    A global ``row_number()`` would run in one task. Instead the values are
    range-partitioned and sorted by Spark, each row's position inside its
    sorted partition is read off ``monotonically_increasing_id``, and the
    partition sizes (one row per partition, a bounded broadcast) give each
    partition's offset. The tagged rows are written to the shared folder
    first, so the range bounds and positions are computed exactly once and
    survive executor loss. The result does not depend on the
    number of partitions.
    """
    ordered = df.select(key).distinct().orderBy(F.asc(key))
    tagged = materialize(
        ordered.select(
            key,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mid"),
        ),
        "ranked-keys",
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return tagged.join(F.broadcast(offsets), "_part").select(
        key, (F.col("_offset") + position + F.lit(1)).cast("bigint").alias("rank")
    )


def max_lead_id(target: DataFrame) -> int:
    """The largest ``LeadID`` of the target, 0 when it is empty."""
    value = target.agg(F.max("LeadID")).first()[0]
    return int(value or 0)


def new_keys(batch: DataFrame, target: DataFrame, key: str = "Email") -> DataFrame:
    """Batch keys with no target row of the same lower-cased key (repeats
    are kept; the ranking takes distinct values)."""
    known = target.select(row_key(target, key).alias("_k"))
    return batch.select(F.col(key), row_key(batch, key).alias("_k")).join(known, "_k", "left_anti").select(key)


def assign_lead_ids(batch: DataFrame, target: DataFrame, key: str = "Email", base: int | None = None) -> DataFrame:
    """A ``LeadID`` for each new key: the target's maximum plus the key's rank
    among new keys, so ids are dense, never reuse a target id and do not
    depend on partitioning or run order."""
    start = max_lead_id(target) if base is None else base
    ranks = dense_rank_by_key(new_keys(batch, target, key), key)
    return ranks.select(key, (F.lit(start) + F.col("rank")).cast("bigint").alias("LeadID"))


def _with_new_ids(batch: DataFrame, new_ids: DataFrame, key: str) -> DataFrame:
    """The batch keyed by its match key, with the new id of each new row.

    Both joins that follow use the match key, so the batch is shuffled once
    and the target join reuses that partitioning; a bucketed batch isn't shuffled.
    """
    ids = new_ids.select(match_key(key).alias("_k"), "LeadID")
    return batch.withColumn("_k", row_key(batch, key)).join(ids, "_k", "left")


def _changed(t: str, b: str, columns: list[str]) -> Column:
    diffs = [~F.col(f"{t}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in columns]
    result = diffs[0]
    for d in diffs[1:]:
        result = result | d
    return result


def merge_batch(
    target: DataFrame,
    batch: DataFrame,
    new_ids: DataFrame,
    key: str = "Email",
    loaded: list[str] | None = None,
    preserve: tuple[str, ...] = (),
    default_false: tuple[str, ...] = ("isSalesforce", "isSalesLT"),
) -> DataFrame:
    """The target after an upsert, with an ``_action`` column per row.

    Matched rows keep ``LeadID`` and the stored key spelling; every loaded
    column takes the batch value, NULL included, except the ``preserve``
    columns. Columns that are not loaded keep their stored value, and are NULL
    on insert. Unmatched target rows are unchanged and never deleted.
    Unmatched batch rows are inserted with their new id; NULL
    ``default_false`` flags of inserted rows are stored as false.
    ``_action`` is insert, update, unchanged (batch rows) or keep (target
    rows the batch does not touch). One full outer join; the target is
    shuffled once, or not at all if it is bucketed by a stored match key,
    which the result then has too.
    """
    loaded = list(loaded or LOADED_COLUMNS)
    t = target.select(row_key(target, key).alias("_k"), F.struct(*TARGET_COLUMNS).alias("t"))
    b = _with_new_ids(batch, new_ids, key).select("_k", F.struct(key, "LeadID", *loaded).alias("b"))
    joined = t.join(b, "_k", "full")
    stored_key = [F.col("_k").alias(STORED_KEY)] if STORED_KEY in target.columns else []
    in_t, in_b = F.col("t").isNotNull(), F.col("b").isNotNull()

    def value(c: str) -> Column:
        if c == "LeadID":
            return F.when(in_t, F.col("t.LeadID")).otherwise(F.col("b.LeadID"))
        if c == key:
            return F.when(in_t, F.col(f"t.{key}")).otherwise(F.col(f"b.{key}"))
        if c not in loaded:
            absent = F.lit(False) if c in default_false else F.lit(None)
            return F.when(in_t, F.col(f"t.{c}")).otherwise(absent)
        if c in preserve:
            return F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"b.{c}"))
        new = F.col(f"b.{c}")
        if c in default_false:
            new = F.when(in_t, new).otherwise(F.coalesce(new, F.lit(False)))
        return F.when(in_b, new).otherwise(F.col(f"t.{c}"))

    compared = [c for c in loaded if c not in preserve]
    action = (
        F.when(in_t & in_b, F.when(_changed("t", "b", compared), F.lit("update")).otherwise(F.lit("unchanged")))
        .when(in_b, F.lit("insert"))
        .otherwise(F.lit("keep"))
    )
    return joined.select(*[value(c).alias(c) for c in TARGET_COLUMNS], *stored_key, action.alias("_action"))


def affected_rows(action: Column) -> Column:
    """Rows a database reports per upserted row: 1 insert, 2 update, 0 unchanged."""
    return F.when(action == "insert", F.lit(1)).when(action == "update", F.lit(2)).otherwise(F.lit(0)).cast("bigint")


def changed_fields(
    target: DataFrame, batch: DataFrame, columns: list[str], key: str = "Email"
) -> DataFrame:
    """Per matched batch row, one row per column whose value the load would
    change (NULL-safe): the key, the stored id, the column, old and new value
    as text."""
    t = target.select(match_key(key).alias("_k"), F.struct("LeadID", *columns).alias("t"))
    b = batch.select(match_key(key).alias("_k"), F.struct(key, *columns).alias("b"))
    changes = F.filter(
        F.array(
            *[
                F.when(
                    ~F.col(f"t.{c}").eqNullSafe(F.col(f"b.{c}")),
                    F.struct(
                        F.lit(c).alias("column"),
                        F.col(f"t.{c}").cast("string").alias("old_value"),
                        F.col(f"b.{c}").cast("string").alias("new_value"),
                    ),
                )
                for c in columns
            ]
        ),
        lambda v: v.isNotNull(),
    )
    return b.join(t, "_k", "inner").select(
        F.col(f"b.{key}").alias(key), F.col("t.LeadID").alias("LeadID"), F.inline(changes)
    )


def upsert_preview(
    target: DataFrame, batch: DataFrame, new_ids: DataFrame, key: str = "Email", loaded: list[str] | None = None
) -> DataFrame:
    """Per batch row: insert, update or unchanged, with the id it will have."""
    loaded = list(loaded or LOADED_COLUMNS)
    t = target.select(match_key(key).alias("_k"), F.struct("LeadID", *loaded).alias("t"))
    b = _with_new_ids(batch, new_ids, key).select("_k", F.struct(key, "LeadID", *loaded).alias("b"))
    joined = b.join(t, "_k", "left")
    in_t = F.col("t").isNotNull()
    action = F.when(in_t, F.when(_changed("t", "b", loaded), F.lit("update")).otherwise(F.lit("unchanged"))).otherwise(
        F.lit("insert")
    )
    return joined.select(
        F.col(f"b.{key}").alias(key),
        action.alias("action"),
        F.when(in_t, F.col("t.LeadID")).otherwise(F.col("b.LeadID")).alias("LeadID"),
        affected_rows(action).alias("affected"),
    )
