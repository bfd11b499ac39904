"""Keyed writes as pure functions ``(target, incoming) -> DataFrame``.

Every merge is a join plus grouped aggregates: first-or-last-per-key picks use
``min``/``max`` of a struct led by the arrival order, which Spark combines
partially before the shuffle, so a key holding a large share of the rows never
lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillcraft import schemas


def _complete(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def max_id(target: DataFrame, id_col: str = "id") -> int:
    """Largest id in the target, 0 when empty (a one-row aggregate)."""
    value = target.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def assign_ids(rows: DataFrame, group_col: str, position_col: str, start_after: int,
               out: str = "id", spans: DataFrame | None = None) -> DataFrame:
    """Unique ids above ``start_after``, strictly increasing in (group, position) order.

    Each group (a landed file) gets a block as wide as its largest position,
    placed after the blocks of all earlier groups; a row's id is its block
    start plus its position.  Only the per-group spans (one row per file) are
    numbered in order, so the rows themselves are never globally sorted and the
    result does not depend on partitioning.  Gaps are allowed.  ``spans``
    (group, span) may be passed when an earlier aggregate already has them.
    """
    if spans is None:
        spans = rows.groupBy(group_col).agg(F.max(position_col).cast("long").alias("_span"))
    else:
        spans = spans.select(group_col, F.col("span").cast("long").alias("_span"))
    before = Window.orderBy(group_col).rowsBetween(Window.unboundedPreceding, -1)
    starts = spans.select(group_col, F.coalesce(F.sum("_span").over(before), F.lit(0)).alias("_start"))
    return (rows.join(starts, group_col, "left")
            .withColumn(out, F.lit(start_after) + F.col("_start") + F.col(position_col).cast("long"))
            .drop("_start"))


def insert_new(target: DataFrame, incoming: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Incoming rows to insert when the first write per key wins.

    A row is inserted when its key is complete, not in the target, and it is
    the earliest incoming row of its key (by ``order``); a row with a null key
    part never matches anything and is always inserted.
    """
    complete = _complete(keys)
    rest = [c for c in incoming.columns if c not in keys and c not in order]
    firsts = (incoming.filter(complete).groupBy(*keys)
              .agg(F.min(F.struct(*order, *rest)).alias("_first"))
              .select(*keys, "_first.*"))
    existing = target.filter(complete).select(*keys)
    new = firsts.join(existing, keys, "left_anti")
    return new.select(*incoming.columns).unionByName(incoming.filter(~complete))


def upsert_last_wins(target: DataFrame, incoming: DataFrame, keys: list[str], order: list[str],
                     values: list[str], id_col: str = "id", carry: tuple[str, ...] = ()) -> DataFrame:
    """Merge incoming records into the target by key, the last value winning.

    Records with a complete key collapse per key: the last record's ``values``
    win (null included), the first record's ``order`` columns identify a new
    row.  Output: every resulting row with ``origin_id`` (target id or null),
    the first record's order columns (null for target rows), keys, values,
    ``action`` ('kept', 'updated' or 'inserted') and the target's columns ``carry``,
    which no merge changes (null for inserted rows).
    """
    complete = _complete(keys)
    collapsed = (incoming.filter(complete).groupBy(*keys)
                 .agg(F.max(F.struct(*order, *values)).alias("_last"),
                      F.min(F.struct(*order)).alias("_first"))
                 .select(*keys, *[F.col(f"_last.{v}").alias(f"_new_{v}") for v in values],
                         *[F.col(f"_first.{o}").alias(f"_first_{o}") for o in order],
                         F.lit(True).alias("_incoming")))
    tgt = target.select(F.col(id_col).alias("origin_id"), *keys, *values, *carry, F.lit(True).alias("_target"))
    merged = tgt.join(collapsed, keys, "full")
    in_target, in_batch = F.col("_target").isNotNull(), F.col("_incoming").isNotNull()
    action = F.when(in_target & in_batch, "updated").when(in_target, "kept").otherwise("inserted")
    out = merged.select(
        "origin_id",
        *[F.when(~in_target, F.col(f"_first_{o}")).alias(f"first_{o}") for o in order],
        *keys,
        *[F.when(in_batch, F.col(f"_new_{v}")).otherwise(F.col(v)).alias(v) for v in values],
        action.alias("action"), *carry)
    loose = incoming.filter(~complete).select(
        F.lit(None).cast("bigint").alias("origin_id"),
        *[F.col(o).alias(f"first_{o}") for o in order], *keys, *values,
        F.lit("inserted").alias("action"), *[F.lit(None).cast(target.schema[c].dataType).alias(c) for c in carry])
    return out.unionByName(loose)


def upsert_replace(target: DataFrame, incoming: DataFrame, keys: list[str],
                   null_safe: bool = False, reset: dict | None = None) -> DataFrame:
    """Merge a batch into a table by key, replacing values and never deleting.

    A matched row takes every incoming value (columns in ``reset`` are set to
    the given literal instead), an unmatched incoming row is inserted, an
    unmatched target row is kept.  ``null_safe`` makes null key parts equal.
    Adds ``action``: 'kept', 'updated' or 'inserted'.
    """
    reset = reset or {}
    values = [c for c in target.columns if c not in keys]
    t = target.select(*[F.col(k).alias(f"_tk_{k}") for k in keys], *[F.col(v).alias(f"_t_{v}") for v in values],
                      F.lit(True).alias("_target"))
    i = incoming.select(*[F.col(k).alias(f"_ik_{k}") for k in keys],
                        *[F.col(v).alias(f"_i_{v}") for v in values if v in incoming.columns],
                        F.lit(True).alias("_incoming"))
    cond = reduce(lambda a, b: a & b, [
        (F.col(f"_tk_{k}").eqNullSafe(F.col(f"_ik_{k}")) if null_safe else F.col(f"_tk_{k}") == F.col(f"_ik_{k}"))
        for k in keys])
    merged = t.join(i, cond, "full")
    in_target, in_batch = F.col("_target").isNotNull(), F.col("_incoming").isNotNull()
    cols = [F.when(in_batch, F.col(f"_ik_{k}")).otherwise(F.col(f"_tk_{k}")).alias(k) for k in keys]
    for v in values:
        if v in reset:
            new = F.lit(reset[v]).cast(target.schema[v].dataType)
        elif v in incoming.columns:
            new = F.col(f"_i_{v}")
        else:
            new = F.lit(None).cast(target.schema[v].dataType)
        cols.append(F.when(in_batch, new).otherwise(F.col(f"_t_{v}")).alias(v))
    action = F.when(in_target & in_batch, "updated").when(in_target, "kept").otherwise("inserted")
    return merged.select(*cols, action.alias("action"))


def update_where(target: DataFrame, updates: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Set ``columns`` from ``updates`` on the target rows whose key appears there;
    every other row is unchanged and no row is added."""
    u = updates.select(key, *[F.col(c).alias(f"_u_{c}") for c in columns], F.lit(True).alias("_hit"))
    joined = target.join(u, key, "left")
    return joined.select(*[F.when(F.col("_hit"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c)
                           if c in columns else F.col(c) for c in target.columns])


def constraint_violations(df: DataFrame, table: str, not_null: list[str], unique: list[str] | None,
                          null_safe_unique: bool = False) -> DataFrame:
    """(table_name, rule, violations) for NOT NULL columns and one UNIQUE key.

    Unique violations count the rows beyond the first per repeated key; with
    SQL semantics a key with a null part never repeats, unless ``null_safe_unique``.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in not_null])
    rows = counts.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(f"not_null:{c}").alias("rule"),
                 F.col(f"`not_null:{c}`").alias("violations")) for c in not_null])).alias("r")).select("r.*")
    if unique:
        keyed = df if null_safe_unique else df.filter(_complete(unique))
        dupes = (keyed.groupBy(*unique).agg(F.count(F.lit(1)).alias("_n"))
                 .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("violations"))
                 .select(F.lit(table).alias("table_name"), F.lit("unique").alias("rule"), "violations"))
        rows = rows.unionByName(dupes)
    return rows


def table_violations(df: DataFrame, table: str) -> DataFrame:
    """Violations of a silver or gold table's NOT NULL and UNIQUE rules among its candidate rows."""
    return constraint_violations(df, table, schemas.NOT_NULL[table], schemas.TABLE_KEYS[table],
                                 null_safe_unique=table in schemas.NULLS_EQUAL)
