"""Upkeep of silver and gold sales after a change of bronze, without rebuilding them.

Only what a change touches is computed again: the duplicate keys of the bronze rows
that came or went, and the gold groups of the silver rows that came or went.  The
result equals a full rebuild from the current bronze.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, functions as F

from tillcraft.config import fresh_location
from tillcraft.operators.clean import SALES_DUPLICATE_KEY, filter_valid_sales
from tillcraft.plans import gold
from tillcraft.plans.silver_sales import build_silver_sales
from tillcraft.schemas import TABLE_KEYS
from tillcraft.sources.store import LayerStore

MONTHLY = TABLE_KEYS["gold_sales_by_month"]


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the scratch folder: later writes do not change it."""
    path = fresh_location(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _with_month(silver_sales: DataFrame) -> DataFrame:
    return silver_sales.withColumns({"year": F.year("sale_date"), "month": F.month("sale_date")})


def _silver_form(rows: DataFrame, at: datetime) -> DataFrame:
    return build_silver_sales(rows).withColumns({"id": F.col("source_id"), "transformed_at": F.lit(at).cast("timestamp_ntz")})


def refresh_groups(store: LayerStore, table: str, touched: DataFrame, at: datetime) -> int:
    """Measure the gold groups that rows of ``touched`` (silver sales) belong to again.

    Other groups keep their rows and times; a group without silver rows goes.
    """
    key, build = TABLE_KEYS[table], {"gold_sales_by_month": gold.sales_by_month, "gold_sales_by_product": gold.sales_by_product}[table]
    groups = _with_month(touched).select(*key).distinct()
    members = _with_month(store.table("silver_sales")).join(groups, key, "left_semi")
    fresh = build(members).withColumn("aggregated_at", F.lit(at).cast("timestamp_ntz"))
    others = store.table(table).drop("id").join(groups, key, "left_anti")
    return store.replace(table, others.unionByName(fresh).withColumn("id", F.monotonically_increasing_id()))


def add_part(store: LayerStore, part: str, at: datetime) -> int:
    """Add the clean rows of one newly appended part of bronze sales to silver, as a part of the same name.

    New rows have larger ids than all others, so a row whose duplicate key is known
    already is a repeat.  Only bronze rows with the new keys are looked at, and of
    those only the key columns.  Repeating the call changes nothing.
    """
    bronze = filter_valid_sales(store.rows("sales"))
    added = bronze.where(F.col("part") == part)
    keys = added.select(*SALES_DUPLICATE_KEY).distinct()
    span = added.agg(F.min("sale_date"), F.max("sale_date")).first()
    earlier = bronze.where((F.col("part") != part) & F.col("sale_date").between(*map(F.lit, span)))
    known = earlier.select(*SALES_DUPLICATE_KEY).join(keys, SALES_DUPLICATE_KEY, "left_semi").distinct()
    return store.append("silver_sales", _silver_form(added.join(known, SALES_DUPLICATE_KEY, "left_anti"), at), part)


def withdraw_files(store: LayerStore, files: DataFrame, at: datetime) -> DataFrame:
    """Take the bronze sales rows that loads of ``files`` (file_name) appended back out, and correct silver.

    A duplicate that silver had left out takes the place of a withdrawn row.  Returns
    the silver rows that went or came: the gold groups to refresh.
    """
    origins = files.select(F.col("file_name").alias("origin")).distinct()
    bronze = store.rows("sales")
    gone = _stored(bronze.join(origins, "origin", "left_semi").select("id", *SALES_DUPLICATE_KEY), "withdrawn")
    store.replace("sales", bronze.join(origins, "origin", "left_anti"))

    ids = gone.select(F.col("id").alias("source_id"))
    silver = store.rows("silver_sales")
    removed = _stored(silver.join(ids, "source_id", "left_semi"), "withdrawn-silver")
    open_keys = gone.join(removed.select(F.col("source_id").alias("id")), "id", "left_semi").select(*SALES_DUPLICATE_KEY)
    bronze = store.rows("sales")
    heirs = _silver_form(bronze.join(open_keys, SALES_DUPLICATE_KEY, "left_semi"), at)
    heirs = _stored(heirs.join(bronze.select("id", "part"), "id"), "heirs")
    kept = silver.join(ids, "source_id", "left_anti")
    store.replace("silver_sales", kept.unionByName(heirs, allowMissingColumns=True))
    return removed.select(*heirs.columns).unionByName(heirs)


def monthly_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Monthly sales groups that are new, restated or removed between two states of the gold table."""
    measures = {"revenue": "total_revenue", "quantity": "total_quantity", "transactions": "num_transactions"}
    sides = [state.select(*MONTHLY, F.struct(*gold.SALES_MEASURES).alias(name)) for state, name in ((before, "old"), (after, "new"))]
    both = sides[0].join(sides[1], MONTHLY, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "removed").otherwise("restated")
    return both.select(*MONTHLY, change.alias("change"), *[F.col(f"{side}.{column}").alias(f"{side}_{name}")
                                                           for side in ("old", "new") for name, column in measures.items()])
