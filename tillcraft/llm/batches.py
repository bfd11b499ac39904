"""Column-wise Python steps over Arrow batches, and tables written between jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcraft.config import fresh_location


# Rows that are computed at once, to keep the memory of one step small.
AT_ONCE = 500


def with_columns(df: DataFrame, adds: str, reads: list[str],
                 compute: Callable[..., list[pa.Array]]) -> DataFrame:
    """``df`` with the columns of the DDL string ``adds``, computed batch by batch.

    ``compute`` gets one Arrow array for each column in ``reads`` and returns one
    for each added column.  Other columns pass through; an input column that has
    the name of an added one, in upper or lower case, is replaced.
    """
    added = StructType.fromDDL(adds)
    replaced = {name.lower() for name in added.names}
    kept = [f for f in df.schema.fields if f.name.lower() not in replaced]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(start, AT_ONCE) for b in batches for start in range(0, len(b), AT_ONCE)):
            new = compute(*(batch.column(name) for name in reads))
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + new,
                                             names=[f.name for f in kept] + added.names)

    return df.mapInArrow(run, StructType(kept + added.fields))


def apart(df: DataFrame, reads: list[str], operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``df`` with the columns that ``operator`` adds, whatever other columns are called.

    The operator sees the columns ``reads`` under their names and the others under
    names that clash with none of its own.  A column of ``df`` that has the name of an
    added one, in upper or lower case, is replaced.
    """
    hidden = {name: f"other_column_{number}" for number, name in enumerate(df.columns) if name not in reads}
    result = operator(df.withColumnsRenamed(hidden))
    added = [name for name in result.columns if name not in reads and name not in hidden.values()]
    replaced = {name.lower() for name in added}
    return result.select(*(F.col(hidden.get(name, name)).alias(name) for name in df.columns if name.lower() not in replaced),
                         *added)


def texts_of(column: pa.Array) -> Iterator[str]:
    """The texts of a string column one at a time; null is the empty text."""
    for value in column:
        yield value.as_py() or ""


# Spark's setting to delete a job's shuffle files as soon as it has finished.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, purpose: str, release: bool = False) -> DataFrame:
    """``df`` written to a new table in the shared scratch folder and read back.

    Several later steps can then use it without computing it again, and losing an
    executor costs none of it.  With ``release``, the shuffle files that writing took
    are deleted at once; ``df`` itself should not be used again then.
    """
    spark, location = df.sparkSession, fresh_location(df.sparkSession, purpose)
    before = spark.conf.get(RELEASE_SHUFFLES, "false")
    spark.conf.set(RELEASE_SHUFFLES, "true" if release else before)
    try:
        df.write.parquet(location)
    finally:
        spark.conf.set(RELEASE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(location)


def document_order(doc_id: str = "doc_id"):
    """Position of a document in the order "smaller id first"; a null id comes last."""
    return F.coalesce(F.col(doc_id).cast("bigint"), F.lit((1 << 63) - 1))
