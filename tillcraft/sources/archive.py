"""Archive accepted pushed feedback as one JSON array file per receipt day.

Rows are shuffled by day and sorted within the day, then written as text
lines partitioned by day: ``[``, one object per line with a trailing comma on
all but the last, ``]``.  Each day is streamed by one writer task without
being collected in memory, and every run writes into a new folder, so no
existing file is overwritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

RECORD_KEYS = ["username", "feedback_date", "campaign_id", "comment"]


def archive_feedback(records: DataFrame, path: str) -> DataFrame:
    """Write records (with received_at, post_id, position) under ``path``; return
    (archive_date, record_count) per written file."""
    day = F.to_date("received_at")
    obj = F.to_json(F.struct(F.col("username"), F.date_format("feedback_date", "yyyy-MM-dd").alias("feedback_date"),
                             F.col("campaign_id"), F.col("comment")), {"ignoreNullFields": "false"})
    rows = records.select(day.alias("archive_date"), "received_at", "post_id", "position", obj.alias("_obj"))
    order = Window.partitionBy("archive_date").orderBy("received_at", "post_id", "position")
    body = rows.select("archive_date", F.lit(1).alias("_part"), "received_at", "post_id", "position",
                       F.when(F.lead("_obj").over(order).isNull(), F.col("_obj"))
                       .otherwise(F.concat("_obj", F.lit(","))).alias("value"))
    days = rows.select("archive_date").distinct()
    brackets = (days.select("archive_date", F.lit(0).alias("_part"), F.lit(None).cast("timestamp").alias("received_at"),
                            F.lit(None).cast("bigint").alias("post_id"), F.lit(None).cast("int").alias("position"),
                            F.lit("[").alias("value"))
                .unionByName(days.select("archive_date", F.lit(2).alias("_part"),
                                         F.lit(None).cast("timestamp").alias("received_at"),
                                         F.lit(None).cast("bigint").alias("post_id"),
                                         F.lit(None).cast("int").alias("position"), F.lit("]").alias("value"))))
    lines = (body.unionByName(brackets)
             .repartition("archive_date")
             .sortWithinPartitions("archive_date", "_part", "received_at", "post_id", "position"))
    lines.select("archive_date", "value").write.partitionBy("archive_date").text(path)
    return rows.groupBy("archive_date").agg(F.count(F.lit(1)).alias("record_count"))


def file_basename(path: Column) -> Column:
    """The file name of a path, for logs and reports."""
    return F.substring_index(path, "/", -1)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archive files as (file_name, landed_at, body) rows, ready for the file reader."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select(F.col("_metadata.file_path").alias("file_name"),
                        F.col("_metadata.file_modification_time").alias("landed_at"),
                        F.col("value").alias("body"))
