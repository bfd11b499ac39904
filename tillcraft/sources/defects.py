"""Every defect of landed files, with its place and value, for the sender to mend.

The readers of ``csv_files`` and ``feedback_json`` reject a file at its first defect;
here the same rules are applied to every cell and record.  A file has defects exactly
when its reader rejects it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tillcraft.sources import csv_files, feedback_json
from tillcraft.sources.routing import file_kind, files_of_kind

COLUMNS = ["file_name", "place", "field", "reason", "value"]


def _defect(field: str | Column | None, reason: str, value: Column | None = None) -> Column:
    field = F.lit(field) if field is None or isinstance(field, str) else field
    return F.struct(field.cast("string").alias("field"), F.lit(reason).alias("reason"),
                    (F.lit(None) if value is None else value).cast("string").alias("value"))


def _those(candidates: list[tuple[Column, Column]]) -> Column:
    """The defects whose condition holds, as an array."""
    return F.array_compact(F.array(*[F.when(F.coalesce(condition, F.lit(False)), defect) for condition, defect in candidates]))


def _listed(rows: DataFrame, place: Column, defects: Column) -> DataFrame:
    return rows.select("file_name", place.cast("int").alias("place"), F.explode(defects).alias("defect")).select(
        "file_name", "place", "defect.*")


def csv_defects(csv_lines: DataFrame, kind: str) -> DataFrame:
    """Defects of the CSV files of one kind: ``missing_column`` (in line 1), ``extra_fields``,
    ``bad_number`` and ``bad_date``.  Values of a line with extra fields are not judged."""
    columns, lines = csv_files.REQUIRED[kind], files_of_kind(csv_lines, kind)
    header = csv_files.split_fields(F.regexp_replace("line", r"\r$", ""))
    missing = _listed(lines.filter(F.col("line_no") == 1), F.lit(1),
                      _those([(~F.array_contains(header, c), _defect(c, "missing_column")) for c in columns]))
    bound = csv_files.bind(lines, columns)
    values = [] if kind != "sales" else [
        (F.col(c).isNotNull() & typed.isNull(), _defect(c, "bad_date" if c == "sale_date" else "bad_number", F.col(c)))
        for c, typed in csv_files.typed_cells().items()]
    found = F.when(F.col("_too_many"), F.array(_defect(None, "extra_fields")))
    return missing.unionByName(_listed(bound, F.col("line_no"), found.otherwise(_those(values)) if values else found))


def json_defects(files: DataFrame) -> DataFrame:
    """Defects of feedback files: ``not_an_array``, or for an element ``not_an_object``,
    ``missing_key`` and ``bad_date``.

    Elements are read as the text that they have in the file; their types tell an object
    from a string that looks like one.
    """
    body = F.col("body")
    parsed = (files.filter(file_kind(F.col("file_name")) == "feedback")
              .select("file_name", feedback_json.array_of(body, "array<string>").alias("texts"),
                      feedback_json.array_of(body, "array<variant>").alias("values")))
    whole = parsed.filter(F.col("texts").isNull()).select(
        "file_name", F.lit(None).cast("int").alias("place"), F.lit(None).cast("string").alias("field"),
        F.lit("not_an_array").alias("reason"), F.lit(None).cast("string").alias("value"))
    # A repeated key leaves ``values`` null; such elements are judged by their text alone.
    kind = F.schema_of_variant(F.try_element_at("values", F.col("at") + 1))
    elements = (parsed.select("file_name", "values", F.posexplode("texts").alias("at", "text"))
                .select("file_name", "at", F.when(F.coalesce(kind.startswith("OBJECT"), F.col("values").isNull()),
                                                  F.from_json("text", "map<string,string>", feedback_json.JSON_OPTIONS)).alias("record")))
    date = F.col("record")["feedback_date"]
    broken = _those([(~F.map_contains_key("record", F.lit(key)), _defect(key, "missing_key")) for key in feedback_json.FEEDBACK_KEYS]
                    + [(date.isNotNull() & ~feedback_json.valid_date(date), _defect("feedback_date", "bad_date", date))])
    return whole.unionByName(_listed(elements, F.col("at") + 1, F.when(
        F.col("record").isNull(), F.array(_defect(None, "not_an_object"))).otherwise(broken)))


def file_defects(csv_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every defect of every routed file: file_name, place (line or array position), field, reason and value."""
    return (csv_defects(csv_lines, "sales").unionByName(csv_defects(csv_lines, "campaign_product"))
            .unionByName(json_defects(files)).select(*COLUMNS))


def verdicts(defects: DataFrame) -> DataFrame:
    """One row for each defective file: file_name, kind, accepted (false) and its first defect as the reason."""
    text = F.concat_ws(" ", F.col("d.reason"), F.concat(F.lit("in "), "d.field"), F.concat(F.lit("at "), "d.place"),
                       F.concat(F.lit("value "), "d.value"))
    return (defects.groupBy("file_name").agg(F.min(F.struct("place", "field", "reason", "value")).alias("d"))
            .select("file_name", file_kind(F.col("file_name")).alias("kind"), F.lit(False).alias("accepted"), text.alias("reason")))
