"""Parse landed feedback JSON files and pushed feedback payloads.

Bodies are parsed with ``from_json`` into an array of string maps, which keeps
the difference between a missing key (rejected) and an explicit null.  A body
is checked whole: one bad record rejects the file or payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

REJECTION = "not an array of complete feedback records"
FEEDBACK_KEYS = ["username", "feedback_date", "campaign_id", "comment"]
RECORDS_SCHEMA = "array<map<string,string>>"
# Keeps the type of every value, so that a number is not taken for a text.
TYPED_RECORDS_SCHEMA = "array<map<string,variant>>"
# Strict JSON: no single-quoted strings.
JSON_OPTIONS = {"allowSingleQuotes": "false"}


def array_of(body: Column, schema: str) -> Column:
    """A body that is exactly one JSON array, read with ``schema``; null for anything else.

    The body is parsed as the only element of one more array, so a second array
    after the first is seen.
    """
    arrays = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{schema}>", JSON_OPTIONS)
    return F.when((F.size(arrays) == 1) & _ends_cleanly(body), arrays[0])


def _texts_of(records: Column) -> Column:
    """Records of typed values as maps of the four keys, null where a value is not a JSON string."""
    def text(value: Column) -> Column:
        return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
    return F.transform(records, lambda record: F.create_map(
        *[part for key in FEEDBACK_KEYS for part in (F.lit(key), text(record[key]))]))


def _ends_cleanly(body: Column) -> Column:
    """The text ends with the closing bracket of its root array (whitespace
    allowed), so trailing text after a complete array is rejected as a strict
    JSON parser would."""
    return body.rlike(r"\]\s*$")


def valid_date(value: Column) -> Column:
    """Whether a text is a date as yyyy-MM-dd."""
    return F.try_to_date(value, "yyyy-MM-dd").isNotNull()


def _complete(record: Column, allow_nulls: bool) -> Column:
    ok = F.lit(True)
    for key in FEEDBACK_KEYS:
        ok = ok & F.map_contains_key(record, key)
        if not allow_nulls:
            ok = ok & record[key].isNotNull()
    date = record["feedback_date"]
    ok = ok & (date.isNull() | valid_date(date)) if allow_nulls else ok & valid_date(date)
    return ok


def records_of(parsed: DataFrame, id_cols: list[str]) -> DataFrame:
    """One typed row per record of checked bodies (column ``_records``), 1-based positions."""
    return (parsed.select(*id_cols, F.posexplode("_records").alias("_pos", "_r"))
            .select(*id_cols, (F.col("_pos") + 1).cast("int").alias("position"),
                    F.col("_r")["username"].alias("username"),
                    F.try_to_date(F.col("_r")["feedback_date"], "yyyy-MM-dd").alias("feedback_date"),
                    F.col("_r")["campaign_id"].alias("campaign_id"),
                    F.col("_r")["comment"].alias("comment")))


def validate_feedback_files(files: DataFrame) -> DataFrame:
    """Each file with ``_records`` (parsed array) and ``accepted``.

    Accepted: a JSON array whose elements are all objects holding the four
    keys (null values allowed) with any non-null date a valid yyyy-MM-dd.
    """
    parsed = files.withColumn("_records", array_of(F.col("body"), RECORDS_SCHEMA))
    ok = F.coalesce(F.forall("_records", lambda r: F.coalesce(_complete(r, True), F.lit(False))), F.lit(False))
    return parsed.withColumn("accepted", ok)


def read_feedback_json(files: DataFrame) -> DataFrame:
    """Records of accepted files: file_name, 1-based position and the four values."""
    checked = validate_feedback_files(files).filter("accepted")
    return records_of(checked, ["file_name"])


def validate_payloads(posts: DataFrame) -> DataFrame:
    """Each payload with ``_records`` and ``accepted``: one object or an array of
    objects, every record with the four keys as non-null values and a valid date.
    A lone object counts as an array of one; several objects side by side are no JSON."""
    body = F.col("body")
    lone = F.ltrim(body).startswith("{")
    wrapped = F.when(lone, F.concat(F.lit("["), body, F.lit("]"))).otherwise(body)
    parsed = posts.withColumn("_records", _texts_of(array_of(wrapped, TYPED_RECORDS_SCHEMA)))
    ok = F.coalesce(F.forall("_records", lambda r: F.coalesce(_complete(r, False), F.lit(False)))
                    & (~lone | (F.size("_records") == 1)), F.lit(False))
    return parsed.withColumn("accepted", ok)


def parse_feedback_payloads(posts: DataFrame) -> DataFrame:
    """Typed records of accepted payloads: post_id, 1-based position and the four values."""
    checked = validate_payloads(posts).filter("accepted")
    return records_of(checked, ["post_id"])
