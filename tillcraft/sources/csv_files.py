"""Parse landed CSV files, held one row per text line, into typed rows.

Fields follow RFC 4180 quoting: a quoted field may hold commas and doubled
quotes.  Columns bind by header name, so reordered and extra columns are
fine.  A file loads whole or not at all: its outcome is one aggregate per file
(partial counts are combined before the shuffle, so a huge file is not one
task), joined back to the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tillcraft import schemas
from tillcraft.sources.routing import files_of_kind

# One field after its separating comma: a quoted run (doubled quotes allowed
# inside) or anything up to the next comma.  The line is matched with a comma
# put in front, so every match is non-empty and empty fields are not skipped.
# Possessive repeats keep the matcher from recursing through long cells.
FIELD_PATTERN = ',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
SALES_COLUMNS = ["username", "sale_date", "country", "product", "quantity", "unit_price", "total_amount"]
CAMPAIGN_COLUMNS = ["campaign_id", "product"]


def split_fields(line: Column) -> Column:
    """The fields of one CSV line, with quoting removed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(f, '^"|"$', "")
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(raw, unquote)


def _lines(csv_lines: DataFrame) -> DataFrame:
    """Lines without one trailing carriage return; empty lines dropped."""
    return (csv_lines.select("file_name", "line_no",
                             F.regexp_replace("line", r"\r$", "").alias("text"))
            .filter(F.col("text") != ""))


def bind(csv_lines: DataFrame, columns: list[str]) -> DataFrame:
    """Data lines with their header, each wanted column picked by name.

    Adds ``_missing`` (header lacks a wanted column) and ``_too_many`` (more
    fields than the header).  Empty cells become null.
    """
    lines = _lines(csv_lines)
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name", split_fields(F.col("text")).alias("_header"))
    data = (lines.filter(F.col("line_no") > 1)
            .select("file_name", "line_no", split_fields(F.col("text")).alias("_fields"))
            .join(headers, "file_name", "left"))
    picked = []
    for c in columns:
        at = F.array_position("_header", c).cast("int")
        picked.append(F.nullif(F.when(at > 0, F.try_element_at("_fields", at)), F.lit("")).alias(c))
    missing = F.lit(False)
    for c in columns:
        missing = missing | ~F.coalesce(F.array_contains("_header", c), F.lit(False))
    return data.select("file_name", "line_no", *picked,
                       missing.alias("_missing"),
                       (F.size("_fields") > F.coalesce(F.size("_header"), F.lit(0))).alias("_too_many"))


def _number(c: str) -> Column:
    """A cell as an exact decimal, null when it is not a number."""
    return F.col(c).try_cast("decimal(38,12)")


def typed_cells() -> dict[str, Column]:
    """The sales cells that are not text, typed; null when a cell cannot be read."""
    return {"sale_date": F.try_to_date(F.col("sale_date"), "yyyy-MM-dd"),
            "quantity": _number("quantity").try_cast("int"),
            "unit_price": _number("unit_price").try_cast(schemas.MONEY_IN),
            "total_amount": _number("total_amount").try_cast(schemas.MONEY_IN)}


def _typed_sales(bound: DataFrame) -> DataFrame:
    date, quantity, unit_price, total = typed_cells().values()
    problems = [
        (F.col("_missing"), "missing column"),
        (F.col("_too_many"), "more fields than the header"),
        (F.col("sale_date").isNotNull() & date.isNull(), "invalid sale_date"),
        (F.col("quantity").isNotNull() & quantity.isNull(), "invalid quantity"),
        (F.col("unit_price").isNotNull() & unit_price.isNull(), "invalid unit_price"),
        (F.col("total_amount").isNotNull() & total.isNull(), "invalid total_amount"),
    ]
    return bound.select(
        "file_name", "line_no", "username", date.alias("sale_date"), "country", "product",
        quantity.alias("quantity"), unit_price.alias("unit_price"), total.alias("total_amount"),
        _first_problem(problems).alias("_problem"))


# Reasons a line can make its file fail, in order of precedence; a line carries
# the code (1-based position) of its first problem so per-file outcomes are
# plain integer aggregates.
PROBLEMS = ["missing column", "more fields than the header", "invalid sale_date", "invalid quantity",
            "invalid unit_price", "invalid total_amount"]


def _first_problem(problems) -> Column:
    out = F.lit(None).cast("int")
    for cond, reason in reversed(problems):
        out = F.when(cond, F.lit(PROBLEMS.index(reason) + 1)).otherwise(out)
    return out


def _file_outcomes(rows: DataFrame, csv_lines: DataFrame, kind: str, columns: list[str]) -> DataFrame:
    """One row per file of ``kind``: accepted, data rows, the widest line number
    (the file's id span) and the most basic rejection reason.

    The header is checked once per file, so a file whose header lacks a column is
    rejected even without data lines; a complete file with no data lines is
    accepted with no rows.
    """
    header = split_fields(F.regexp_replace("line", r"\r$", ""))
    complete = F.lit(True)
    for c in columns:
        complete = complete & F.array_contains(header, c)
    files = (files_of_kind(csv_lines, kind).filter(F.col("line_no") == 1)
             .select("file_name", F.when(~complete, F.lit(PROBLEMS.index("missing column") + 1))
                     .alias("_header_code"))
             .dropDuplicates(["file_name"]))
    per_file = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("line_no").alias("_span"),
        F.min("_problem").alias("_line_code"))
    code = F.least("_header_code", "_line_code")
    reason = F.element_at(F.array(*[F.lit(p) for p in PROBLEMS]), code)
    return (files.join(per_file, "file_name", "left")
            .select("file_name", F.lit(kind).alias("kind"),
                    code.isNull().alias("accepted"),
                    F.when(code.isNull(), F.coalesce("_rows", F.lit(0))).otherwise(0)
                    .cast("bigint").alias("data_rows"),
                    F.coalesce("_span", F.lit(0)).cast("long").alias("span"),
                    F.when(code.isNotNull(), reason).alias("reason")))


def sales_rows(csv_lines: DataFrame) -> DataFrame:
    """Typed sales rows of every sales file with a per-row ``_problem`` (null when fine)."""
    return _typed_sales(bind(files_of_kind(csv_lines, "sales"), SALES_COLUMNS))


def campaign_rows(csv_lines: DataFrame) -> DataFrame:
    """Campaign map rows of every map file with a per-row ``_problem``."""
    bound = bind(files_of_kind(csv_lines, "campaign_product"), CAMPAIGN_COLUMNS)
    problems = [(F.col("_missing"), "missing column"),
                (F.col("_too_many"), "more fields than the header")]
    return bound.select("file_name", "line_no", "campaign_id", "product",
                        _first_problem(problems).alias("_problem"))


REQUIRED = {"sales": SALES_COLUMNS, "campaign_product": CAMPAIGN_COLUMNS}


def read_files(rows: DataFrame, csv_lines: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """(rows of accepted files, per-file outcomes) for parsed rows of one kind."""
    outcomes = _file_outcomes(rows, csv_lines, kind, REQUIRED[kind])
    accepted = outcomes.filter("accepted").select("file_name")
    return rows.join(accepted, "file_name", "left_semi").drop("_problem"), outcomes


def read_sales_csv(csv_lines: DataFrame) -> DataFrame:
    """Typed rows of accepted sales files."""
    rows, _ = read_files(sales_rows(csv_lines), csv_lines, "sales")
    return rows


def read_campaign_csv(csv_lines: DataFrame) -> DataFrame:
    """Campaign and product pairs of accepted map files."""
    rows, _ = read_files(campaign_rows(csv_lines), csv_lines, "campaign_product")
    return rows
