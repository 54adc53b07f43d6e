"""Parsing landing CSV files held one physical line per row.

Each file's first line is its header; fields are bound to columns by header name, so files
may order their columns differently. Parsing is done with Spark SQL string functions (a CSV
field pattern, map lookups by header name), so it runs in the JVM on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast import schema as S
from shelfcast.operators.joins import attach

# Field values that mean "missing".
NULL_TOKENS = ["", "NA", "N/A", "NULL", "NaN", "nan", "null", "None", "n/a", "#N/A", "<NA>"]

# One CSV field after a comma: a quoted field (doubled quotes inside) or an unquoted run
# without commas. Possessive quantifiers keep long lines cheap.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'

DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

DECIMAL_COLUMNS = [S.WEIGHT, S.VISIBILITY, S.PRICE, S.SALES]
INTEGER_COLUMNS = [S.YEAR]
TEXT_COLUMNS = [S.ITEM, S.FAT, S.ITEM_TYPE, S.OUTLET, S.SIZE, S.LOCATION, S.OUTLET_TYPE]


def csv_fields(line: Column) -> Column:
    """The line's fields, unquoted: enclosing quotes removed, doubled quotes made single."""
    # With a comma before the line every field has one, so that empty first fields count too.
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    ).otherwise(f))


def _clean(line: Column) -> Column:
    """Strip one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify every data line: accepted (with typed columns) or rejected with a reason.

    Returns line_id, file_name, line_no, kind, status ('accepted', 'rejected', 'skipped'),
    reason, and the typed data columns for accepted lines.
    """
    text = lines.select("line_id", "file_name", "line_no", _clean(F.col("line")).alias("text"))
    headers = text.where(F.col("line_no") == 1).select(
        "file_name", F.regexp_replace("text", "^﻿", "").alias("header"))
    headers = headers.withColumn("names", csv_fields(F.col("header")))
    data = attach(text.where(F.col("line_no") > 1), headers, ["file_name"], how="inner")
    skipped = (F.col("text") == "") | (F.col("text") == F.col("header"))
    fields = csv_fields(F.col("text"))
    data = data.withColumn("fields", fields)
    same_count = F.size("fields") == F.size("names")
    values = F.map_from_arrays(F.col("names"), F.col("fields"))

    def value(col: str) -> Column:
        v = F.try_element_at(values, F.lit(col))
        return F.when(~v.isin(*NULL_TOKENS), v)

    bad = None
    for col, pattern in [(c, DECIMAL_PATTERN) for c in DECIMAL_COLUMNS] + \
                        [(c, INTEGER_PATTERN) for c in INTEGER_COLUMNS]:
        term = F.coalesce(~value(col).rlike(pattern), F.lit(False))
        bad = term if bad is None else bad | term
    status = F.when(skipped, "skipped").when(~same_count, "rejected") \
        .when(bad, "rejected").otherwise("accepted")
    reason = F.when(skipped, None).when(~same_count, "field_count").when(bad, "bad_number")
    kind = F.regexp_extract("file_name", r"^landing/([^/]+)/", 1)
    typed = [value(c).alias(c) for c in TEXT_COLUMNS] + \
            [value(c).try_cast("double").alias(c) for c in DECIMAL_COLUMNS] + \
            [value(c).try_cast("bigint").alias(c) for c in INTEGER_COLUMNS]
    # The typed values are only read for accepted lines, where every field count matches.
    out = data.select("line_id", "file_name", "line_no", kind.alias("kind"),
                      status.alias("status"), reason.alias("reason"),
                      F.when(same_count, F.struct(*typed)).alias("row"))
    return out.select("line_id", "file_name", "line_no", "kind", "status", "reason", "row.*")


ACCEPTED_COLUMNS = ["line_id", "file_name", "kind", S.ITEM, S.WEIGHT, S.FAT, S.VISIBILITY,
                    S.ITEM_TYPE, S.PRICE, S.OUTLET, S.YEAR, S.SIZE, S.LOCATION, S.OUTLET_TYPE,
                    S.SALES]


def accepted_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "accepted").select(*ACCEPTED_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "rejected").select(
        "line_id", "file_name", F.col("line_no").cast("int"), "reason")
