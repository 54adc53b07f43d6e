"""Reading the stored sales tables.

Every reader takes the folder holding the tables as an argument. Loaded rows are
re-delivered now and then with the same ``row_id``; such copies are equal in every column,
so one row per ``row_id`` is the loaded table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schema as S


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def nan_as_null(col: str | Column) -> Column:
    """The value, with NaN turned into null (missing)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def with_nan_as_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace NaN by null in the given (default: all) double columns."""
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() == "double"}
    targets = [c for c in (cols if cols is not None else df.columns) if c in doubles]
    if not targets:
        return df
    return df.withColumns({c: nan_as_null(c) for c in targets})


def distinct_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per ``row_id``, keeping ``row_id`` plus ``cols`` (default: every column).

    Copies share every value, so a distinct over the kept columns is exactly one row per
    ``row_id``. Projecting first keeps the shuffle to the columns the caller needs, and a
    distinct is a plain hash aggregate with map-side combining.
    """
    keep = df.columns if cols is None else [S.ROW_ID] + [c for c in cols if c != S.ROW_ID]
    return df.select(*keep).distinct()


def labelled_rows(spark: SparkSession, base_dir: str, cols: list[str] | None = None) -> DataFrame:
    """The loaded labelled table: one row per ``row_id``, NaN read as null."""
    raw = read_table(spark, base_dir, S.LABELLED_TABLE)
    return with_nan_as_null(distinct_rows(raw, cols))


def unlabelled_rows(spark: SparkSession, base_dir: str, cols: list[str] | None = None) -> DataFrame:
    """The rows to score (``row_id`` is unique there), NaN read as null."""
    raw = read_table(spark, base_dir, S.UNLABELLED_TABLE)
    keep = raw.columns if cols is None else [S.ROW_ID] + [c for c in cols if c != S.ROW_ID]
    return with_nan_as_null(raw.select(*keep))


def utc_instant(wall_clock: Column) -> Column:
    """The instant of a time without a zone, read as UTC whatever the session's zone is."""
    return F.concat(wall_clock.cast("string"), F.lit("Z")).cast("timestamp")


def as_instants(df: DataFrame) -> DataFrame:
    """Timestamp columns stored without a zone, typed as Spark ``timestamp``.

    Load times are stored as wall-clock UTC and are read as such, whatever the session's zone.
    """
    cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "timestamp_ntz"]
    return df.withColumns({c: utc_instant(F.col(c)) for c in cols}) if cols else df
