"""SQL building blocks shared by the reference statements that test the jobs.

The statements are written for an engine that reads the stored tables under their own names
(``labelled_sales``, ``unlabelled_sales``, ...). They state each result directly, row by row,
and are compared with the Spark jobs in the tests.
"""

from __future__ import annotations


def nan_null(col: str) -> str:
    """SQL expression: the column with NaN read as null.

    The test is on the text form because a NaN test on the number can be folded away from
    Parquet column statistics, which leave NaN out.
    """
    return f"CASE WHEN CAST({col} AS VARCHAR) = 'nan' THEN NULL ELSE {col} END"


def _nan_null(col: str) -> str:
    return f"{nan_null(col)} AS {col}"


_LABELLED_SELECT = ", ".join([
    "row_id", "Item_Identifier", _nan_null("Item_Weight"), "Item_Fat_Content",
    _nan_null("Item_Visibility"), "Item_Type", _nan_null("Item_MRP"), "Outlet_Identifier",
    "Outlet_Establishment_Year", "Outlet_Size", "Outlet_Location_Type", "Outlet_Type",
    _nan_null("Item_Outlet_Sales"), "period", "loaded_at"])

_UNLABELLED_SELECT = _LABELLED_SELECT.replace(", " + _nan_null("Item_Outlet_Sales"), "")

# Common table expression: one labelled row per row_id, NaN read as null.
LABELLED_CTE = f"labelled AS (SELECT DISTINCT ON (row_id) {_LABELLED_SELECT} FROM labelled_sales)"

# Common table expression: the rows to score, NaN read as null.
UNLABELLED_CTE = f"unlabelled AS (SELECT {_UNLABELLED_SELECT} FROM unlabelled_sales)"

# Common table expression: latest labelled row per item, outlet and month.
CURRENT_CTE = (
    "current_rows AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER ("
    "PARTITION BY Item_Identifier, Outlet_Identifier, period "
    "ORDER BY loaded_at DESC, row_id DESC) AS rn FROM labelled_sales) WHERE rn = 1)")

# Common table expression: the numeric labelled columns in long form, nulls dropped.
NUMERIC_LONG_CTE = (
    "numeric_long AS (SELECT * FROM ("
    "SELECT row_id, 'Item_Weight' AS column_name, Item_Weight AS value FROM labelled UNION ALL "
    "SELECT row_id, 'Item_Visibility', Item_Visibility FROM labelled UNION ALL "
    "SELECT row_id, 'Item_MRP', Item_MRP FROM labelled UNION ALL "
    "SELECT row_id, 'Outlet_Establishment_Year', CAST(Outlet_Establishment_Year AS DOUBLE) "
    "FROM labelled UNION ALL "
    "SELECT row_id, 'Item_Outlet_Sales', Item_Outlet_Sales FROM labelled) WHERE value IS NOT NULL)")

# Common table expression: the text labelled columns in long form, nulls kept.
TEXT_LONG_CTE = (
    "text_long AS ("
    "SELECT row_id, 'Item_Identifier' AS column_name, Item_Identifier AS value FROM labelled "
    "UNION ALL SELECT row_id, 'Item_Fat_Content', Item_Fat_Content FROM labelled "
    "UNION ALL SELECT row_id, 'Item_Type', Item_Type FROM labelled "
    "UNION ALL SELECT row_id, 'Outlet_Identifier', Outlet_Identifier FROM labelled "
    "UNION ALL SELECT row_id, 'Outlet_Size', Outlet_Size FROM labelled "
    "UNION ALL SELECT row_id, 'Outlet_Location_Type', Outlet_Location_Type FROM labelled "
    "UNION ALL SELECT row_id, 'Outlet_Type', Outlet_Type FROM labelled)")


def with_ctes(*ctes: str) -> str:
    return "WITH " + ", ".join(ctes) + " "
