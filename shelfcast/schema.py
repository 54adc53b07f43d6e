"""Column names and table layouts of the item-by-outlet sales data."""

from __future__ import annotations

ROW_ID = "row_id"
ITEM = "Item_Identifier"
WEIGHT = "Item_Weight"
FAT = "Item_Fat_Content"
VISIBILITY = "Item_Visibility"
ITEM_TYPE = "Item_Type"
PRICE = "Item_MRP"
OUTLET = "Outlet_Identifier"
YEAR = "Outlet_Establishment_Year"
SIZE = "Outlet_Size"
LOCATION = "Outlet_Location_Type"
OUTLET_TYPE = "Outlet_Type"
SALES = "Item_Outlet_Sales"
PERIOD = "period"
LOADED_AT = "loaded_at"

# The twelve data columns of a labelled row, in file order.
DATA_COLUMNS = [ITEM, WEIGHT, FAT, VISIBILITY, ITEM_TYPE, PRICE, OUTLET, YEAR, SIZE,
                LOCATION, OUTLET_TYPE, SALES]
# The eleven data columns of a row to score.
SCORING_DATA_COLUMNS = [c for c in DATA_COLUMNS if c != SALES]

# Numeric columns profiled by the distribution reports.
NUMERIC_COLUMNS = [WEIGHT, VISIBILITY, PRICE, YEAR, SALES]
# Floating point columns, where NaN is treated as missing.
DOUBLE_COLUMNS = [WEIGHT, VISIBILITY, PRICE, SALES]
# Text columns profiled by the frequency reports.
TEXT_COLUMNS = [ITEM, FAT, ITEM_TYPE, OUTLET, SIZE, LOCATION, OUTLET_TYPE]

# Natural key of a sales row: one item in one outlet for one month.
NATURAL_KEY = [ITEM, OUTLET, PERIOD]

# Outlet attributes that the sales rows copy from the outlet registry.
OUTLET_ATTRIBUTES = [YEAR, SIZE, LOCATION, OUTLET_TYPE]

LABELLED_TABLE = "labelled_sales"
UNLABELLED_TABLE = "unlabelled_sales"

LABELLED_DDL = (
    "row_id bigint, Item_Identifier string, Item_Weight double, Item_Fat_Content string, "
    "Item_Visibility double, Item_Type string, Item_MRP double, Outlet_Identifier string, "
    "Outlet_Establishment_Year bigint, Outlet_Size string, Outlet_Location_Type string, "
    "Outlet_Type string, Item_Outlet_Sales double, period date, loaded_at timestamp"
)
UNLABELLED_DDL = LABELLED_DDL.replace("Item_Outlet_Sales double, ", "")
