"""Feature preparation on a small made-up table whose every value was worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfcast import schema as S
from shelfcast.plans.preparation import PreparationState, fit_preparation, prepare_rows, prepare_short, written_labelled_rows

COLUMNS = [S.ROW_ID, S.WEIGHT, S.FAT, S.VISIBILITY, S.ITEM_TYPE, S.PRICE, S.OUTLET, S.YEAR, S.SIZE, S.LOCATION, S.OUTLET_TYPE]
DDL = ", ".join(f"{c} {k}" for c, k in zip(COLUMNS, "bigint,double,string,double,string,double,string,bigint,string,string,string".split(",")))
ROWS = [(1, 10.0, "LF", 0.1, "Dairy", 50.0, "O1", 2000, "Small", "Tier 1", "Grocery Store"),
        (2, None, "reg", 0.0, "Dairy", 100.0, "O2", 1990, None, "Tier 2", "Grocery Store"),
        (3, 20.0, "Low Fat", 0.3, "Dairy", 150.0, "O1", 2000, "Small", "Tier 1", "Grocery Store"),
        (4, 8.0, "regular", 0.2, "Snack", 250.0, "O2", 1990, "High", "Tier 2", "Supermarket Type1")]
# The mean visibility is 0.175 once the zero has become 0.1, the median of its item type.
EXPECTED = {1: [10, 0, 0.1, 50, 2000, 1, 0, 0, 0.1 / 0.175, 25, 0, 0, 0, 0, 0],
            2: [15, 1, 0.1, 100, 1990, 1, 1, 0, 0.1 / 0.175, 35, 0, 1, 1, 0, 0],
            3: [20, 0, 0.3, 150, 2000, 1, 0, 0, 0.3 / 0.175, 25, 0, 0, 0, 1, 0],
            4: [8, 1, 0.2, 250, 1990, 0, 1, 1, 0.2 / 0.175, 35, 1, 1, 0, 0, 1]}


@pytest.fixture(scope="module")
def state(spark):
    fitted = fit_preparation(spark.createDataFrame(ROWS, DDL))
    return PreparationState.from_table(fitted.to_table(spark))  # as a saved state is read


def features(state, rows) -> dict[int, list[float]]:
    return {r[S.ROW_ID]: r.features for r in prepare_rows(state, rows).select(S.ROW_ID, "features").collect()}


def test_features_of_the_rows_learned_from(spark, state):
    got = features(state, spark.createDataFrame(ROWS, DDL))
    assert {i: pytest.approx(v) for i, v in EXPECTED.items()} == got
    assert [n for n, _ in state.feature_names()][-5:] == [
        "Item_Type_Snack", "Outlet_Identifier_O2", "MRP_Category_Medium", "MRP_Category_High", "MRP_Category_Very High"]


def test_new_values_take_the_extra_code_and_whole_table_statistics(spark, state):
    """A new item type, outlet and fat spelling: mean weight 38 / 3, median visibility 0.15, most frequent size Small."""
    new = [(9, None, "skimmed", 0.0, "Fruit", 70.0, "O3", 2005, None, "Tier 9", "Kiosk")]
    want = [38 / 3, 2, 0.15, 70, 2005, 1, 2, 2, 0.15 / 0.175, 20, 0, 0, 0, 0, 0]
    assert features(state, spark.createDataFrame(new, DDL)) == {9: pytest.approx(want)}


def test_a_missing_price_leaves_its_feature_null(spark, state):
    rows = spark.createDataFrame(ROWS[:1], DDL).withColumn(S.PRICE, F.lit(None).cast("double"))
    assert features(state, rows)[1][3] is None


def test_short_rows_hold_only_the_indicators_that_are_one(spark, state):
    got = prepare_short(state, spark.createDataFrame(ROWS, DDL)).select(S.ROW_ID, "features", "ones").collect()
    assert {r[S.ROW_ID]: len(r.features) for r in got} == dict.fromkeys(EXPECTED, 10)
    assert {r[S.ROW_ID]: r.ones for r in got} == {i: [p for p, v in enumerate(row[10:]) if v] for i, row in EXPECTED.items()}


def test_labelled_rows_are_collapsed_once_for_all_that_learn_from_them(spark, tmp_path):
    once = spark.createDataFrame(ROWS, DDL)
    once.union(once).write.parquet(f"{tmp_path}/labelled_sales.parquet")
    rows = written_labelled_rows(spark, str(tmp_path))
    assert rows.count() == len(ROWS)
    assert written_labelled_rows(spark, str(tmp_path)) is rows
