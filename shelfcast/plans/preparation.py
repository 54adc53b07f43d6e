"""Feature preparation: learn statistics and vocabularies from labelled rows, then turn
labelled or unlabelled rows into model-ready feature arrays.

What is learned (per-group means, modes and medians, the mean visibility, the last price
edge, category codes and indicator levels) has one entry per category value, so it is small;
it is collected once, checked against ``MAX_LEVELS``, saved as a table next to the model and
applied to rows as literal maps and broadcast tables of levels, with no shuffle at scoring time.

The number of indicators grows with the number of outlets, and nearly all of them are 0 in a row. So models
learn from short rows: ``features`` up to the first indicator, and ``ones``, the places of the indicators
that are 1. ``full_features`` makes whole arrays of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schema as S
from shelfcast.functions import features as FX
from shelfcast.operators.quantiles import exact_quantiles, group_mode
from shelfcast.session import materialize, scratch_path
from shelfcast.sources.tables import labelled_rows, read_table, unlabelled_rows

# Most distinct values a learned vocabulary or per-group statistic may have. Every level of a
# one-hot column is a model feature, so a fit with more would not be a usable model.
MAX_LEVELS = 100_000

CODE_COLUMNS = [S.FAT, S.SIZE, S.LOCATION, S.OUTLET_TYPE]
ONE_HOT_COLUMNS = [S.ITEM_TYPE, S.OUTLET]
BASE_FEATURES = [
    (S.WEIGHT, "numeric"), (S.FAT, "code"), (S.VISIBILITY, "numeric"), (S.PRICE, "numeric"),
    (S.YEAR, "numeric"), (S.SIZE, "code"), (S.LOCATION, "code"), (S.OUTLET_TYPE, "code"),
    ("Visibility_MeanRatio", "ratio"), ("Outlet_Age", "age")]
STATE_DDL = "name string, group_value string, num_value double, text_value string"


def _collect_bounded(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_LEVELS + 1).collect()
    if len(rows) > MAX_LEVELS:
        raise ValueError(f"{what} has more than {MAX_LEVELS} values")
    return rows


def _lookup(mapping: dict, key: Column, value_type: str) -> Column:
    """Literal map lookup; missing keys (and null values, which are left out) give null."""
    entries = [(k, v) for k, v in mapping.items() if k is not None and v is not None]
    if not entries:
        return F.lit(None).cast(value_type)
    m = F.create_map(*[x for k, v in entries for x in (F.lit(k), F.lit(v).cast(value_type))])
    return F.try_element_at(m, key)


@dataclass
class GroupStats:
    """Imputation statistics: per group, plus the whole-table value under key ``None``."""
    weight_mean: dict = field(default_factory=dict)
    size_mode: dict = field(default_factory=dict)
    visibility_median: dict = field(default_factory=dict)
    visibility_mean: float | None = None


@dataclass
class PreparationState:
    stats: GroupStats
    price_last_edge: float | None
    codes: dict[str, list[str]]
    levels: dict[str, list[str]]

    # ---- feature layout -------------------------------------------------------------
    def indicator_names(self) -> list[tuple[str, str, str]]:
        """(column, level, feature name) for every indicator, in feature order."""
        out = []
        for col in ONE_HOT_COLUMNS:
            out += [(col, lv, f"{col}_{lv}") for lv in self.levels[col][1:]]
        out += [("MRP_Category", lv, f"MRP_Category_{lv}") for lv in FX.PRICE_BAND_LABELS[1:]]
        return out

    def feature_names(self) -> list[tuple[str, str]]:
        return BASE_FEATURES + [(name, "indicator") for _, _, name in self.indicator_names()]

    # ---- persistence as a table -------------------------------------------------------
    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = []
        for name, values, kind in [("weight_mean", self.stats.weight_mean, "num"),
                                   ("size_mode", self.stats.size_mode, "text"),
                                   ("visibility_median", self.stats.visibility_median, "num")]:
            for g, v in values.items():
                rows.append((name, g, v if kind == "num" else None,
                             v if kind == "text" else None))
        rows.append(("visibility_mean", None, self.stats.visibility_mean, None))
        rows.append(("price_last_edge", None, self.price_last_edge, None))
        for col, lv in self.codes.items():
            rows += [("code", f"{col}:{v}", float(i), None) for i, v in enumerate(lv)]
        for col, lv in self.levels.items():
            rows += [("level", f"{col}:{v}", float(i), None) for i, v in enumerate(lv)]
        return spark.createDataFrame(rows, STATE_DDL)

    @classmethod
    def from_table(cls, table: DataFrame) -> "PreparationState":
        stats = GroupStats()
        last_edge = None
        codes: dict[str, list] = {c: [] for c in CODE_COLUMNS}
        levels: dict[str, list] = {c: [] for c in ONE_HOT_COLUMNS}
        for r in table.collect():  # its parts were checked when they were learned
            if r.name == "weight_mean":
                stats.weight_mean[r.group_value] = r.num_value
            elif r.name == "size_mode":
                stats.size_mode[r.group_value] = r.text_value
            elif r.name == "visibility_median":
                stats.visibility_median[r.group_value] = r.num_value
            elif r.name == "visibility_mean":
                stats.visibility_mean = r.num_value
            elif r.name == "price_last_edge":
                last_edge = r.num_value
            elif r.name in ("code", "level"):
                col, value = r.group_value.split(":", 1)
                (codes if r.name == "code" else levels)[col].append((int(r.num_value), value))
        codes = {c: [v for _, v in sorted(x)] for c, x in codes.items()}
        levels = {c: [v for _, v in sorted(x)] for c, x in levels.items()}
        return cls(stats, last_edge, codes, levels)


# ---- fitting ----------------------------------------------------------------------------

def _mode_from_counts(counts: dict) -> str | None:
    """Most frequent value of a {value: count} table, ties to the smallest value."""
    if not counts:
        return None
    return min(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0]


def fit_group_stats(rows: DataFrame) -> GroupStats:
    """Means, modes and medians per group and overall, and the mean visibility after the
    median repair. ``rows`` hold raw values with NaN as null.

    Per-group and overall values come from the same ``rollup`` pass; the mode is taken on
    the driver from the (outlet type, size) count table, whose size is checked.
    """
    # Read by several aggregations, all of which end in here.
    rows = rows.select(S.ITEM_TYPE, S.WEIGHT, S.OUTLET_TYPE, S.SIZE, S.VISIBILITY).cache()
    stats = GroupStats()
    overall = F.grouping_id() == 1
    for r in _collect_bounded(rows.rollup(S.ITEM_TYPE).agg(
            overall.alias("all"), F.avg(S.WEIGHT).alias("w")), "Item_Type"):
        stats.weight_mean[None if r["all"] else r[0]] = r.w
    size_counts: dict = {}
    overall_sizes: dict = {}
    for r in _collect_bounded(rows.where(F.col(S.SIZE).isNotNull())
                              .groupBy(S.OUTLET_TYPE, S.SIZE).count(), "Outlet_Type by size"):
        size_counts.setdefault(r[0], {})[r[1]] = r["count"]
        overall_sizes[r[1]] = overall_sizes.get(r[1], 0) + r["count"]
    for group in _collect_bounded(rows.select(S.OUTLET_TYPE).distinct(), "Outlet_Type"):
        stats.size_mode[group[0]] = _mode_from_counts(size_counts.get(group[0], {}))
    stats.size_mode[None] = _mode_from_counts(overall_sizes)
    # Each row counts for its type and, under the flag, for the whole table.
    twice = rows.select(S.ITEM_TYPE, S.VISIBILITY, F.explode(F.array(F.lit(False), F.lit(True))).alias("all")).withColumn(
        S.ITEM_TYPE, F.when(~F.col("all"), F.col(S.ITEM_TYPE)))
    medians = {(r["all"], r[S.ITEM_TYPE]): r["value"] for r in _collect_bounded(
        exact_quantiles(twice, ["all", S.ITEM_TYPE], S.VISIBILITY, [0.5]), "Item_Type")}
    stats.visibility_median = {g: medians.get((False, g)) for g in stats.weight_mean}
    stats.visibility_median[None] = medians.get((True, None))
    stats.visibility_mean = rows.agg(F.avg(_repaired_visibility(stats))).first()[0]
    rows.unpersist()
    return stats


def fit_preparation(labelled: DataFrame) -> PreparationState:
    """Learn everything feature preparation needs from deduplicated labelled rows, which are read several times."""
    stats = fit_group_stats(labelled)
    edge = labelled.agg(FX.last_bin_edge(F.max(S.PRICE)).alias("e")).first()[0]
    cols = CODE_COLUMNS + ONE_HOT_COLUMNS
    cleaned = labelled.select(
        FX.normalize_fat(S.FAT).alias(S.FAT),
        F.coalesce(F.col(S.SIZE), _lookup(stats.size_mode, F.col(S.OUTLET_TYPE), "string"))
        .alias(S.SIZE), S.LOCATION, S.OUTLET_TYPE, S.ITEM_TYPE, S.OUTLET)
    long = cleaned.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in cols])).alias("x")) \
        .select("x.*").where(F.col("v").isNotNull()).distinct()
    found: dict[str, list[str]] = {c: [] for c in cols}
    for r in _collect_bounded(long, "the category vocabularies"):
        found[r.c].append(r.v)
    codes = {c: sorted(found[c]) for c in CODE_COLUMNS}
    levels = {c: sorted(found[c]) for c in ONE_HOT_COLUMNS}
    return PreparationState(stats, float(edge) if edge is not None else None, codes, levels)


# ---- applying ---------------------------------------------------------------------------

def _repaired_visibility(stats: GroupStats) -> Column:
    """Zero visibility replaced by its type's median (overall median for unseen types)."""
    med = F.coalesce(_lookup(stats.visibility_median, F.col(S.ITEM_TYPE), "double"),
                     F.lit(stats.visibility_median.get(None)).cast("double"))
    v = F.col(S.VISIBILITY)
    return F.when(v == 0, med).otherwise(v)


def prepared_columns(state: PreparationState, stats: GroupStats) -> dict[str, Column]:
    """Every feature but the one-hot indicators as a double column expression, by name."""
    weight = F.coalesce(F.col(S.WEIGHT), _lookup(stats.weight_mean, F.col(S.ITEM_TYPE), "double"),
                        F.lit(stats.weight_mean.get(None)).cast("double"))
    size = F.coalesce(F.col(S.SIZE), _lookup(stats.size_mode, F.col(S.OUTLET_TYPE), "string"),
                      F.lit(stats.size_mode.get(None)).cast("string"))
    cleaned_text = {S.FAT: FX.normalize_fat(S.FAT), S.SIZE: size,
                    S.LOCATION: F.col(S.LOCATION), S.OUTLET_TYPE: F.col(S.OUTLET_TYPE)}
    repaired = _repaired_visibility(stats)
    mean = F.lit(stats.visibility_mean).cast("double")
    cols: dict[str, Column] = {
        S.WEIGHT: weight,
        S.VISIBILITY: F.when(repaired == 0, mean).otherwise(repaired),
        S.PRICE: F.col(S.PRICE).cast("double"),
        S.YEAR: F.col(S.YEAR).cast("double"),
        "Visibility_MeanRatio": F.try_divide(repaired, mean),
        "Outlet_Age": FX.outlet_age(S.YEAR).cast("double"),
    }
    for col in CODE_COLUMNS:
        levels = state.codes[col]
        code = _lookup({v: i for i, v in enumerate(levels)}, cleaned_text[col], "int")
        cols[col] = F.coalesce(code, F.lit(len(levels))).cast("double")
    return cols


def _with_place(rows: DataFrame, col: str, levels: list[str], name: str) -> DataFrame:
    """Add the place of a row's value in ``levels``; null where it isn't there."""
    if not levels:
        return rows.withColumn(name, F.lit(None).cast("int"))
    table = rows.sparkSession.createDataFrame(list(enumerate(levels)), f"{name} int, __level string")
    return rows.join(F.broadcast(table), rows[col] == table["__level"], "left").drop("__level")


def _short_features(state: PreparationState, stats: GroupStats, rows: DataFrame) -> DataFrame:
    """Add ``features`` without the indicators, and ``ones`` in ascending order."""
    cols = prepared_columns(state, stats)
    places, before = [], 0
    for i, col in enumerate(ONE_HOT_COLUMNS):
        levels = state.levels[col][1:]
        rows = _with_place(rows, col, levels, f"__place{i}")
        places.append(F.col(f"__place{i}") + before)
        before += len(levels)
    band = F.array_position(F.array(*map(F.lit, FX.PRICE_BAND_LABELS[1:])), FX.price_band(S.PRICE)).cast("int")
    places.append(F.when(band > 0, band - 1 + before))
    return rows.withColumns({"features": F.array(*[cols[name] for name, _ in BASE_FEATURES]), "ones": F.array_compact(F.array(*places))}).drop(
        *[f"__place{i}" for i in range(len(ONE_HOT_COLUMNS))])


def full_features(state: PreparationState) -> Column:
    """All features in the order of ``feature_names``, from ``features`` and ``ones`` of a short row."""
    n = len(state.indicator_names())
    run = lambda value, k: F.array_repeat(F.lit(value), k.cast("int"))
    pieces, after = [F.col("features")], F.lit(0)
    for i in range(len(ONE_HOT_COLUMNS) + 1):
        place = F.coalesce(F.get("ones", F.lit(i)), F.lit(n))
        pieces += [run(0.0, place - after), run(1.0, (place < n).cast("int"))]
        after = place + 1
    return F.concat(*pieces, run(0.0, F.lit(n) - after))


def batch_stats(state: PreparationState, rows: DataFrame) -> GroupStats:
    """Imputation statistics recomputed on the rows being prepared."""
    return fit_group_stats(rows)


def prepare_short(state: PreparationState, rows: DataFrame, stats: str = "fitted") -> DataFrame:
    """Rows with ``features`` up to the first indicator, and ``ones``. ``stats='batch'`` recomputes the
    imputation statistics on ``rows``; codes, levels and edges always come from ``state``."""
    return _short_features(state, state.stats if stats == "fitted" else batch_stats(state, rows), rows)


def prepare_rows(state: PreparationState, rows: DataFrame, stats: str = "fitted") -> DataFrame:
    """``prepare_short`` with all features in one array."""
    return prepare_short(state, rows, stats).withColumn("features", full_features(state)).drop("ones")


# ---- jobs over the stored tables --------------------------------------------------------

_FITTED: dict[tuple, PreparationState] = {}


def session_key(spark: SparkSession, base_dir: str) -> tuple:
    """What names the labelled table within a session: its folder and the files it consists of,
    so that nothing learned from it outlives an append."""
    files = read_table(spark, base_dir, S.LABELLED_TABLE).inputFiles()
    return spark.sparkContext.applicationId, base_dir, hash(tuple(sorted(files)))


_WRITTEN: dict[tuple, DataFrame] = {}


def written_labelled_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """``labelled_rows``, whose copies are collapsed and written once per session for all jobs that learn from them."""
    key = session_key(spark, base_dir)
    if key not in _WRITTEN:
        _WRITTEN[key] = materialize(labelled_rows(spark, base_dir), "labelled-rows")
    return _WRITTEN[key]


def fitted_state(spark: SparkSession, base_dir: str) -> PreparationState:
    """The state fitted on the labelled table of ``base_dir``, fitted once per session."""
    key = session_key(spark, base_dir)
    if key not in _FITTED:
        _FITTED[key] = fit_preparation(written_labelled_rows(spark, base_dir))
    return _FITTED[key]


def fitted_preprocessing_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The statistics and codes that feature preparation learns from the labelled table.

    One-hot levels are kept in the saved state too; ``feature_vocabulary`` lists them.
    """
    return fitted_state(spark, base_dir).to_table(spark).where("name != 'level'")


def feature_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ordered model features fitted on the labelled table."""
    names = fitted_state(spark, base_dir).feature_names()
    return spark.createDataFrame([(i + 1, n, k) for i, (n, k) in enumerate(names)],
                                 "position int, feature_name string, kind string")


def training_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One feature array and log-sales label per labelled row."""
    rows = labelled_rows(spark, base_dir)
    state = fitted_state(spark, base_dir)
    return prepare_rows(state, rows).select(S.ROW_ID, "features",
                                            FX.log_label(S.SALES).alias("label"))


def write_training_features(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the training feature table and the state it was prepared with to the folders ``features`` and
    ``state`` of ``out_dir``, overwriting both, and return the former.

    The table is stored as short rows, as whole arrays would grow with the number of outlets;
    ``read_training_features`` returns it with all features in one array.
    """
    out_dir = out_dir or scratch_path(spark, "training-features")
    state = fitted_state(spark, base_dir)
    state.to_table(spark).write.mode("overwrite").parquet(f"{out_dir}/state")
    prepare_short(state, labelled_rows(spark, base_dir)).select(
        S.ROW_ID, "features", "ones", FX.log_label(S.SALES).alias("label")).write.mode("overwrite").parquet(f"{out_dir}/features")
    return read_training_features(spark, out_dir)


def read_training_features(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table that ``write_training_features`` wrote to ``out_dir``."""
    state = PreparationState.from_table(spark.read.parquet(f"{out_dir}/state"))
    return spark.read.parquet(f"{out_dir}/features").select(S.ROW_ID, full_features(state).alias("features"), "label")


def scoring_feature_table(spark: SparkSession, base_dir: str, stats: str = "fitted") -> DataFrame:
    """Unlabelled rows prepared with the labelled table's fitted state."""
    state = fitted_state(spark, base_dir)
    rows = unlabelled_rows(spark, base_dir)
    return prepare_rows(state, rows, stats).select(S.ROW_ID, S.ITEM, S.OUTLET, "features")


def label_encoded_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer codes of the four category columns for both tables."""
    state = fitted_state(spark, base_dir)
    out = []
    for table, rows in [(S.LABELLED_TABLE, labelled_rows(spark, base_dir)),
                        (S.UNLABELLED_TABLE, unlabelled_rows(spark, base_dir))]:
        cols = prepared_columns(state, state.stats)
        out.append(rows.select(F.lit(table).alias("table_name"), S.ROW_ID,
                               *[cols[c].cast("int").alias(n) for c, n in
                                 zip(CODE_COLUMNS, ["fat_code", "size_code", "location_code",
                                                    "type_code"])]))
    return out[0].unionByName(out[1])


def one_hot_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """(table, row, indicator) for every indicator equal to 1."""
    state = fitted_state(spark, base_dir)
    band = FX.price_band(S.PRICE)
    out = []
    for table, rows in [(S.LABELLED_TABLE, labelled_rows(spark, base_dir)),
                        (S.UNLABELLED_TABLE, unlabelled_rows(spark, base_dir))]:
        hits = F.array_compact(F.array(
            *[F.when(F.col(col).isin(*state.levels[col][1:]), F.concat(F.lit(f"{col}_"), col))
              for col in ONE_HOT_COLUMNS],
            F.when(band.isin(*FX.PRICE_BAND_LABELS[1:]), F.concat(F.lit("MRP_Category_"), band))))
        out.append(rows.select(F.lit(table).alias("table_name"), S.ROW_ID,
                               F.explode(hits).alias("indicator")))
    return out[0].unionByName(out[1])
