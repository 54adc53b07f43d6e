"""Input drift between the rows to score and the training rows.

Each numeric input is cut at the training deciles; the share of each table's values in each
of the ten bins, and the population stability index over the bins, say how far the rows to
score have moved from what the model learned on.

The decile edges are exact quantiles (bounded memory per task, see ``exact_quantiles``);
there are nine per column, so they are broadcast and every value is binned where it lies.
Only (column, table, bin) counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast import schema as S
from shelfcast.operators.joins import attach
from shelfcast.operators.profiling import long_numeric
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.plans.oracle import LABELLED_CTE, UNLABELLED_CTE, with_ctes
from shelfcast.sources.tables import labelled_rows, unlabelled_rows

DRIFT_COLUMNS = [S.WEIGHT, S.VISIBILITY, S.PRICE, S.YEAR]
DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
N_BINS = len(DECILES) + 1
# Shares below this are raised to it in the stability index, so an empty bin stays finite.
PSI_FLOOR = 0.0001


def decile_edges(reference_long: DataFrame) -> DataFrame:
    """(column_name, edges): the nine decile edges of each column, in increasing order."""
    q = exact_quantiles(reference_long, ["column_name"], "value", DECILES)
    return q.groupBy("column_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("q_index", "value"))),
                    lambda s: s["value"]).alias("edges"))


def bin_shares(long: DataFrame, edges: DataFrame) -> DataFrame:
    """(column_name, bin, share) of ``long``'s values: bin k holds values above k edges and
    at or below the next one."""
    binned = attach(long, edges, ["column_name"], how="inner").select(
        "column_name",
        F.size(F.filter("edges", lambda e: e < F.col("value"))).cast("int").alias("bin"))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("column_name"))
    return counts.select("column_name", "bin", (F.col("n") / total).alias("share"))


def drift_report(reference: DataFrame, current: DataFrame, cols: list[str]) -> DataFrame:
    """Decile shares of ``current`` against ``reference`` and the stability index per
    column."""
    ref_long = long_numeric(reference, cols).cache()
    edges = decile_edges(ref_long).cache()
    ref = bin_shares(ref_long, edges).withColumnRenamed("share", "labelled_share")
    cur = bin_shares(long_numeric(current, cols), edges) \
        .withColumnRenamed("share", "unlabelled_share")
    grid = edges.select("column_name",
                        F.explode(F.sequence(F.lit(0), F.lit(N_BINS - 1))).alias("bin"))
    shares = (grid.join(ref, ["column_name", "bin"], "left")
              .join(cur, ["column_name", "bin"], "left")
              .fillna(0.0, ["labelled_share", "unlabelled_share"]))
    lo = F.greatest("labelled_share", F.lit(PSI_FLOOR))
    up = F.greatest("unlabelled_share", F.lit(PSI_FLOOR))
    term = (up - lo) * F.log(up / lo)
    return shares.select("column_name", F.col("bin").cast("int"), "labelled_share",
                         "unlabelled_share",
                         F.sum(term).over(Window.partitionBy("column_name")).alias("psi"))


def feature_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decile shares and stability index of the numeric inputs, rows to score against the
    training rows."""
    return drift_report(labelled_rows(spark, base_dir, DRIFT_COLUMNS),
                        unlabelled_rows(spark, base_dir, DRIFT_COLUMNS), DRIFT_COLUMNS)


def _long_sql(source: str) -> str:
    parts = [f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM {source}"
             for c in DRIFT_COLUMNS]
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE value IS NOT NULL"


FEATURE_DRIFT_REPORT_SQL = with_ctes(
    LABELLED_CTE, UNLABELLED_CTE,
    f"lv AS ({_long_sql('labelled')})", f"uv AS ({_long_sql('unlabelled')})",
    "edges AS (SELECT column_name, quantile_cont(value, "
    f"[{', '.join(str(p) for p in DECILES)}]) AS e FROM lv GROUP BY 1)",
    "lb AS (SELECT column_name, len(list_filter(e, lambda x: x < value)) AS bin "
    "FROM lv JOIN edges USING (column_name))",
    "ub AS (SELECT column_name, len(list_filter(e, lambda x: x < value)) AS bin "
    "FROM uv JOIN edges USING (column_name))",
    "ls AS (SELECT column_name, bin, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY column_name) "
    "AS s FROM lb GROUP BY 1, 2)",
    "us AS (SELECT column_name, bin, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY column_name) "
    "AS s FROM ub GROUP BY 1, 2)",
    f"grid AS (SELECT column_name, b.range AS bin FROM edges, range({N_BINS}) b)",
    "shares AS (SELECT g.column_name, g.bin, COALESCE(ls.s, 0) AS l, COALESCE(us.s, 0) AS u "
    "FROM grid g LEFT JOIN ls USING (column_name, bin) LEFT JOIN us USING (column_name, bin))",
) + (
    "SELECT column_name, CAST(bin AS INTEGER) AS bin, l AS labelled_share, "
    "u AS unlabelled_share, SUM((greatest(u, 0.0001) - greatest(l, 0.0001)) * "
    "ln(greatest(u, 0.0001) / greatest(l, 0.0001))) OVER (PARTITION BY column_name) AS psi "
    "FROM shares")
