"""Table profiling: null shares, per-column counts and numeric summaries, for any table."""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUARTILES = (0.25, 0.5, 0.75)
# Rank accuracy of the approximate quantiles (relative error 1 / accuracy).
APPROX_ACCURACY = 10_000
HLL_LG_K = 12


def _is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                              T.DecimalType))


def _empty(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    return c.isNull() | F.isnan(c) if _is_float(field.dataType) else c.isNull()


def _filled(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    return F.when(~F.isnan(c), c) if _is_float(field.dataType) else c


def table_profile(table: DataFrame) -> DataFrame:
    """Rows, columns and the percentage of empty cells (null, or NaN in floating columns)."""
    fields = table.schema.fields
    ncols = len(fields)
    empty = [F.count_if(_empty(f)) for f in fields]
    total_empty = sum(empty[1:], empty[0]) if empty else F.lit(0)
    rows = F.count(F.lit(1))
    pct = F.when(rows == 0, F.lit(0.0)).otherwise(total_empty * F.lit(100.0) / (rows * F.lit(ncols)))
    return table.agg(rows.alias("rows"), F.lit(ncols).cast("bigint").alias("columns"), pct.alias("null_cell_percent"))


def _sketchable(field: T.StructField) -> Column:
    """A value of the column that the HLL sketch accepts, distinct exactly when the values are."""
    c = _filled(field)
    dtype = field.dataType
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast("bigint")
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return c
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("bigint")
    if _is_float(dtype):
        # -0.0 and 0.0 are one value, as in exact distinct counts.
        return F.when(c == 0, F.lit("0")).otherwise(c.cast("string"))
    return F.to_json(F.struct(c)) if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)) else c.cast("string")


def column_profile(table: DataFrame, approx: bool = False) -> DataFrame:
    """One row per column: position, name, SQL type, empty and filled counts, distinct filled values.

    All columns are counted in one aggregate.  With ``approx`` the distinct
    counts come from mergeable HLL sketches, exact for small counts.
    """
    fields = table.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        aggs.append(F.count_if(_empty(f)).alias(f"n{i}"))
        if approx:
            est = F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(f), HLL_LG_K))
            aggs.append(est.alias(f"d{i}"))
        else:
            aggs.append(F.countDistinct(_filled(f)).alias(f"d{i}"))
    counted = table.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    rows = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"n{i}").alias("nulls"),
            (F.col("rows") - F.col(f"n{i}")).alias("non_nulls"),
            F.least(F.coalesce(F.col(f"d{i}"), F.lit(0)), F.col("rows") - F.col(f"n{i}")).alias("distinct_values"),
        )
        for i, f in enumerate(fields)
    ])
    return counted.select(F.inline(rows)).orderBy("position")


def numeric_fields(table: DataFrame) -> list[tuple[int, T.StructField]]:
    return [(i + 1, f) for i, f in enumerate(table.schema.fields) if _is_numeric(f.dataType)]


def _long_values(table: DataFrame, fields) -> DataFrame:
    """Numeric columns stacked as (position, column_name, v double), empty values dropped."""
    cells = F.array(*[
        F.struct(F.lit(pos).alias("position"), F.lit(f.name).alias("column_name"),
                 F.col(f"`{f.name}`").cast("double").alias("v"))
        for pos, f in fields
    ])
    return table.select(F.inline(cells)).filter(F.col("v").isNotNull() & ~F.isnan("v"))


def summary_stats(table: DataFrame, approx: bool = False) -> DataFrame:
    """Per numeric column: count, mean, sample deviation, min, quartiles and max.

    Null and NaN values are ignored.  Quartiles interpolate between the sorted
    values at rank p * (count - 1).  They are found exactly without sorting a
    column in one task: approximate quantiles bracket each target rank, only
    values inside the brackets are counted per distinct value, and the rank is
    read off the running counts.  With ``approx`` the approximate quantiles
    are returned directly.
    """
    fields = numeric_fields(table)
    schema = ("position int, column_name string, count bigint, mean double, stddev double, min double, "
              "q25 double, q50 double, q75 double, max double")
    if not fields:
        return table.sparkSession.createDataFrame([], schema)
    cells = _long_values(table, fields)
    probes = sorted({min(1.0, max(0.0, p + d)) for p in QUARTILES for d in (-3.0 / APPROX_ACCURACY, 0.0,
                                                                              3.0 / APPROX_ACCURACY)})
    stats = cells.groupBy("position", "column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.percentile_approx("v", probes, APPROX_ACCURACY).alias("_probe"),
    )
    if approx:
        mid = {p: probes.index(p) for p in QUARTILES}
        out = stats.select(
            "position", "column_name", "count", "mean", "stddev", "min",
            *[F.col("_probe")[mid[p]].alias(f"q{int(p * 100)}") for p in QUARTILES], "max",
        )
    else:
        out = _exact_quartiles(cells, stats, probes)
    # Columns whose values are all empty still get a row, with null statistics.
    names = table.sparkSession.createDataFrame([(pos, f.name) for pos, f in fields], "position int, column_name string")
    return (
        names.join(out, ["position", "column_name"], "left")
        .select(
            "position", "column_name", F.coalesce(F.col("count"), F.lit(0)).alias("count"), "mean",
            F.when(F.col("count") >= 2, F.col("stddev")).alias("stddev"), "min", "q25", "q50", "q75", "max",
        )
        .orderBy("position")
    )


def _exact_quartiles(cells: DataFrame, stats: DataFrame, probes: list[float]) -> DataFrame:
    """Quartiles per column from one aggregation of its cells.

    Values inside a bracket are counted one by one, all others per gap between
    the brackets.  So at most one value in 500 is ranked, each once.
    """
    near = 3.0 / APPROX_ACCURACY
    probe = lambda q: F.col("_probe")[probes.index(min(1.0, max(0.0, q)))]
    places = range(len(QUARTILES))
    brackets = stats.select("position", *[probe(QUARTILES[i] - near).alias(f"lo{i}") for i in places],
                            *[probe(QUARTILES[i] + near).alias(f"hi{i}") for i in places])
    v = F.col("v")
    inside = reduce(or_, [v.between(F.col(f"lo{i}"), F.col(f"hi{i}")) for i in places])
    gap = sum((v > F.col(f"hi{i}")).cast("int") for i in places)
    # The brackets are bounded: one row per numeric column.
    groups = cells.join(F.broadcast(brackets), "position").groupBy(
        "position", F.when(inside, v).alias("value"), F.when(~inside, gap).alias("gap")
    ).agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("least"), F.max("v").alias("most"))
    column = Window.partitionBy("position")
    ranked = groups.select(
        "position", "n", "least", "most", F.sum("n").over(column).alias("count"),
        F.sum("n").over(column.orderBy("least").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("upto"),
    )
    start = F.col("upto") - F.col("n")

    def at(rank: Column) -> Column:
        """The value at a rank counted from 0; a rank just outside a bracket is the first or last of its gap."""
        value = F.when(rank == start, F.col("least")).otherwise(F.col("most"))
        return F.max(F.when((rank >= start) & (rank < F.col("upto")), value))

    ranks = [F.lit(q) * (F.col("count") - 1) for q in QUARTILES]
    found = ranked.groupBy("position", "count").agg(
        *[at(F.floor(r)).alias(f"low{i}") for i, r in enumerate(ranks)],
        *[at(F.floor(r) + 1).alias(f"high{i}") for i, r in enumerate(ranks)],
    )

    def between(i: int) -> Column:
        low, high, part = F.col(f"low{i}"), F.col(f"high{i}"), ranks[i] - F.floor(ranks[i])
        # Between minus infinity and a number lies minus infinity, which the sum below would make NaN.
        settled = (part == 0) | (low == high) | ((low == -math.inf) & (high < math.inf))
        return F.when(settled, low).otherwise(low + (high - low) * part)

    quartiles = found.select("position", *[between(i).alias(f"q{int(q * 100)}") for i, q in enumerate(QUARTILES)])
    return stats.drop("_probe").join(quartiles, "position", "left")


def table_digest(table: DataFrame, small: int = 50, sample: int = 20, order: list[str] | None = None) -> DataFrame:
    """A bounded digest of a table for a prompt: every row when small, else count, statistics and a sample.

    One row per digest part (``part``, ``body`` as JSON text): ``row`` parts
    for a small table; otherwise a ``count`` part, one ``stats`` part per
    numeric column and ``sample`` parts holding the first rows in key order.
    """
    order = order or [table.columns[0]]
    n = table.count()
    rows = table.orderBy(*order).limit(small if n <= small else sample)
    as_rows = rows.select(F.lit("row" if n <= small else "sample").alias("part"),
                          F.to_json(F.struct(*[F.col(f"`{c}`") for c in table.columns])).alias("body"))
    if n <= small:
        return as_rows
    stats = summary_stats(table, approx=True).select(
        F.lit("stats").alias("part"), F.to_json(F.struct("*")).alias("body"))
    count = table.sparkSession.createDataFrame([("count", f'{{"rows":{n}}}')], "part string, body string")
    return count.unionByName(stats).unionByName(as_rows)
