"""Per-group statistics that do not collect a group into one task.

A single country can hold a large share of all lines, so exact order
statistics cannot rely on a window or a collected list per group. The exact
median is selected by counting values in ever narrower ranges. Clipping runs on
summaries of ranges, and only ranges that a bound cuts through are looked into.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercator.sinks.intermediate import computed_once

# Ranges that the values of a group are counted in at once.
MEDIAN_BINS = 1 << 14

# Parts that a range is cut into when a clipping bound falls inside it.
CUT_PARTS = 256


def finite_or_nan_free(value: Column, finite_only: bool) -> Column:
    if finite_only:
        return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return value.isNotNull() & ~F.isnan(value)


def exact_median_by(df: DataFrame, keys: list[str], value: str, bins: int = MEDIAN_BINS) -> DataFrame:
    """Exact median of `value` per key, NaN ignored: (keys..., n_values, median_value).

    Groups whose values are all NaN get n_values 0 and a NULL median. The
    median of an even count is the mean of the two middle values.

    Values are counted by range, the range that holds the middle is cut into
    `bins` again, and so on until its values are all equal. Each pass combines
    the counts before the shuffle, so a group of any size costs no task more
    than `bins` rows, and only values in the range that is left are read again.
    """
    v = F.col(value).cast("double")
    # Orders of magnitude first; infinities are ranges of their own.
    size = F.signum("__v") * F.log1p(F.abs("__v"))
    first = F.when(F.abs("__v") == F.lit(float("inf")), F.signum("__v") * bins).otherwise(F.floor(size * (bins / 2 / 710)))
    values = df.select(*keys, F.when(~F.isnan(v), v).alias("__v"))
    counted = values.groupBy(*keys, first.cast("long").alias("__bin")).agg(*_counted())
    totals = computed_once(counted, "value-ranges")
    groups = totals.groupBy(*keys).agg(F.sum("__n").alias("n_values"))
    low, high = F.expr("(n_values + 1) div 2"), F.expr("n_values div 2 + 1")
    wanted = groups.filter("n_values > 0").select(*keys, low.alias("__low"), high.alias("__high"))
    found = []
    while True:
        step = computed_once(_middle_ranges(totals, wanted, keys), "middle-ranges")
        found.append(step.filter("__median is not null").select(*keys, F.col("__median").alias("median_value")))
        wanted = step.filter("__median is null").drop("__median")
        if wanted.isEmpty():
            break
        inside = [values[k].eqNullSafe(wanted[k]) for k in keys] + [F.col("__v").between(F.col("__from"), F.col("__to"))]
        left = values.join(wanted, reduce(and_, inside)).select(*(values[k] for k in keys), "__v", "__from", "__to")
        values = computed_once(left, "middle-values")
        within = (F.col("__v") / 2 - F.col("__from") / 2) / (F.col("__to") / 2 - F.col("__from") / 2)
        totals = values.groupBy(*keys, F.floor(within * bins).alias("__bin")).agg(*_counted())
        values = values.select(*keys, "__v")
        wanted = wanted.select(*keys, "__low", "__high")
    medians = reduce(DataFrame.unionByName, found)
    matched = reduce(and_, (groups[k].eqNullSafe(medians[k]) for k in keys))
    return groups.join(medians, matched, "left").select(*(groups[k] for k in keys), "n_values", "median_value")


def _counted() -> list[Column]:
    return [F.count("__v").alias("__n"), F.min("__v").alias("__from"), F.max("__v").alias("__to")]


def _middle_ranges(totals: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """The median of each key, or the range (__from, __to) that holds both middle values and their ranks in it."""
    before = F.sum("__n").over(Window.partitionBy(*keys).orderBy("__bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("__n")
    placed = totals.filter("__n > 0").withColumn("__before", before)
    matched = reduce(and_, (placed[k].eqNullSafe(wanted[k]) for k in keys))
    near = placed.join(wanted, matched).select(*(placed[k] for k in keys), "__n", "__from", "__to", "__before", "__low", "__high")
    near = near.filter("__before < __high and __before + __n >= __low")
    merged = near.groupBy(*keys).agg(
        F.count("*").alias("__ranges"), F.min("__from").alias("__from"), F.max("__to").alias("__to"),
        F.min("__before").alias("__before"), F.first("__low").alias("__low"), F.first("__high").alias("__high"),
        # Middle values in different ranges are the end of one and the start of the next.
        F.min("__to").alias("__end"), F.max("__from").alias("__start"),
    )
    median = F.when(F.col("__ranges") > 1, F.col("__end") / 2 + F.col("__start") / 2).when(F.col("__from") == F.col("__to"), F.col("__from"))
    ranks = [(F.col(r) - F.col("__before")).alias(r) for r in ("__low", "__high")]
    return merged.select(*keys, "__from", "__to", *ranks, median.alias("__median"))


def approx_median_by(df: DataFrame, keys: list[str], value: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median per key (rank error about 1/accuracy), NaN ignored.

    `percentile_approx` keeps a mergeable sketch, so partial aggregation
    combines a hot key map-side.
    """
    vals = df.filter(~F.isnan(value))
    return vals.groupBy(*keys).agg(
        F.count(value).alias("n_values"),
        F.percentile_approx(value, 0.5, accuracy).alias("approx_median"),
    )


def approx_quantiles_by(
    df: DataFrame, keys: list[str], value: str, probs: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles per key, one column per entry of `probs`, NaN ignored."""
    vals = df.filter(~F.isnan(value))
    names = list(probs)
    agg = vals.groupBy(*keys).agg(
        F.count(value).alias("n_values"),
        F.percentile_approx(value, [probs[n] for n in names], accuracy).alias("__q"),
    )
    return agg.select(*keys, "n_values", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def clipped_mean_by(df: DataFrame, keys: list[str], value: str, k: float = 3.0, parts: int = CUT_PARTS) -> DataFrame:
    """Mean per key after repeatedly removing values more than k population sd from the mean.

    Each pass computes mean and population sd of the kept values and removes
    those beyond k sd; it stops after the first pass that removes nothing.
    Only finite values take part; a key without any has no row. Returns
    (keys..., n_values, n_kept, clipped_mean, passes).

    Values are summarised by range (count, mean, squared deviations, ends),
    combined before the shuffle, and all passes of a key run on its summaries.
    That is exact unless a bound falls inside a range. Such ranges are cut into
    `parts`, from the values in them, and the key's passes run again. So groups
    of any size take the same path. `k` must be above 1: some value then always
    lies within k sd, and no group is emptied.
    """
    if k <= 1:
        raise ValueError("k must be above 1")
    finite = df.select(*keys, F.col(value).cast("double").alias("__v")).filter(finite_or_nan_free(F.col("__v"), True))
    values = computed_once(finite, "clipped-values")
    ranges = values.groupBy(*keys, _magnitude().alias("__bin")).agg(_summary())
    done = []
    while True:
        step = computed_once(_clip_summaries(ranges, keys, k), "clipped-ranges")
        done.append(step.filter("not exists(__cut, c -> c)").select(*keys, "n_values", "n_kept", "clipped_mean", "passes"))
        running = step.filter("exists(__cut, c -> c)")
        if running.isEmpty():
            return reduce(DataFrame.unionByName, done)
        each = running.select(*keys, F.explode(F.arrays_zip("__ranges", "__cut")).alias("__r")).select(*keys, "__r.*")
        cut = each.filter("__cut").select(*keys, "__ranges.from", "__ranges.to")
        inside = [values[c].eqNullSafe(cut[c]) for c in keys] + [F.col("__v").between(F.col("from"), F.col("to"))]
        within = (F.col("__v") / 2 - F.col("from") / 2) / (F.col("to") / 2 - F.col("from") / 2)
        found = values.join(cut, reduce(and_, inside)).select(*(values[c] for c in keys), "__v", "from", F.floor(within * parts).alias("__bin"))
        finer = found.groupBy(*keys, "from", "__bin").agg(_summary())
        ranges = each.filter("not __cut").select(*keys, F.col("__ranges").alias("__range")).unionByName(finer.select(*keys, "__range"))


def _magnitude() -> Column:
    """Ranges of values that differ by about a percent at most, or lie near zero."""
    return F.floor(F.signum("__v") * F.log1p(F.abs("__v")) * 100)


def _summary() -> Column:
    low, high = F.min("__v"), F.max("__v")
    mean = F.when(low == high, low).otherwise(F.avg("__v"))
    squares = F.when(low == high, 0.0).otherwise(F.var_pop("__v") * F.count("__v"))
    return F.struct(F.count("__v").alias("n"), mean.alias("mean"), squares.alias("squares"), low.alias("from"), high.alias("to")).alias("__range")


def _clip_summaries(ranges: DataFrame, keys: list[str], k: float) -> DataFrame:
    """All passes of each key on its ranges: the result, the ranges, and which of them a bound cut through (__cut).

    A range that is cut goes by its mean, and the ranges beside it count as cut
    too, so that one run finds nearly all ranges that need to be looked into.
    """
    grouped = ranges.groupBy(*keys).agg(F.collect_list("__range").alias("__ranges"))

    def clip(batches):
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            n, mean, squares, low, high = (f.to_numpy(zero_copy_only=False) for f in lists.flatten().flatten())
            sizes, rows = lists.value_lengths().to_numpy(), batch.num_rows
            of, first = np.repeat(np.arange(rows), sizes), np.cumsum(sizes) - sizes
            kept, cut, running = np.ones(len(n), bool), np.zeros(len(n), bool), np.ones(rows, bool)
            passes, n_kept, centre = np.zeros(rows, np.int32), np.zeros(rows, np.int64), np.zeros(rows)
            while running.any():
                weight = n * kept
                n_kept = np.add.reduceat(weight, first)
                centre = np.add.reduceat(weight * mean, first) / n_kept
                # Rounding must not move the mean of equal values off them.
                least, most = np.where(kept, low, np.inf), np.where(kept, high, -np.inf)
                centre = np.clip(centre, np.minimum.reduceat(least, first), np.maximum.reduceat(most, first))
                spread = np.add.reduceat(kept * squares + weight * (mean - centre[of]) ** 2, first) / n_kept
                reach = np.nan_to_num(k * np.sqrt(spread), nan=np.inf, posinf=np.inf)[of]
                low_in, high_in = np.abs(low - centre[of]) <= reach, np.abs(high - centre[of]) <= reach
                one_side = (low > centre[of]) | (high < centre[of])
                split = kept & running[of] & ((low_in != high_in) | ~(low_in | one_side))
                out = kept & running[of] & np.where(split, np.abs(mean - centre[of]) > reach, ~low_in)
                passes += running
                cut |= split
                kept &= ~out
                running &= np.logical_or.reduceat(out, first)
            order = np.lexsort((low, of))
            in_order, same_key = cut[order], np.diff(of[order]) == 0
            near = np.append(False, in_order[:-1] & same_key) | np.append(in_order[1:] & same_key, False)
            cut[order] |= near & (low < high)[order]
            flags = pa.ListArray.from_arrays(pa.array(np.append(first, len(n)), pa.int32()), pa.array(cut))
            n_values = np.add.reduceat(n, first)
            results = [pa.array(n_values), pa.array(n_kept), pa.array(centre), pa.array(passes), flags]
            yield pa.RecordBatch.from_arrays([*batch.columns, *results], [*batch.schema.names, "n_values", "n_kept", "clipped_mean", "passes", "__cut"])

    schema = T.StructType(grouped.schema.fields + T.StructType.fromDDL("n_values long, n_kept long, clipped_mean double, passes int, __cut array<boolean>").fields)
    return grouped.mapInArrow(clip, schema)


def linear_trend_by(df: DataFrame, keys: list[str], x: str, y: str, at: float, min_points: int = 3) -> DataFrame:
    """Least-squares line y = intercept + slope * x per key, and its value at `at`."""
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_years"),
            F.regr_slope(y, x).alias("slope"),
            F.regr_intercept(y, x).alias("intercept"),
        )
        .filter(F.col("n_years") >= min_points)
        .withColumn("forecast", F.col("intercept") + F.col("slope") * F.lit(float(at)))
    )
