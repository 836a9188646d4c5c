"""Column profiles that merge: exact counts beside sketches of the distinct values and of the numbers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the distinct-count sketch (its usual error is 1.04 / sqrt(2 ** HLL), 0.6 %) and of the quantile
#: sketch (ranks are within 0.4 % nearly always).
HLL, KLL = 15, 800
NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def profile_sketches(df: DataFrame) -> DataFrame:
    """One row per column with rows, NULLs and two sketches, from one scan.

    Each task sketches its own rows, so what moves is a few kilobytes for each
    task and column. Values are compared as text, behind a sign, for the sketch
    takes no empty text. Plain decimal numbers, with or
    without spaces around them, go into the quantile sketch too.
    """
    def sketched(name: str):
        text = F.col(f"`{name}`").cast("string")
        number = F.when(F.trim(text).rlike(NUMBER), F.trim(text).cast("double"))
        return F.struct(F.lit(name).alias("column_name"), F.count("*").alias("rows"), F.count_if(text.isNull()).alias("nulls"),
                        F.hll_sketch_agg(F.concat(F.lit("="), text), HLL).alias("values"), F.count(number).alias("numbers"),
                        F.kll_sketch_agg_double(number, KLL).alias("ranks"))
    return df.agg(F.array(*map(sketched, df.columns)).alias("c")).select(F.inline("c"))


def merge_sketches(*profiles: DataFrame) -> DataFrame:
    """The sketches of all rows behind several profiles, in any order, without those rows."""
    return reduce(DataFrame.unionByName, profiles).groupBy("column_name").agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"), F.hll_union_agg("values").alias("values"),
        F.sum("numbers").alias("numbers"), F.kll_merge_agg_double("ranks", KLL).alias("ranks"))


def read_sketches(profiles: DataFrame) -> DataFrame:
    """Rows, NULLs, estimated distinct values and median number of each column; no numbers, no median."""
    middle = F.when(F.col("numbers") > 0, F.kll_sketch_get_quantile_double("ranks", F.lit(0.5)))
    return profiles.select("column_name", "rows", "nulls", F.hll_sketch_estimate("values").alias("distinct_values"),
                           middle.alias("median"))
