"""Column helpers shared by every operator.

CMS files publish averages per row, so totals are rebuilt by weighting: an
allowed total is the sum of ``services * avg_allowed``.  Products are summed as
exact decimals so that the result does not depend on partition order, and only
then cast to double.  Ratios use ``try_divide`` so that a zero or NULL
denominator gives NULL instead of an error under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c: Column | str, places: int = 2) -> Column:
    """Round half away from zero on a double.

    ``sign(x) * floor(|x| * 10^n + 0.5 + 1e-9) / 10^n``; the floor is taken as
    ``y - (y % 1)`` so that very large totals never overflow a long.  The small
    epsilon keeps values such as 1.005 (stored as 1.00499...) rounding up, the
    way a decimal reader expects.
    """
    x = col(c).cast("double")
    scale = float(10**places)
    y = F.abs(x) * F.lit(scale) + F.lit(0.5 + 1e-9)
    return F.signum(x) * (y - (y % F.lit(1.0))) / F.lit(scale)


def tcast(c: Column | str, dtype: str) -> Column:
    """Cast that yields NULL instead of failing on unparsable input."""
    return col(c).try_cast(dtype)


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double; NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def pct(part: Column | str, whole: Column | str, places: int = 1) -> Column:
    return rnd(F.lit(100.0) * ratio(part, whole), places)


def dbl(c: Column | str) -> Column:
    return col(c).cast("double")


def wsum(qty: Column | str, avg: Column | str) -> Column:
    """Exact decimal sum of ``qty * avg`` (a weighted total), still decimal."""
    return F.sum(col(qty) * col(avg))


def dsum(qty: Column | str, avg: Column | str) -> Column:
    """Weighted total as double."""
    return wsum(qty, avg).cast("double")


def lsum(c: Column | str) -> Column:
    """Integer sum as bigint (NULL when every input is NULL)."""
    return F.sum(col(c)).cast("bigint")


def band(value: Column | str, edges: Sequence[tuple[float, str]], otherwise: str,
         descending: bool = True) -> Column:
    """First matching band.

    With ``descending`` the edges are lower bounds tried in order
    (``value >= edge``); otherwise they are exclusive upper bounds
    (``value < edge``).  A NULL value falls to ``otherwise``.
    """
    v = col(value)
    expr = None
    for edge, label in edges:
        cond = v >= F.lit(edge) if descending else v < F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)


def clean(c: Column | str) -> Column:
    """Trim text; blank becomes NULL."""
    return F.nullif(F.trim(col(c)), F.lit(""))


def lookup(c: Column | str, mapping: dict[str, str], otherwise: str | None = None) -> Column:
    """Label of a key from a map, or ``otherwise`` when the key is unlisted."""
    label = F.lit(otherwise).cast("string")
    if not mapping:
        return label
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(m, col(c)), label)


def combine_rows(*frames: DataFrame) -> DataFrame:
    """Merge one-row frames with disjoint columns into a single row.

    Each frame is widened with NULLs for the other frames' columns, the frames
    are unioned and collapsed with ``max`` per column.  This is a tiny
    distributed aggregate, so no cross join is needed to line up scalars that
    come from different inputs.  An empty input leaves its columns NULL.
    """
    names: list[str] = []
    for f in frames:
        names.extend(c for c in f.columns if c not in names)
    u = frames[0]
    for f in frames[1:]:
        u = u.unionByName(f, allowMissingColumns=True)
    return u.agg(*[F.max(c).alias(c) for c in names])


def literal_rows(spark, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A small fixed table (rules, anchors, periods) written out in code."""
    return spark.createDataFrame(list(rows), schema)


def with_whole(df: DataFrame, keys: Sequence[str], aggs: dict[str, Column]) -> DataFrame:
    """Per-group aggregates beside the same aggregates over every row.

    One grouping-sets aggregate computes both the groups and the grand total,
    so a share whose whole is a distinct count (referrers) is exact; the
    total is then spread over the group rows with a window over the small
    aggregated result.  Group rows keep their own NULL key; the result has
    columns ``<name>`` and ``whole_<name>`` for each aggregate.
    """
    keys = list(keys)
    g = df.groupingSets([keys, []], *keys).agg(
        *[c.alias(n) for n, c in aggs.items()], F.grouping_id().alias("_gid"))
    from pyspark.sql import Window
    everything = Window.partitionBy()
    out = g
    for n in aggs:
        out = out.withColumn(f"whole_{n}",
                             F.max(F.when(F.col("_gid") != 0, F.col(n))).over(everything))
    return out.where(F.col("_gid") == 0).drop("_gid")
