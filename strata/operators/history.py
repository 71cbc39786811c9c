"""Slowly changing dimensions.

``scd2_history`` turns sequenced observations of entities into type-2
versions with ``__START_AT`` and ``__END_AT``. Duplicate observations of a key
and sequence value are first collapsed by an aggregate (partially combined
before its shuffle), so a key reaches the windows with at most one row per
snapshot date even when it is hot (for example a blank id shared by many
rows). The windows and the version grouping then share one hash partitioning
on the key. Change detection compares structs null-safely instead of hashes,
since hashes of swapped NULLs collide.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "__START_AT"
END = "__END_AT"

#: The sequence values at which a version was observed, in order.
SEEN = "__seen"

#: Stored bytes that one task takes when histories are extended; in memory they are a multiple of it.
TASK_BYTES = 16 << 20


def scd2_history(
    df: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    tracked: Sequence[str] | None = None,
    untracked: Sequence[str] = (),
    touched: str | None = None,
) -> DataFrame:
    """Type-2 history of ``df``.

    - Tracked columns default to every column but keys, ``sequence_by`` and
      ``untracked``. Arrays compare element by element.
    - Observations sharing a key and sequence value collapse to one: identical
      ones count once; differing ones resolve to the greatest tracked values
      compared in column order, NULL lowest.
    - A version opens at the first observation and wherever the tracked values
      differ null-safely from the previous observation (A, B, A is three).
    - ``__START_AT`` is the opening sequence value, ``__END_AT`` the next
      version's start or NULL. ``sequence_by`` and untracked columns hold the
      last value seen within the version.
    - Keys absent from later observations stay open (no deletes).
    - ``touched`` may name a boolean column that marks rows: then only keys with
      a marked row are in the result.
    """
    keys = list(keys)
    if tracked is None:
        skip = set(keys) | {sequence_by, touched} | set(untracked)
        tracked = [c for c in df.columns if c not in skip]
    tracked = list(tracked)
    untracked = list(untracked)
    out_cols = [c for c in df.columns if c != touched]
    marks = [F.max(touched).alias("__touched")] if touched else []

    # Collapse observations sharing key and sequence value with an aggregate,
    # which combines partially before its shuffle: afterwards a key has at
    # most one row per sequence value, however many raw rows it had.
    tracked_struct = F.struct(*[F.col(c) for c in tracked])
    best = F.max(F.struct(tracked_struct.alias("__t"), *[F.col(c) for c in untracked])).alias("__best")
    obs = (
        df.where(F.col(sequence_by).isNotNull())
        .groupBy(*keys, sequence_by)
        .agg(best, *marks)
        .select(*keys, sequence_by, *[F.col(f"__best.__t.{c}").alias(c) for c in tracked],
                *[F.col(f"__best.{c}").alias(c) for c in untracked], *["__touched"] * len(marks))
    )

    by_key = Window.partitionBy(*keys).orderBy(sequence_by)
    if touched:
        whole = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        obs = obs.withColumn("__touched", F.max("__touched").over(whole)).where("__touched").drop("__touched")
    last = F.struct(F.col(sequence_by), *[F.col(c) for c in untracked])
    versions = _versions(obs, keys, sequence_by, tracked, last)
    return versions.select(*[F.col(f"__last.{c}").alias(c) if c == sequence_by or c in untracked else F.col(c) for c in out_cols], START, END)


def _versions(obs: DataFrame, keys: Sequence[str], order: str, tracked: Sequence[str], last: Column) -> DataFrame:
    """The first row of every version with START, END and, as ``__last``, what ``last`` is in the version's last row.

    ``obs`` has one row per key and ``order`` value. All windows use one sort.
    """
    by_key = Window.partitionBy(*keys).orderBy(order)
    whole = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    value = F.struct(*[F.col(c) for c in tracked])
    marked = obs.withColumns(
        {"__opens": ~F.lag(value).over(by_key).eqNullSafe(value), "__before": F.lag(last).over(by_key), "__final": F.last(last).over(whole)}
    )
    return marked.where("__opens").withColumns(
        {START: F.col(order), END: F.lead(order).over(by_key), "__last": F.coalesce(F.lead("__before").over(by_key), "__final")}
    )


def current_rows(dim: DataFrame) -> DataFrame:
    """Open versions only (``__END_AT`` is NULL)."""
    return dim.where(F.col(END).isNull())


def rows_matching(rows: DataFrame, touched: DataFrame, how: str) -> DataFrame:
    """Rows with a key in ``touched`` (``left_semi``) or without one (``left_anti``); NULL keys match NULL keys."""
    keys = touched.select(*[F.col(k).alias(f"__touched_{k}") for k in touched.columns])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__touched_{k}")) for k in touched.columns])
    return rows.join(keys, same, how)


def renewed_history(
    observed: DataFrame, keys: Sequence[str], sequence_by: str, new: str, previous: DataFrame | None
) -> DataFrame:
    """``previous`` versions with the history of every key that has ``new`` rows rebuilt.

    ``observed`` holds all observations of these keys, and the boolean column
    ``new`` marks those that ``previous`` doesn't know yet. They are
    shuffled once, by key: picking the keys, collapsing observations and
    finding versions all work on that partitioning.
    """
    rebuilt = scd2_history(observed.repartition(*[F.col(k) for k in keys]), keys, sequence_by, touched=new)
    if previous is None:
        return rebuilt
    touched = observed.where(F.col(new) & F.col(sequence_by).isNotNull()).select(*keys)
    return rows_matching(previous, touched, "left_anti").unionByName(rebuilt)


def extended_history(new: DataFrame, keys: Sequence[str], sequence_by: str, previous: DataFrame | None, tasks: int) -> DataFrame:
    """``previous`` versions brought up to date with ``new`` observations, which may come late.

    Every version carries the sequence values at which it was observed, as the
    array :data:`SEEN`. So the versions stand for all earlier observations,
    which needn't be read again: a version is taken apart only if a new
    observation of its key isn't later than its last one. Keys without new
    observations keep their versions. Rows are shuffled once, to ``tasks``
    tasks by :func:`hash_of` their keys.
    """
    tracked = [c for c in new.columns if c not in (*keys, sequence_by)]
    columns = [*keys, *tracked, sequence_by]
    rows = new.where(F.col(sequence_by).isNotNull()).select(*columns, F.array(sequence_by).alias(SEEN), F.lit(True).alias("__new"))
    if previous is not None:
        rows = rows.unionByName(previous.select(*columns, SEEN, F.lit(False).alias("__new")))
    place = ["__place", *keys]
    value = F.struct(*[F.col(c) for c in tracked]).alias("value")

    def collapsed(df: DataFrame, *by: str) -> DataFrame:
        """One row per key and first day, with the greatest tracked values."""
        best = df.withColumn("__day", F.col(SEEN)[0]).groupBy(*place, *by, "__day").agg(F.max(F.struct(value, SEEN)).alias("__best"))
        return best.select(*place, *by, "__day", *[F.col(f"__best.value.{c}").alias(c) for c in tracked], f"__best.{SEEN}")

    dealt = collapsed(rows.withColumn("__place", hash_of(keys, tasks)).repartitionById(tasks, "__place"), "__new")
    first = F.min(F.when(F.col("__new"), F.col("__day"))).over(Window.partitionBy(*place))
    late = ~F.col("__new") & (first <= F.element_at(SEEN, -1))
    pieces = F.when(F.col("__late"), F.transform(SEEN, lambda day: F.array(day))).otherwise(F.array(SEEN))
    apart = dealt.withColumn("__late", late).select(*place, *tracked, F.explode(pieces).alias(SEEN))

    by_key = Window.partitionBy(*place).orderBy("__day").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    obs = collapsed(apart).withColumn("__all", F.flatten(F.collect_list(SEEN).over(by_key)))
    versions = _versions(obs, place, "__day", tracked, F.element_at(SEEN, -1))
    seen = F.filter("__all", lambda day: (day >= F.col(START)) & (F.col(END).isNull() | (day < F.col(END))))
    return versions.withColumns({SEEN: seen, sequence_by: F.col("__last")}).select(*new.columns, START, END, SEEN)


def hash_of(keys: Sequence[str], n: int) -> Column:
    """A number below ``n`` by a row's keys. For a multiple of ``n`` it tells the one for ``n``: its remainder."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(n)).cast("int")


def tasks_for(size: int, buckets: int) -> int:
    """Tasks for ``size`` bytes of stored rows: a multiple of ``buckets``, so that each task's rows are in one bucket."""
    return buckets * (1 + size // (buckets * TASK_BYTES))


def static_dimension(df: DataFrame, dedup_cols: Sequence[str], pick: Sequence[str] = ()) -> DataFrame:
    """One row per distinct ``dedup_cols``; other columns from one of its rows.

    The surviving values of ``pick`` columns are their maximum within the
    group, so the choice is repeatable whatever the partitioning.
    """
    return df.groupBy(*dedup_cols).agg(*[F.max(c).alias(c) for c in pick]).select(*dedup_cols, *pick)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """Type-1 upsert: the row with the greatest ``order`` values per key.

    Implemented as an aggregate of ``max_by`` over a struct, which combines
    partially on the map side, so a hot key is reduced before the shuffle.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in others]), order_struct).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others]).select(*df.columns)
