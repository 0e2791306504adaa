"""Keyed upserts and type 1 merges expressed as joins.

Parquet tables cannot be updated in place, so a change is a function from the
current state and a source to the next state, which the caller writes to a new
location. Columns are chosen by a presence marker, never by coalescing, so a
NULL in the source overwrites a stored value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderyard.functions.dates import stamp
from orderyard.operators.keys import assign_dense_ids, max_id


class RepeatedKeyError(ValueError):
    """A merge source holds a key more than once, so the merge would be ambiguous."""


def _key_condition(left: DataFrame, right: DataFrame, left_keys, right_keys, null_safe: bool) -> Column:
    cond = None
    for lk, rk in zip(left_keys, right_keys):
        part = left[lk].eqNullSafe(right[rk]) if null_safe else (left[lk] == right[rk])
        cond = part if cond is None else cond & part
    return cond


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select([F.col(c).alias(prefix + c) for c in df.columns])


def upsert_by_key(cur: DataFrame | None, src: DataFrame, keys: list[str], as_of: str, *,
                  id_col: str | None = None, update_cols: list[str] = (),
                  insert_cols: list[str] = (), order_col: str | None = None,
                  null_safe: bool = False, restamp: bool = True,
                  start_id: int | None = None, changes_only: bool = False) -> DataFrame:
    """Next state of a keyed table after applying `src` (one row per key).

    New keys are inserted, with dense ids after the current maximum in ascending
    key order when `id_col` is given. Existing keys keep their ids and
    `insert_cols`, and take the source's `update_cols` unless `order_col` is
    given and the stored row is newer. Every matched row is restamped with
    `as_of`, even when no value changed. With `changes_only` the result holds only
    the rows that the source names; `with_changes` puts them over the state.
    """
    update_cols, insert_cols = list(update_cols), list(insert_cols)
    carried = keys + insert_cols + update_cols + ([order_col] if order_col else [])
    ids = [id_col] if id_col else []
    src = src.select(*carried)
    stamped = stamp(as_of)
    tail = ["tbl_last_dt"] if restamp else []

    def with_ids(rows: DataFrame, start) -> DataFrame:
        rows = assign_dense_ids(rows, keys, id_col, start) if id_col else rows
        if restamp:
            rows = rows.withColumn("tbl_last_dt", stamped)
        return rows.select(*ids, *carried, *tail)

    if cur is None:
        return with_ids(src, start_id or 0)

    s = _prefixed(src, "_s_").withColumn("_s_present", F.lit(True))
    cur = cur.withColumn("_present", F.lit(True))
    cond = _key_condition(cur, s, keys, ["_s_" + k for k in keys], null_safe)
    # Without ids, one join gives new rows too; with them, new rows are numbered apart.
    if changes_only:
        how = "inner" if id_col else "right"
    else:
        how = "left" if id_col else "full_outer"
    joined = cur.join(s, cond, how)
    matched, is_new = F.col("_s_present").isNotNull(), F.col("_present").isNull()
    take_src = matched
    if order_col:
        take_src = matched & (is_new | (F.col("_s_" + order_col) >= F.col(order_col)))
    chosen = update_cols + ([order_col] if order_col else [])
    existing = joined.select(
        *ids, *[F.when(is_new, F.col("_s_" + c)).otherwise(F.col(c)).alias(c) for c in keys + insert_cols],
        *[F.when(take_src, F.col("_s_" + u)).otherwise(F.col(u)).alias(u) for u in chosen],
        *([F.when(matched, stamped).otherwise(F.col("tbl_last_dt")).alias("tbl_last_dt")] if restamp else []),
    )
    if not id_col:
        return existing.select(*carried, *tail)
    new_rows = src.join(cur, _key_condition(src, cur, keys, keys, null_safe), "left_anti")
    start = start_id if start_id is not None else (max_id(cur, id_col) if id_col else 0)
    return existing.select(*ids, *carried, *tail).unionByName(with_ids(new_rows, start))


def with_changes(whole: DataFrame, changes: list[DataFrame], keys: list[str]) -> DataFrame:
    """A table with later changes put over it, the newest last; nulls in keys are equal.

    Only changed rows are grouped, and the whole table is read once, so the cost
    of a lookup hardly grows while the changes are few.
    """
    if not changes:
        return whole
    recent = changes[0]
    if len(changes) > 1:
        row = F.struct(*[c for c in whole.columns if c not in keys])
        recent = reduce(DataFrame.unionByName, [c.withColumn("_nth", F.lit(n)) for n, c in enumerate(changes)])
        recent = recent.groupBy(*keys).agg(F.max_by(row, "_nth").alias("_row")).select(*keys, "_row.*")
    changed = _prefixed(recent.select(*keys), "_c_")
    kept = whole.join(changed, _key_condition(whole, changed, keys, ["_c_" + k for k in keys], True), "left_anti")
    return kept.unionByName(recent)


def check_unique(src: DataFrame, keys: list[str], what: str) -> None:
    """Raise RepeatedKeyError when any key occurs more than once in a merge source."""
    repeated = src.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise RepeatedKeyError(f"{what}: merge source repeats key {repeated[0].asDict()}")


def merge_type1(cur: DataFrame | None, src: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Type 1 merge: matched keys take every source column (NULLs included), new keys
    are inserted, target rows absent from the source stay as they were. Never deletes."""
    src = src.select(*columns)
    if cur is None:
        return src
    s = _prefixed(src, "_s_").withColumn("_s_present", F.lit(True))
    joined = cur.select(*columns).join(
        s, _key_condition(cur, s, keys, ["_s_" + k for k in keys], False), "full_outer")
    present = F.col("_s_present").isNotNull()
    return joined.select([F.when(present, F.col("_s_" + c)).otherwise(F.col(c)).alias(c)
                          for c in columns])
