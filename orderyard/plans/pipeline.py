"""Full and batched loads from the flat feeds into the normalized model.

A load publishes each table through a TableStore. With `restartable` puts, a
table already published under the same root is reused instead of rebuilt, so a
load stopped after any write finishes, when started again, with exactly the
tables one uninterrupted run writes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderyard.operators.lookup import spread
from orderyard.plans.feed import type_order_feed
from orderyard.plans.normalize import MODEL_TABLES, Model, apply_batch, dropped_keys, rows_with_keys, waiting_keys
from orderyard.sources.store import TableStore


@dataclass
class NormalizedLoad:
    typed: DataFrame     # every feed row, typed, with accepted and reject_reason
    model: Model
    dropped: DataFrame   # accepted rows that reach no order line

    @property
    def accepted(self) -> DataFrame:
        return self.typed.filter(F.col("accepted"))

    @property
    def rejects(self) -> DataFrame:
        return self.typed.filter(~F.col("accepted"))


def stage_feed(store: TableStore, feed: DataFrame, name: str = "stg_orders") -> DataFrame:
    """Type the raw feed once and publish it. Accepted rows and rejects lie side by
    side, as parting them into folders would sort every whole row first."""
    return store.write_once(name, lambda: type_order_feed(spread(feed)))


def restartable(store: TableStore):
    def put(name, build):
        return store.write_once(name, build)
    return put


def offered_rows(typed: DataFrame, waiting: DataFrame | None) -> DataFrame:
    """A batch's accepted rows, and those of earlier batches that still wait."""
    accepted = typed.filter(F.col("accepted"))
    return accepted if waiting is None else accepted.unionByName(waiting)


def store_waiting(store: TableStore, offered: DataFrame, model: Model) -> DataFrame:
    """Publish the rows that wait for a later batch."""
    keys = store.write_once("waiting_keys", lambda: waiting_keys(offered, model))
    return store.write_once("waiting", lambda: rows_with_keys(offered, keys))


def load_normalized(store: TableStore, feed: DataFrame, returns: DataFrame | None, as_of: str,
                    current: Model | None = None, waiting: DataFrame | None = None) -> NormalizedLoad:
    """Type, validate and upsert one feed (or batch) into the model under `store`."""
    typed = stage_feed(store, feed)
    offered = offered_rows(typed, waiting)
    model = apply_batch(offered, returns, current, as_of, restartable(store), stored=True)
    keys = store.write_once("dropped_keys", lambda: dropped_keys(offered, model))
    dropped = store.write_once("dropped", lambda: rows_with_keys(offered, keys))
    return NormalizedLoad(typed, model, dropped)


def load_tables(store: TableStore, feed: DataFrame, returns: DataFrame | None, as_of: str, tables: list[str]) -> Model:
    """Some tables of a full load. A later full load under the same root goes on from them."""
    return apply_batch(offered_rows(stage_feed(store, feed), None), returns, None, as_of, restartable(store), stored=True, tables=tables)


def load_customers_in_batches(spark: SparkSession, batches: list[tuple[DataFrame, str]], root: str) -> list[DataFrame]:
    """The customer table after each batch, made from the accepted rows without the other tables.

    No row has to wait for a later batch here: its customer is stored with its own
    batch, or the row has no segment and never gives one.
    """
    model, customers = None, []
    for n, (feed, as_of) in enumerate(batches, start=1):
        store = TableStore(spark, f"{root}/batch{n}")
        model = apply_batch(offered_rows(stage_feed(store, feed), None), None, model, as_of, restartable(store), stored=True, tables=["customer"])
        customers.append(model.customer)
    return customers


def load_in_batches(spark: SparkSession, batches: list[tuple[DataFrame, str]], returns: DataFrame | None,
                    root: str) -> list[NormalizedLoad]:
    """Apply feeds one after the other, each with its batch time.

    Rows that a batch could not place fully are offered again with the next one,
    so the last model holds what one load of all rows would give.
    """
    loads, waiting = [], None
    for n, (feed, as_of) in enumerate(batches, start=1):
        store = TableStore(spark, f"{root}/batch{n}")
        load = load_normalized(store, feed, returns, as_of, loads[-1].model if loads else None, waiting)
        if n < len(batches):
            offered = offered_rows(load.typed, waiting)
            waiting = store_waiting(store, offered, load.model)
        loads.append(load)
    return loads


def load_counts(load: NormalizedLoad) -> DataFrame:
    """Rows per normalized table, plus rejected feed rows and dropped accepted rows."""
    parts = [load.model.table(t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in MODEL_TABLES]
    parts.append(load.rejects.agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit("rejects").alias("table_name"), "row_count"))
    parts.append(load.dropped.agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit("dropped").alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
