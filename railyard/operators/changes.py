"""Change capture on a mutable table by timestamp cursor, and replaying a change log.

A poll reads the rows stamped strictly after the cursor, oldest first.  The
cursor lives in a state folder, one entry per finished poll, and is saved
only after the poll's rows are written, so a poll interrupted in between is
simply run again and replaces its own output.  An optional look-back window
re-reads rows stamped up to L before the cursor and drops versions already
sent, so rows committed late with an old timestamp are still sent once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railyard.operators.numbering import number_rows
from railyard.sources.files import path_exists

TS = "last_updated"
CURSOR_SCHEMA = T.StructType([T.StructField("poll", T.IntegerType()),
                              T.StructField("cursor", T.TimestampNTZType())])


def ts_literal(ts: dt.datetime):
    return F.lit(ts).cast("timestamp_ntz")


def changed_since(table: DataFrame, cursor: dt.datetime | None, ts_col: str = TS) -> DataFrame:
    """Rows stamped strictly after the cursor (all rows without one); the filter reaches the scan."""
    if cursor is None:
        return table
    return table.where(F.col(ts_col) > ts_literal(cursor))


def due_rows(table: DataFrame, last_poll: int, cursor: dt.datetime | None, ts_col: str = TS) -> DataFrame:
    """What the next poll sends: every row at first, then what is stamped after the cursor.

    Rows without a time go with the first poll only; see :func:`write_poll` for those that come later.
    """
    if last_poll and cursor is None:
        return table.where(F.col(ts_col).isNotNull())
    return changed_since(table, cursor, ts_col)


def number_changes(rows: DataFrame, ts_col: str = TS, key: str = "id") -> DataFrame:
    """Add ``seq``: 0, 1, 2, ... in ascending (timestamp, key)."""
    return number_rows(rows, [F.col(ts_col).asc(), F.col(key).asc()], name="seq")


def next_cursor(rows: DataFrame, cursor: dt.datetime | None, ts_col: str = TS) -> DataFrame:
    """One row: the next cursor (newest timestamp sent, never moving back) and rows sent."""
    prev = ts_literal(cursor) if cursor is not None else F.lit(None).cast("timestamp_ntz")
    newest = F.max(ts_col)
    nxt = F.when(newest.isNull(), prev).when(prev.isNull(), newest).otherwise(F.greatest(newest, prev))
    return rows.agg(nxt.alias("next_cursor"), F.count(F.lit(1)).alias("rows_sent"))


class CursorStore:
    """Cursor per finished poll, in ``state/cursors/poll=N`` (and sent versions in ``state/sent``)."""

    def __init__(self, spark: SparkSession, state: str):
        self.spark = spark
        self.state = state

    def last(self) -> tuple[int, dt.datetime | None]:
        """(number of the last finished poll, its cursor); (0, None) before the first."""
        folder = f"{self.state}/cursors"
        if not path_exists(self.spark, folder):
            return 0, None
        row = self.spark.read.schema(CURSOR_SCHEMA).parquet(folder).orderBy(F.col("poll").desc()).first()
        return (0, None) if row is None else (row["poll"], row["cursor"])

    def save(self, poll: int, cursor: dt.datetime | None) -> None:
        self.spark.createDataFrame([(poll, cursor)], CURSOR_SCHEMA).drop("poll").write.mode(
            "overwrite").parquet(f"{self.state}/cursors/poll={poll}")

    def sent(self, poll: int) -> DataFrame | None:
        folder = f"{self.state}/sent/poll={poll}"
        return self.spark.read.parquet(folder) if path_exists(self.spark, folder) else None

    def save_sent(self, poll: int, versions: DataFrame) -> None:
        versions.write.mode("overwrite").parquet(f"{self.state}/sent/poll={poll}")


def write_poll(table: DataFrame, state: str, out: str, lookback: dt.timedelta | None = None,
               key: str = "id", ts_col: str = TS) -> tuple[int, DataFrame, dt.datetime | None]:
    """Write the next poll's rows to ``out/poll=N``; returns (N, rows as written, new cursor).

    Nothing is saved to the state here: until :func:`commit_poll` runs, a
    rerun computes the same poll again and replaces this output.  With a
    look-back, rows without a time are also looked at in every poll, and each
    is sent once.
    """
    spark = table.sparkSession
    store = CursorStore(spark, state)
    last_poll, cursor = store.last()
    poll = last_poll + 1
    if lookback is None:
        rows = due_rows(table, last_poll, cursor, ts_col)
    else:
        rows = table
        if cursor is not None:
            rows = table.where((F.col(ts_col) > ts_literal(cursor - lookback)) | F.col(ts_col).isNull())
        sent = store.sent(last_poll)
        if sent is not None:
            sent = sent.select(F.col(key).alias("_key"), F.col(ts_col).alias("_at"))
            rows = rows.join(sent, (F.col(key) == F.col("_key")) & F.col(ts_col).eqNullSafe(F.col("_at")), "left_anti")
    target = f"{out}/poll={poll}"
    number_changes(rows, ts_col, key).write.mode("overwrite").parquet(target)
    written = spark.read.parquet(target)
    return poll, written, next_cursor(written, cursor, ts_col).first()["next_cursor"]


def commit_poll(spark: SparkSession, state: str, poll: int, written: DataFrame,
                new_cursor: dt.datetime | None, lookback: dt.timedelta | None = None,
                key: str = "id", ts_col: str = TS) -> None:
    """Save the cursor (and, with a look-back, the versions sent inside the window) after a poll."""
    store = CursorStore(spark, state)
    if lookback is not None:
        versions = written.select(key, ts_col)
        prior = store.sent(poll - 1)
        if prior is not None:
            versions = versions.unionByName(prior.select(key, ts_col))
        if new_cursor is not None:
            versions = versions.where((F.col(ts_col) > ts_literal(new_cursor - lookback)) | F.col(ts_col).isNull())
        store.save_sent(poll, versions.distinct())
    store.save(poll, new_cursor)


def capture_poll(table: DataFrame, state: str, out: str, lookback: dt.timedelta | None = None,
                 key: str = "id", ts_col: str = TS) -> tuple[int, DataFrame]:
    """Run the next poll of ``table``: write its rows to ``out/poll=N``, then save the cursor.

    Returns the poll number and its rows as written (with ``seq``).  With a
    look-back, rows stamped after ``cursor - lookback`` are read and versions
    (key, timestamp) already sent inside that window are left out; the sent
    versions still inside the window are kept with the cursor.
    """
    poll, written, new_cursor = write_poll(table, state, out, lookback, key, ts_col)
    commit_poll(table.sparkSession, state, poll, written, new_cursor, lookback, key, ts_col)
    return poll, written


def max_id(table: DataFrame, key: str = "id") -> int:
    """Greatest id in the table, 0 when it is empty (one scalar)."""
    return int(table.agg(F.coalesce(F.max(key), F.lit(0))).first()[0])


def apply_changes(base: DataFrame, changes: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The product table after applying the change log in ``change_seq`` order.

    INSERTs get consecutive ids after the base table's greatest id, numbered
    over the whole log so ids do not depend on ``as_of``; each is named stem,
    space, id.  UPDATEs set price and last_updated on an existing product; the
    latest update wins, and one aimed at an unknown id, or at a product only
    inserted by a later change, changes nothing.  With ``as_of``, only changes
    stamped at or before it apply.
    """
    start = max_id(base) + 1
    inserts = number_rows(changes.where(F.col("action") == "INSERT").select(
        "change_seq", "name_stem", "category", "price", "changed_at"), [F.col("change_seq").asc()], name="_rank")
    inserted = inserts.select(
        (F.lit(start) + F.col("_rank")).cast("long").alias("id"),
        F.concat(F.col("name_stem"), F.lit(" "), (F.lit(start) + F.col("_rank")).cast("string")).alias("name"),
        "category", "price", F.col("changed_at").alias("last_updated"),
        F.col("change_seq").alias("_born"), "changed_at")
    updates = changes.where((F.col("action") == "UPDATE") & F.col("id").isNotNull())
    if as_of is not None:
        inserted = inserted.where(F.col("changed_at") <= ts_literal(as_of))
        updates = updates.where(F.col("changed_at") <= ts_literal(as_of))
    products = base.select("id", "name", "category", "price", "last_updated",
                           F.lit(-(1 << 62)).cast("long").alias("_born")).unionByName(inserted.drop("changed_at"))
    # Latest update per id, combined before the shuffle; a hot id is cheap.
    latest = updates.groupBy("id").agg(
        F.max("change_seq").alias("_upd_seq"),
        F.max_by(F.struct("price", "changed_at"), "change_seq").alias("_upd"))
    joined = products.join(latest, "id", "left")
    applies = F.col("_upd_seq").isNotNull() & (F.col("_upd_seq") > F.col("_born"))
    return joined.select(
        "id", "name", "category",
        F.when(applies, F.col("_upd.price")).otherwise(F.col("price")).alias("price"),
        F.when(applies, F.col("_upd.changed_at")).otherwise(F.col("last_updated")).alias("last_updated"),
    )
