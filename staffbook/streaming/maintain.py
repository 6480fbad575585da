"""Structured Streaming forms of the maintenance jobs.

Feeds are read as file streams under their declared schemas. Each micro-batch
is handled by ``foreachBatch``:

* salary history keeps its state in the output table itself, split into buckets of
  employees. Batch ``n`` reads the buckets that its changes touch, applies them
  and writes these buckets anew; the newest folder of every bucket is the
  snapshot. A batch that is run again after a failure starts from the batches
  before it, so ``foreachBatch``'s at-least-once delivery yields exactly-once
  results;
* dismissals are a streaming aggregation in update mode: its state holds each
  employee's latest log entry, and a batch writes only the entries that changed;
* the clean ledger is its own record of the payment ids seen: a batch leaves out
  those that earlier batches have stored, accepted or not;
* the monthly totals drop redelivered payment ids with ``dropDuplicates`` on
  the id, whose seen-id state lives in the query's checkpoint; totals are a
  streaming aggregation in complete mode, published as one small snapshot per
  batch. Without a watermark no row is ever dropped as late.

Progress (processed files, batch ids, state) lives in the checkpoint folder,
so a restarted query resumes where it stopped. State is kept in RocksDB unless the
session names another store, so seen ids need not fit in memory.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffbook.functions.dates import month_start
from staffbook.operators.lookup import broadcast_if_few
from staffbook.plans import history, hr, ingest
from staffbook.sources.schemas import SCHEMAS
from staffbook.sources.sinks import append_batch, committed_batches, read_batches, read_parts
from staffbook.sources.tables import Db


def read_feed(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of ``table`` rows arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def batch_name(batch_id: int) -> str:
    """A name for a micro-batch's folder that sorts by its number."""
    return f"{batch_id:012d}"


def _run(stream: DataFrame, handler, checkpoint: str, mode: str = "append", keep: bool = True) -> None:
    """Handle everything that has arrived, batch by batch.

    A batch of rows is kept while it is handled, since handlers read it several
    times, unless ``keep`` is false, for those that read a few columns of the
    files again sooner than hold all of them; aggregates are only written.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if mode != "append" or not keep:
            return handler(batch, batch_id)
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    spark = stream.sparkSession
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
    )
    chosen = STATE_STORE in {row["key"] for row in spark.sql("SET").collect()}
    if not chosen:
        spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.start()
        query.awaitTermination()
    finally:
        if not chosen:
            spark.conf.unset(STATE_STORE)
    if query.exception() is not None:
        raise query.exception()


# --------------------------------------------------------- salary history


def maintain_history(spark: SparkSession, base_root: str, feed_dir: str, out_dir: str,
                     file_glob: str | None = None, max_files_per_trigger: int | None = None,
                     buckets: int = 64) -> DataFrame:
    """Keep salary history current from the change feed; returns the newest history snapshot.

    ``base_root`` holds the starting history and the employees; changes arrive
    as files in ``feed_dir``. The history goes to ``<out_dir>/salary_history`` in
    ``buckets`` parts by employee; the first batch writes all of them.
    """
    db = Db(spark, base_root)
    folder = posixpath.join(out_dir, "salary_history")
    stored = T.StructType([*SCHEMAS["salary_history"], T.StructField("bucket", T.IntegerType())])
    bucket = F.pmod(F.xxhash64("employee_id"), F.lit(buckets)).cast("int")

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(batch_id)
        before = read_parts(spark, folder, stored, name)
        changes = history.applicable_changes(batch, db.employees)
        if before is None:
            # The first snapshot normalises every employee's intervals.
            new = history.apply_changes(db.salary_history, changes)
        else:
            touched = [row[0] for row in changes.select(bucket).distinct().collect()]
            last = before.agg(F.max("id")).first()[0] or 0
            new = history.apply_changes(before.filter(F.col("bucket").isin(touched)), changes, last)
        append_batch(new.withColumn("bucket", bucket), folder, name, ["bucket"])

    _run(read_feed(spark, feed_dir, "salary_changes", file_glob, max_files_per_trigger), handle,
         posixpath.join(out_dir, "_checkpoints", "salary_history"))
    newest = read_parts(spark, folder, stored)
    return db.salary_history if newest is None else newest.drop("bucket")


# -------------------------------------------------------------- dismissals


def maintain_dismissals(spark: SparkSession, base_root: str, feed_dir: str, out_dir: str,
                        file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep employees' dismissal dates current from the dismissal log; returns ``id, dismiss_date``.

    Entries may arrive in any order: the one with the highest id counts. Each
    batch appends the entries that have become an employee's latest to
    ``<out_dir>/dismissals``; they are put onto the employees when these are read.
    """
    db = Db(spark, base_root)
    folder = posixpath.join(out_dir, "dismissals")
    entry = "id bigint, employee_id bigint, dismiss_date date"

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.select("_last.id", "employee_id", "_last.dismiss_date"), folder, batch_name(batch_id))

    latest = read_feed(spark, feed_dir, "dismissals", file_glob, max_files_per_trigger).groupBy("employee_id").agg(
        F.max(F.struct("id", "dismiss_date")).alias("_last"))
    _run(latest, handle, posixpath.join(out_dir, "_checkpoints", "dismissals"), mode="update")
    changed = read_batches(spark, folder, entry)
    staff = db.employees if changed is None else hr.apply_dismissals(db.employees, changed)
    return staff.select("id", "dismiss_date")


# ------------------------------------------------------------------ ledger


def unseen(batch: DataFrame, folder: str, name: str) -> DataFrame:
    """The payments of a batch whose ids no batch before ``name`` has stored in ``folder``."""
    before = [p for p in committed_batches(batch.sparkSession, folder) if posixpath.basename(p) < f"batch={name}"]
    if not before:
        return batch
    stored = batch.sparkSession.read.schema("id bigint").option("basePath", folder).parquet(*before)
    # The batch is the small side: what is stored is read, but not moved.
    repeated = stored.join(batch.select("id"), "id", "left_semi").distinct()
    return batch.join(broadcast_if_few(repeated), "id", "left_anti")


def ingest_ledger(spark: SparkSession, base_root: str, feed_dir: str, out_dir: str,
                  file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate the ledger stream and append accepted rows to the clean ledger exactly once.

    Each batch is written once under ``<out_dir>/ledger/batch=<id>``, split by
    ``accepted``; rejected rows keep the names of the rules they break.
    Returns the clean ledger (the accepted rows of all committed batches).
    """
    db = Db(spark, base_root)
    clean = posixpath.join(out_dir, "ledger")

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(batch_id)
        rows = ingest.validate_payroll(unseen(batch, clean, name), db.employees, db.bonus_types)
        append_batch(rows, clean, name, ["accepted"])

    stream = read_feed(spark, feed_dir, "payroll", file_glob, max_files_per_trigger)
    _run(stream, handle, posixpath.join(out_dir, "_checkpoints", "ledger"), keep=False)
    paths = committed_batches(spark, clean)
    if not paths:
        return spark.createDataFrame([], SCHEMAS["payroll"])
    schema = T.StructType(SCHEMAS["payroll"].fields + [
        T.StructField("broken_rules", T.ArrayType(T.StringType())),
        T.StructField("accepted", T.BooleanType()),
    ])
    stored = spark.read.schema(schema).option("basePath", clean).parquet(*paths)
    return stored.filter(F.col("accepted")).select(*SCHEMAS["payroll"].fieldNames())


def monthly_totals(spark: SparkSession, feed_dir: str, out_dir: str,
                   file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running monthly totals over distinct payment ids; returns the newest published totals."""
    totals = posixpath.join(out_dir, "totals")

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, totals, batch_name(batch_id))

    stream = (
        read_feed(spark, feed_dir, "payroll", file_glob, max_files_per_trigger)
        .dropDuplicates(["id"])
        .groupBy(month_start("payment_date").alias("pay_month"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(38,2)").alias("total"))
    )
    _run(stream, handle, posixpath.join(out_dir, "_checkpoints", "monthly_totals"), mode="complete")
    schema = "pay_month date, payments bigint, total decimal(38,2)"
    published = committed_batches(spark, totals)
    if not published:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(published[-1])
