"""Structured Streaming jobs over a click log that arrives as appended files.

Every job follows the same pattern:

* the source is ``readStream`` over Parquet files with the declared raw
  click schema (never inferred), optionally rate-limited by
  ``maxFilesPerTrigger``;
* repeated ``click_id`` values are removed by ``dropDuplicates`` on the
  id, whose state lives in the checkpoint, so a click counted in an
  earlier batch, or before a restart, is never counted again;
* results are written in ``foreachBatch`` into a folder per batch id,
  overwritten if the batch is replayed after a failure, so every batch
  lands exactly once;
* keyed running tables (counts, totals, features) are written as the
  changed rows of each batch; at the end of a run :func:`merge_changes` merges
  them into the table's next version, which has one row per key.

Jobs run with ``Trigger.AvailableNow``: they consume what has arrived and
stop, and the next run resumes from the checkpoint.  Before any file has arrived
their tables are empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.operators.clean import quarantined_clicks, type_clicks
from clickscope.operators.features import user_features
from clickscope.operators.trends import SESSION_GAP_SECONDS, merged_sessions, watched_sessions
from clickscope.runtime import join_path
from clickscope.sources import RAW_CLICK_SCHEMA

BATCH_COLUMN = "batch_id"
VERSION_COLUMN = "version"
CHANGES = "_changes"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
# Keeps dedup and aggregation state on local disk instead of the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def click_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw clicks as a stream of the Parquet files under ``path``.

    ``path`` is a folder that receives files, or a single file (then its
    folder is watched for that file name).
    """
    reader = spark.readStream.schema(RAW_CLICK_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent or ".")


def _prefer_rocksdb(spark: SparkSession) -> None:
    if not spark.conf.get(STATE_STORE_CONF, None):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one batch into its own folder; a replayed batch overwrites it."""
    df.write.mode("overwrite").parquet(join_path(table, f"{BATCH_COLUMN}={batch_id}"))


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _finished(spark: SparkSession, table: str, column: str) -> int | None:
    """The highest number of the completely written ``<column>=<number>`` folders of ``table``."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(join_path(table, f"{column}=*/_SUCCESS"))
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    return max((int(f.getPath().getParent().getName().partition("=")[2]) for f in found), default=None)


def latest_rows(batches: DataFrame, key: str) -> DataFrame:
    """The rows of each key's newest batch (the current state of an upserted table)."""
    w = Window.partitionBy(key).orderBy(F.col(BATCH_COLUMN).desc())
    return batches.withColumn("__rank", F.rank().over(w)).where(F.col("__rank") == 1).drop("__rank", BATCH_COLUMN)


def current_rows(spark: SparkSession, table: str, key: str, schema: T.StructType, before: int) -> DataFrame:
    """``table`` as the batches before number ``before`` left it."""
    known, newest = _finished(spark, table, VERSION_COLUMN), _finished(spark, table + CHANGES, BATCH_COLUMN)
    rows = spark.createDataFrame([], schema).withColumn(BATCH_COLUMN, F.lit(-1))
    if known is not None:
        rows = spark.read.parquet(join_path(table, f"{VERSION_COLUMN}={known}")).withColumn(BATCH_COLUMN, F.lit(known))
    if newest is not None:
        changed = spark.read.parquet(table + CHANGES).where(F.col(BATCH_COLUMN) < before)
        rows = rows.unionByName(changed if known is None else changed.where(F.col(BATCH_COLUMN) > known))
    return latest_rows(rows, key)


def merge_changes(spark: SparkSession, table: str, key: str, schema: T.StructType) -> str:
    """Merge the changes that came since ``table``'s last version into a new one; return its folder.

    A version has the current rows of each key and is numbered by the last batch it
    holds, -1 before the first.  Readers of an older version keep it; without new
    batches none is written.
    """
    newest = _finished(spark, table + CHANGES, BATCH_COLUMN)
    newest = -1 if newest is None else newest
    path = join_path(table, f"{VERSION_COLUMN}={newest}")
    if _finished(spark, table, VERSION_COLUMN) != newest:
        current_rows(spark, table, key, schema, newest + 1).write.mode("overwrite").parquet(path)
    return path


def ingest_stream(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> str:
    """Clean clicks appended to ``<out_dir>/clicks``, bad text to ``<out_dir>/quarantine``.

    Returns the clean table's folder.
    """
    _prefer_rocksdb(spark)
    clicks_table = join_path(out_dir, "clicks")
    quarantine_table = join_path(out_dir, "quarantine")
    fresh = click_stream(spark, source, max_files_per_trigger).dropDuplicates(["click_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _write_batch(type_clicks(batch), clicks_table, batch_id)
        _write_batch(quarantined_clicks(batch), quarantine_table, batch_id)
        batch.unpersist()

    _run(fresh.writeStream.foreachBatch(write), join_path(out_dir, "_checkpoint"))
    if _finished(spark, clicks_table, BATCH_COLUMN) is None:
        write(spark.createDataFrame([], RAW_CLICK_SCHEMA), -1)
    return clicks_table


def title_count_stream(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> str:
    """Running click counts per title.  Returns the folder of the current table."""
    _prefer_rocksdb(spark)
    table = join_path(out_dir, "title_counts")
    counts = (
        click_stream(spark, source, max_files_per_trigger)
        .dropDuplicates(["click_id"])
        .where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )
    _run(
        counts.writeStream.outputMode("update").foreachBatch(lambda b, i: _write_batch(b, table + CHANGES, i)),
        join_path(out_dir, "_checkpoint"),
    )
    return merge_changes(spark, table, "title", counts.schema)


def user_watchtime_stream(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> str:
    """Running per-account clicks, watch time and latest click.  Returns the folder of the current table."""
    _prefer_rocksdb(spark)
    table = join_path(out_dir, "user_watchtime")
    typed = type_clicks(click_stream(spark, source, max_files_per_trigger).dropDuplicates(["click_id"]))
    totals = (
        typed.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.sum("duration").alias("total_duration"),
            F.max("datetime").alias("last_click"),
        )
        .select(
            "user_id",
            "clicks",
            F.coalesce(F.col("total_duration"), F.lit(0.0)).alias("total_duration"),
            "last_click",
        )
    )
    _run(
        totals.writeStream.outputMode("update").foreachBatch(lambda b, i: _write_batch(b, table + CHANGES, i)),
        join_path(out_dir, "_checkpoint"),
    )
    return merge_changes(spark, table, "user_id", totals.schema)


def feature_upsert_stream(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> str:
    """Keep the user feature table current as clicks arrive.

    Each batch appends its new clean clicks to ``<out_dir>/clicks``, finds
    the accounts they touch, recomputes those accounts' features over all
    their clicks so far, and writes the new rows, which are merged into
    ``<out_dir>/features`` at the end.  Returns the current table's folder.  Only touched
    accounts are recomputed: their clicks are found by a semi join on the
    account, so a batch costs in proportion to the accounts it touches.
    """
    _prefer_rocksdb(spark)
    clicks_table = join_path(out_dir, "clicks")
    features_table = join_path(out_dir, "features")
    fresh = click_stream(spark, source, max_files_per_trigger).dropDuplicates(["click_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(type_clicks(batch), clicks_table, batch_id)
        every = spark.read.parquet(clicks_table).where(F.col(BATCH_COLUMN) <= batch_id).drop(BATCH_COLUMN)
        touched = spark.read.parquet(join_path(clicks_table, f"{BATCH_COLUMN}={batch_id}")).select("user_id")
        touched = touched.where(F.col("user_id").isNotNull()).distinct()
        mine = every.join(touched, "user_id", "left_semi")
        _write_batch(user_features(mine), features_table + CHANGES, batch_id)

    _run(fresh.writeStream.foreachBatch(write), join_path(out_dir, "_checkpoint"))
    schema = user_features(type_clicks(spark.createDataFrame([], RAW_CLICK_SCHEMA))).schema
    return merge_changes(spark, features_table, "user_id", schema)


def user_session_stream(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None, gap: int = SESSION_GAP_SECONDS
) -> str:
    """Keep the table of viewing sessions current as clicks arrive.  Returns its folder.

    Sessions of a batch's clicks are merged with the known sessions of the same
    accounts.  The result depends only on which clicks have come, so late ones may
    lengthen, add or join sessions.  Past clicks are never read again.
    """
    _prefer_rocksdb(spark)
    table = join_path(out_dir, "sessions")
    fresh = click_stream(spark, source, max_files_per_trigger).dropDuplicates(["click_id"])
    schema = watched_sessions(type_clicks(spark.createDataFrame([], RAW_CLICK_SCHEMA)), gap).schema

    def write(batch: DataFrame, batch_id: int) -> None:
        new = watched_sessions(type_clicks(batch), gap).persist()
        known = current_rows(spark, table, "user_id", schema, batch_id).join(new.select("user_id").distinct(), "user_id", "left_semi")
        _write_batch(merged_sessions(new.unionByName(known), gap), table + CHANGES, batch_id)
        new.unpersist()

    _run(fresh.writeStream.foreachBatch(write), join_path(out_dir, "_checkpoint"))
    return merge_changes(spark, table, "user_id", schema)
