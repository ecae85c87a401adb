"""Road-sensor message streams.

Stage 1 reads raw messages as a stream and, per micro-batch, keeps the
first-published copy of each message id (redeliveries repeat the id with a later
publish time), drops ids already kept by earlier batches, parses the CSV payload
and writes the batch into its own ``batch_id`` partition of a parsed table;
malformed lines stay in it with their raw text, flagged, which is the quarantine.
Stage 2 streams the well-formed readings of that table into sliding-window averages
per sensor, appended through Spark's exactly-once file sink to an average-speeds
table and stamped with their write time.

Exactly once: a micro-batch replayed after a failure compares itself only with
earlier batches and overwrites only its own partition, so it rewrites the same
rows; the checkpoint records which batches are done. Keeping the *first* copy
needs an order inside a key that Spark's streaming de-duplication does not give,
hence the per-batch ``min_by``. A copy may come back at any time, so the ids of a
batch are looked up in the whole history: they are broadcast, and the scan of the
history reads one column and shuffles nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tidewater.operators.joins import bounded_broadcast, materialize

MESSAGE_SCHEMA = StructType([StructField("message_id", StringType()), StructField("publish_time", TimestampType()),
                             StructField("data", StringType())])
SENSOR_FIELDS = ["latitude", "longitude", "highway", "direction", "lane"]


def window_spec(minutes: float = 60, speedup: float = 60) -> tuple[str, str]:
    """Window length round(60000·minutes / speedup) ms and half of it as the slide."""
    size_us = round(60000 * minutes / speedup) * 1000
    return f"{size_us} microseconds", f"{size_us // 2} microseconds"


def read_message_stream(spark: SparkSession, folder: str, name: str = "sensor_messages",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw messages of the Parquet table ``name`` in ``folder`` as a stream; the table is a
    single file or a folder of files."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Streams read a plain path only if it is a folder, but a pattern's matches may be files too.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def first_copies_batch(messages: DataFrame) -> DataFrame:
    """Batch: the first-published copy of every message id (ties by data text)."""
    return messages.groupBy("message_id").agg(
        F.min_by(F.struct("publish_time", "data"), F.struct("publish_time", "data")).alias("r")) \
        .select("message_id", "r.publish_time", "r.data")


def parse_messages(df: DataFrame) -> DataFrame:
    """Typed readings from the CSV payload ``timestamp,latitude,longitude,highway,
    direction,lane,speed`` (time zone-less, read as UTC), with ``well_formed``.

    A line is well formed when it has exactly seven comma-separated fields, the time
    parses, latitude and longitude are doubles, lane an integer and speed a finite
    double. ``sensor_id`` joins the five sensor fields as written.
    """
    f = F.split(F.col("data"), ",", -1)
    n = F.size(f)
    field = [F.when(n == 7, f[i]) for i in range(7)]
    ts = F.try_to_timestamp(F.concat(field[0], F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    lat, lon = F.expr("try_cast(__f1 AS DOUBLE)"), F.expr("try_cast(__f2 AS DOUBLE)")
    lane, speed = F.expr("try_cast(__f5 AS BIGINT)"), F.expr("try_cast(__f6 AS DOUBLE)")
    x = df.select("*", *[field[i].alias(f"__f{i}") for i in range(7)])
    x = x.select("*", ts.alias("ts"), lat.alias("latitude"), lon.alias("longitude"),
                 F.col("__f3").alias("highway"), F.col("__f4").alias("direction"), lane.alias("lane"),
                 speed.alias("speed"))
    finite = F.col("speed").isNotNull() & ~F.isnan("speed") & (F.abs("speed") != F.lit(float("inf")))
    ok = (n == 7) & F.col("ts").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull() \
        & F.col("lane").isNotNull() & finite
    return x.select("message_id", "publish_time", "ts", "latitude", "longitude", "highway", "direction", "lane",
                    "speed", F.concat_ws(",", "__f1", "__f2", "__f3", "__f4", "__f5").alias("sensor_id"),
                    F.col("data").alias("raw"), ok.alias("well_formed"))


READING_COLUMNS = ["message_id", "publish_time", "ts", "latitude", "longitude", "highway", "direction", "lane",
                   "speed", "sensor_id"]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def parse_batch(spark: SparkSession, batch: DataFrame, batch_id: int, parsed_path: str) -> None:
    """One micro-batch of stage 1: first copies not kept by an earlier batch, parsed,
    written over this batch's own partition."""
    first = first_copies_batch(batch)
    if _exists(spark, parsed_path):
        first = materialize(first)
        earlier = spark.read.parquet(parsed_path).where(F.col("batch_id") < batch_id).select("message_id")
        again = earlier.join(bounded_broadcast(first.select("message_id")), "message_id", "left_semi")
        first = first.join(again, "message_id", "left_anti")
    (parse_messages(first).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
     .parquet(parsed_path))


def run_parse_stream(spark: SparkSession, folder: str, parsed_path: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Stage 1 until the available input is consumed."""
    stream = read_message_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    q = (stream.writeStream.foreachBatch(lambda df, bid: parse_batch(spark, df, bid, parsed_path))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def readings(spark: SparkSession, parsed_path: str) -> DataFrame:
    """Well-formed readings of the parsed table."""
    return spark.read.parquet(parsed_path).where("well_formed").select(*READING_COLUMNS)


def quarantine(spark: SparkSession, parsed_path: str) -> DataFrame:
    """Malformed first copies with their raw text."""
    return spark.read.parquet(parsed_path).where(~F.col("well_formed")).select("message_id", "publish_time", "raw")


def _window_rows(df: DataFrame, time_col: str, size: str, slide: str) -> DataFrame:
    return df.select("*", F.window(time_col, size, slide).alias("w"))


def _avg_columns(agg: DataFrame) -> DataFrame:
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *SENSOR_FIELDS, "speed", F.col("sensor_id").alias("sensorId"))


def sliding_average(df: DataFrame, size: str, slide: str) -> DataFrame:
    """Mean speed per sensor and sliding window of publish time."""
    w = _window_rows(df, "publish_time", size, slide)
    return _avg_columns(w.groupBy("w", "sensor_id", *SENSOR_FIELDS).agg(F.avg("speed").alias("speed")))


def window_table(spark: SparkSession, table_path: str) -> DataFrame:
    """A windowed-output table: the rows the stream committed (read through its
    exactly-once sink log) plus the windows drained when a bounded replay ended.
    Should a resumed stream later commit a window that was drained, its own row
    wins, so no window appears twice."""
    streamed = spark.read.parquet(f"{table_path}/stream")
    try:
        drained = spark.read.parquet(f"{table_path}/drained")
    except Exception:
        return streamed
    keys = ["window_start", "sensorId"]
    return streamed.unionByName(drained.join(streamed.select(*keys), keys, "left_anti"))


def _still_open(rows: DataFrame, time_col: str, size: str, mark: dt.datetime | None) -> DataFrame:
    """Readings that can lie in a window which ends after the final watermark."""
    return rows if mark is None else rows.where(F.col(time_col) > F.lit(mark) - F.expr(f"INTERVAL {size}"))


def _drain(spark: SparkSession, table_path: str, pending: DataFrame, mark) -> None:
    """Append the windows a finished replay left open (end after the final
    watermark) and that the stream has not written."""
    if mark is not None:
        pending = pending.where(F.col("window_end") > F.lit(mark))
    emitted = spark.read.parquet(f"{table_path}/stream").select("window_start", "sensorId")
    pending.join(emitted, ["window_start", "sensorId"], "left_anti").write.mode("append").parquet(
        f"{table_path}/drained")


def run_sliding_average_stream(spark: SparkSession, parsed_path: str, table_path: str, checkpoint: str,
                               size: str, slide: str, drain: bool = True) -> None:
    """Stage 2: windowed means appended to the average-speeds table when each window
    closes (watermark on publish time, readings arrive in publish order). With
    ``drain``, a finished replay also appends the windows still open at its end, the
    way a bounded input closes every window."""
    src = (spark.readStream.schema(spark.read.parquet(parsed_path).schema).parquet(parsed_path)
           .where("well_formed").select(*READING_COLUMNS).withWatermark("publish_time", "0 seconds"))
    out = sliding_average(src, size, slide).withColumn("ingested_at", F.current_timestamp())
    q = (out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(f"{table_path}/stream"))
    q.awaitTermination()
    if drain:
        mark = _final_watermark(q)
        pending = sliding_average(_still_open(readings(spark, parsed_path), "publish_time", size, mark), size, slide)
        _drain(spark, table_path, pending.withColumn("ingested_at", F.current_timestamp()), mark)


def _final_watermark(q) -> dt.datetime | None:
    progress = q.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    if not mark:
        return None
    return dt.datetime.fromisoformat(mark.replace("Z", "+00:00"))


def event_time_average(df: DataFrame, size: str, slide: str, lateness: str) -> DataFrame:
    """Mean speed and count per sensor over sliding windows of the reading's own
    time; a reading counts in a window only if published at most ``lateness`` after
    the window's end."""
    w = _window_rows(df, "ts", size, slide)
    w = w.where(F.col("publish_time") <= F.col("w.end") + F.expr(f"INTERVAL {lateness}"))
    agg = w.groupBy("w", "sensor_id").agg(F.count(F.lit(1)).alias("n_readings"), F.avg("speed").alias("speed"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      F.col("sensor_id").alias("sensorId"), "n_readings", "speed")


def run_event_time_stream(spark: SparkSession, parsed_path: str, table_path: str, checkpoint: str,
                          size: str, slide: str, lateness: str = "5 minutes") -> None:
    """Event-time windows in append mode; the watermark trails the newest reading time
    by the lateness plus a margin, so every reading the lateness rule admits is still
    counted before its window is finalised. A finished replay drains open windows."""
    src = (spark.readStream.schema(spark.read.parquet(parsed_path).schema).parquet(parsed_path)
           .where("well_formed").select(*READING_COLUMNS).withWatermark("ts", "15 minutes"))
    q = (event_time_average(src, size, slide, lateness).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(f"{table_path}/stream"))
    q.awaitTermination()
    mark = _final_watermark(q)
    _drain(spark, table_path, event_time_average(_still_open(readings(spark, parsed_path), "ts", size, mark), size, slide, lateness), mark)


def lag_report(first: DataFrame, threshold_s: float = 5.0) -> DataFrame:
    """Per publish minute: messages, mean and max lag (publish minus reading time,
    seconds), and an alert when every lag of the minute exceeds the threshold."""
    lag = (F.unix_micros(F.col("publish_time")) - F.unix_micros(F.col("ts"))) / 1e6
    x = first.select(F.date_trunc("minute", "publish_time").alias("minute"), lag.alias("lag"))
    return x.groupBy("minute").agg(F.count(F.lit(1)).alias("n_messages"), F.avg("lag").alias("mean_lag"),
                                   F.max("lag").alias("max_lag"), (F.min("lag") > threshold_s).alias("alert"))
