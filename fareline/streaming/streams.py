"""Structured Streaming jobs over sales files arriving in a folder.

Sources are file streams with a declared schema (nothing is inferred).
Every job keeps its progress and state in a checkpoint folder, so a restart
on the same checkpoint resumes with the next unprocessed file and neither
loses nor recounts a row.

Two output styles:

* **closed periods** (append mode): a one-hour (by default) watermark on
  the sale time closes a period once the latest sale seen is that far past
  its end; each closed period is appended once to a Parquet sink and later
  rows for it are dropped as late.
* **running results** (complete mode): every group is kept in state and the
  whole, updated result replaces the sink folder after each micro-batch.

Sale times are ``timestamp_ntz`` wall-clock values. Watermarks need an
instant, so the wall-clock value is read as a UTC instant for the watermark
and periods, and period bounds are turned back into wall-clock values: no
session time zone shifts anything.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampType

from fareline.functions.names import ColumnLike, column
from fareline.operators.measures import MeasureLike, as_measure
from fareline.operators.periods import by_period, duration_micros
from fareline.plans.columns import SalesColumns
from fareline.plans.reports import sales_sum_type, stacked_from_partials, suite_partials
from fareline.sources import files, schemas

# Micro-batch interval when none is given.
DEFAULT_TRIGGER = "15 seconds"
# Partitions of a stream's aggregation state. The state is one row per open
# period or per report group, not per sale, so a few partitions suffice at
# any input volume; every micro-batch pays one task per partition.
DEFAULT_STATE_PARTITIONS = 8
# Reports a stream keeps up to date: those that need no calendar periods.
STREAM_REPORTS = ("hour_band_sales", "route_class_sales", "service_class_sales", "hour_class_sales")

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def wall_clock_as_instant(ts: ColumnLike) -> Column:
    """The instant whose UTC wall clock equals the ``timestamp_ntz`` value (zone-free)."""
    c = column(ts)
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.date_part(F.lit("SECOND"), c), F.lit("UTC")
    )


def instant_as_wall_clock(ts: ColumnLike) -> Column:
    """The UTC wall clock of an instant, as ``timestamp_ntz`` (inverse of :func:`wall_clock_as_instant`)."""
    seconds = (F.unix_micros(column(ts)).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.expr(_EPOCH_NTZ) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str = schemas.SALES_FEED,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream over files arriving in folder ``path``, read with the declared ``schema``."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


@contextmanager
def query_settings(spark: SparkSession, settings: dict[str, str | None]) -> Iterator[None]:
    """Start a query under ``settings``, leaving the session's own values as they were.

    A query copies the session's settings when it starts (and keeps its state
    partition count in its checkpoint), so they only have to hold during
    ``start()``. ``None`` values are skipped.
    """
    wanted = {k: v for k, v in settings.items() if v is not None}
    old = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _stateful(state_partitions: int | None) -> dict[str, str | None]:
    # No-data micro-batches close periods as soon as the watermark passes
    # them, and make each micro-batch filter late rows with a watermark that
    # reflects every earlier micro-batch.
    return {
        "spark.sql.shuffle.partitions": str(state_partitions) if state_partitions else None,
        "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    }


def _with_trigger(writer, trigger: str | None):
    """``available_now`` processes what has arrived and stops; ``once`` one batch; else an interval."""
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)


def _ahead(length: str) -> Column:
    """A whole number of periods, about 2,000 years.

    Spark's first watermark is 1970-01-01 and not "none". Times are moved this
    far ahead while the watermark is applied, so that none lies before it.
    """
    micros = duration_micros(length)
    if not micros or micros % 1_000_000:
        raise ValueError(f"periods need a fixed length in whole seconds, not {length!r}")
    seconds = micros // 1_000_000
    return F.expr(f"INTERVAL '{(730_000 * 86_400 // seconds + 1) * seconds}' SECOND")


def closed_period_totals(
    stream: DataFrame,
    time: ColumnLike = "sold_at",
    value: ColumnLike = "sales",
    length: str = "1 day",
    delay: str = "1 hour",
    measure: MeasureLike = "sum",
    name: str = "total_sales",
) -> DataFrame:
    """Per-period totals that are final once the watermark passes the period's end.

    The watermark is ``delay`` before the latest sale time seen in earlier
    micro-batches; a row whose period already ended at or before it is
    dropped as late. The first micro-batch has no watermark, so it keeps sales
    of any year. Wall-clock (``timestamp_ntz``) times give wall-clock
    period bounds; zoned times are used as they are.
    """
    m = as_measure(measure)
    zoned = isinstance(stream.select(column(time)).schema.fields[0].dataType, TimestampType)
    # A zoned time already is an instant; a wall-clock time is read as UTC.
    event = column(time) if zoned else wall_clock_as_instant(time)
    bound = (lambda c: c) if zoned else instant_as_wall_clock
    ahead = _ahead(length)
    events = stream.select((event + ahead).alias("_event"), column(value).alias("_value"))
    return (
        events.withWatermark("_event", delay)
        .groupBy(F.window("_event", length).alias("w"))
        .agg(m.direct(F.col("_value")).alias(name))
        .select(
            bound(F.col("w.start") - ahead).alias("window_start"),
            bound(F.col("w.end") - ahead).alias("window_end"),
            name,
        )
    )


def first_sales(stream: DataFrame, delay: str = "4 days") -> DataFrame:
    """``sale_date, sale_id, first, last_batch``: each sale of a day once, by the first of its rows.

    The first row has the lowest ``batch_no``, then the earliest ``received_at``,
    then the smallest amount. State is that row for every sale of a day, and is
    dropped once the watermark, ``delay`` before the latest sale time seen, has
    passed the day. Later rows of that day are dropped as late.
    """
    ahead = _ahead("1 day")
    first = F.struct("batch_no", "received_at", F.col("sales").isNull().alias("unpriced"), "sales")
    return (
        stream.where("sold_at is not null")
        .withColumn("_event", wall_clock_as_instant("sold_at") + ahead)
        .withWatermark("_event", delay)
        .groupBy(F.window("_event", "1 day").alias("w"), "sale_id")
        .agg(F.min(first).alias("first"), F.max("batch_no").alias("last_batch"))
        .select(F.to_date(instant_as_wall_clock(F.col("w.start") - ahead)).alias("sale_date"), "sale_id", "first", "last_batch")
    )


def start_append(
    df: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    state_partitions: int | None = DEFAULT_STATE_PARTITIONS,
) -> StreamingQuery:
    """Append a stream's rows to the Parquet folder ``sink`` (exactly once, via its log)."""
    writer = df.writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", sink).option("checkpointLocation", checkpoint)
    with query_settings(df.sparkSession, _stateful(state_partitions)):
        return _with_trigger(writer, trigger).start()


def start_replacing(
    df: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    state_partitions: int | None = DEFAULT_STATE_PARTITIONS,
) -> StreamingQuery:
    """Keep the whole result of an aggregating stream in ``sink``, replaced after each micro-batch.

    ``finish`` turns the complete aggregate into the rows to store (for
    example, report roll-ups). Rewriting the complete result is idempotent,
    so a micro-batch replayed after a failure writes the same content.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        files.write(finish(batch) if finish else batch, sink, "parquet", mode="overwrite")

    writer = df.writeStream.outputMode("complete").foreachBatch(store).option("checkpointLocation", checkpoint)
    with query_settings(df.sparkSession, _stateful(state_partitions)):
        return _with_trigger(writer, trigger).start()


def start_ingest(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    schema: str = schemas.SALES_FEED,
    trigger: str | None = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Copy arriving sales files, unchanged, into the Parquet folder ``sink``."""
    return start_append(read_stream(spark, source, schema), sink, checkpoint, trigger, state_partitions=None)


def start_period_totals(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    schema: str = schemas.SALES_FEED,
    length: str = "1 day",
    delay: str = "1 hour",
    trigger: str | None = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each closed period's sales total once to ``sink``; late rows are dropped."""
    stream = read_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    return start_append(closed_period_totals(stream, length=length, delay=delay), sink, checkpoint, trigger)


def start_unique_totals(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    schema: str = schemas.SALES_FEED,
    delay: str = "4 days",
    trigger: str | None = DEFAULT_TRIGGER,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Count each sale of a day once, however often it is repeated or sent again.

    Every file holds one batch, numbered by ``batch_no`` in order of arrival, and
    is a micro-batch by itself. ``sink`` gets a folder for each micro-batch with the sales
    that were new in it, summed by day; one that runs again after a failure
    replaces its folder. Read the totals with :func:`unique_totals`. State grows with
    the sales of the last ``delay``, so it has as many partitions as other shuffles unless told otherwise.
    """

    def store(batch: DataFrame, number: int) -> None:
        # A sale sent again keeps its first row, whose batch is then an older one.
        new = batch.where("first.batch_no = last_batch")
        totals = new.groupBy("sale_date").agg(F.count("*").alias("n_sales"), F.sum("first.sales").alias("total_sales"))
        files.write(totals.coalesce(1), f"{sink.rstrip('/')}/micro_batch={number}", mode="overwrite")

    stream = read_stream(spark, source, schema, max_files_per_trigger=1)
    writer = first_sales(stream, delay).writeStream.outputMode("update").foreachBatch(store)
    with query_settings(spark, _stateful(state_partitions)):
        return _with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def unique_totals(spark: SparkSession, sink: str) -> DataFrame:
    """``sale_date, n_sales, total_sales`` per day, from the folders that :func:`start_unique_totals` wrote."""
    new = files.read(spark, sink, schema="sale_date date, n_sales bigint, total_sales decimal(20,2)")
    return new.groupBy("sale_date").agg(
        F.sum("n_sales").alias("n_sales"), F.sum("total_sales").cast("decimal(20,2)").alias("total_sales")
    )


def start_window_totals(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    schema: str = schemas.SALES_FEED,
    length: str = "28 days",
    slide: str | None = None,
    trigger: str | None = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Keep every period's running sales total in ``sink``, updated in place as files arrive."""
    totals = by_period(
        read_stream(spark, source, schema), "sold_at", "sales", length, slide, measure="sum", name="total_sales"
    )
    return start_replacing(totals, sink, checkpoint, trigger)


def start_report_suite(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    schema: str = schemas.SALES_FEED,
    trigger: str | None = DEFAULT_TRIGGER,
    cols: SalesColumns = SalesColumns(),
) -> StreamingQuery:
    """Keep the hour-band, route-class, service-class and hour-class reports up to date in ``sink``.

    State is one grouping-sets aggregate (partial sums and counts per
    route-class, service-class and hour-class group), so it grows with the
    number of groups, not with the rows. ``sink`` holds the reports stacked.
    """
    stream = read_stream(spark, source, schema)
    partials = suite_partials(stream, cols, sets=("route_class", "service_class", "hour_class"))
    sum_type = sales_sum_type(stream, cols)

    def finish(batch: DataFrame) -> DataFrame:
        return stacked_from_partials(batch, sum_type, names=STREAM_REPORTS)

    return start_replacing(partials, sink, checkpoint, trigger, finish)
