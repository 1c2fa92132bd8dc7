"""Structured Streaming jobs over arriving payment records.

Every job reads the records as a stream, cleans them exactly like the batch
cleaning job, and keeps a stored result current. Aggregates are Spark's
stateful streaming aggregations (state in the state store, restored from the
checkpoint after a stop); their changed keys are written per micro-batch to an
:class:`EpochStore`, whose newest version per key is the result. When all
records have arrived, each result equals its batch counterpart.

Each ``*_job(spark, source, work)`` function takes the folder (or glob) of
arriving record files and a work folder holding the checkpoint and the stored
result; running it again after more files arrive continues from the
checkpoint. The ``(spark, data_dir)`` functions stream a stored table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens import schemas
from cardlens.functions.money import parse_money
from cardlens.operators import spending
from cardlens.operators.cleaning import invalid_amount_rows
from cardlens.operators.quantiles import exact_quantiles
from cardlens.operators.windows import rolling_mean
from cardlens.plans.clean import clean
from cardlens.plans.features import ROLLING_ORDER, build_features
from cardlens.session import run_dir
from cardlens.sources.tables import read_parquet
from cardlens.streaming.source import event_time, payment_stream, run_available, table_stream_source
from cardlens.streaming.store import EpochStore


def _cleaned(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    return clean(payment_stream(spark, source, max_files))


def _parsed(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    return _cleaned(spark, source, max_files).withColumn("amount", parse_money("amount"))


# Appending jobs ---------------------------------------------------------------


def clean_payments_job(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Append cleaned records to the processed table (exactly-once file sink)."""
    out = f"{work}/processed"
    run_available(_cleaned(spark, source, max_files), f"{work}/checkpoint", sink_path=out)
    return read_parquet(spark, out, schemas.PROCESSED_PAYMENTS)


def invalid_amounts_job(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Append records with a missing or invalid amount, raw columns unchanged, to the quarantine."""
    out = f"{work}/quarantine"
    run_available(invalid_amount_rows(payment_stream(spark, source, max_files)), f"{work}/checkpoint", sink_path=out)
    return read_parquet(spark, out, schemas.RAW_PAYMENTS)


# Keyed running aggregates -----------------------------------------------------


def _keyed_aggregate(stream: DataFrame, keys: list[str], aggs: list, work: str) -> EpochStore:
    store = EpochStore(f"{work}/state_rows")

    def batch(df: DataFrame, epoch: int) -> None:
        store.write(df, epoch)

    run_available(stream.groupBy(*keys).agg(*aggs), f"{work}/checkpoint", batch, output_mode="update")
    return store


def _spending_aggs():
    return [
        F.sum("amount").alias("_sum"),
        F.count("amount").alias("_valued"),
        F.min("amount").alias("_min"),
        F.max("amount").alias("_max"),
        F.count(F.lit(1)).alias("_rows"),
    ]


def _spending_result(spark, store: EpochStore, key: str, prefix: str, count_name: str) -> DataFrame:
    latest = store.latest_per_key(spark, [key])
    return latest.select(
        key,
        F.try_divide(F.col("_sum"), F.when(F.col("_valued") > 0, F.col("_valued"))).alias(f"avg{prefix}_spending"),
        F.col("_min").alias(f"min{prefix}_spending"),
        F.col("_max").alias(f"max{prefix}_spending"),
        F.col("_rows").alias(count_name),
    )


def client_spending_job(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Running client statistics; state keeps sum, valued count, min, max and rows per client."""
    store = _keyed_aggregate(_parsed(spark, source, max_files), ["client_id_x"], _spending_aggs(), work)
    return _spending_result(spark, store, "client_id_x", "", "transaction_count")


def merchant_spending_job(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    store = _keyed_aggregate(_parsed(spark, source, max_files), ["merchant_id"], _spending_aggs(), work)
    return _spending_result(spark, store, "merchant_id", "_merchant", "merchant_transaction_count")


def top_clients_job(spark: SparkSession, source: str, work: str, max_files: int | None = None, k: int = 20) -> DataFrame:
    """Totals of every client are kept; the list is the top ``k`` of the stored totals."""
    aggs = [F.sum("amount").alias("amount")]
    store = _keyed_aggregate(_parsed(spark, source, max_files), ["client_id_x"], aggs, work)
    return spending.top_clients(store.latest_per_key(spark, ["client_id_x"]), k=k)


def daily_volume_job(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Running volume and row count per purchase day; days stay open for good, as there is one row of state per day."""
    rows = _parsed(spark, source, max_files).where(F.col("date").isNotNull()).withColumn("_event", event_time("date"))
    per_day = (
        rows.groupBy(F.window("_event", "1 day").alias("_w"))
        .agg(F.min(F.to_date("date")).alias("day"), F.sum("amount").alias("_sum"), F.count(F.lit(1)).alias("n_rows"))
        .drop("_w")
    )
    store = EpochStore(f"{work}/state_rows")
    run_available(per_day, f"{work}/checkpoint", lambda df, e: store.write(df, e), output_mode="update")
    latest = store.latest_per_key(spark, ["day"])
    return latest.select("day", F.coalesce(F.col("_sum"), F.lit(0.0)).alias("volume"), "n_rows").orderBy("day")


def missing_counts_job(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Running NULL count per raw column (a single-row streaming aggregate)."""
    stream = payment_stream(spark, source, max_files)
    names = stream.columns
    agg = stream.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in names])
    store = EpochStore(f"{work}/state_rows")
    run_available(agg, f"{work}/checkpoint", lambda df, e: store.write(df, e), output_mode="update")
    latest = store.newest_epoch(spark)
    if latest is None:
        latest = spark.createDataFrame([tuple(0 for _ in names)], ", ".join(f"`{c}` long" for c in names))
    # The stored row holds each column's count; rebuild the per-column table from it.
    total = sum((F.col(c) for c in names), F.lit(0).cast("long"))
    rows = F.array(
        F.struct(F.lit(0).alias("position"), F.lit(None).cast("string").alias("column_name"), total.alias("missing")),
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.col(c).cast("long").alias("missing"))
            for i, c in enumerate(names)
        ],
    )
    return latest.select(F.inline(rows))


# Jobs that revise stored rows --------------------------------------------------


def amount_anomalies_job(spark: SparkSession, source: str, work: str, max_files: int | None = None, q: float = 0.99) -> DataFrame:
    """Rows strictly above the exact ``q`` quantile of every amount seen so far.

    Per micro-batch: the batch's rows are stored (sorted by amount, so a later
    ``amount > t`` scan skips most row groups), the per-amount counts are
    merged into a new version of the count table, the threshold is taken from
    the counts, and the anomaly table is rewritten against the new threshold,
    so rows flagged against an earlier, lower threshold drop out.
    """
    rows_store = EpochStore(f"{work}/rows")
    counts_store = EpochStore(f"{work}/amount_counts")
    thresholds = EpochStore(f"{work}/threshold")
    anomalies = EpochStore(f"{work}/anomalies")

    def batch(df: DataFrame, epoch: int) -> None:
        kept = df.where(F.col("amount").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
        rows_store.write(kept, epoch, sort_by=["amount"])
        fresh = kept.groupBy("amount").agg(F.count(F.lit(1)).alias("n"))
        earlier = counts_store.newest_epoch(spark, before=epoch)
        merged = fresh if earlier is None else earlier.unionByName(fresh)
        counts_store.write(merged.groupBy("amount").agg(F.sum("n").alias("n")), epoch)
        counts = counts_store.newest_epoch(spark)
        t = exact_quantiles(counts, "amount", [q], weight="n").select("quantile").first()
        threshold = t[0] if t is not None else None
        thresholds.write(spark.createDataFrame([(threshold,)], "threshold double"), epoch)
        stored_rows = rows_store.read(spark).where(F.col("epoch") <= epoch).drop("epoch")
        above = stored_rows.where(F.col("amount") > threshold) if threshold is not None else stored_rows.limit(0)
        anomalies.write(above, epoch)
        kept.unpersist()

    run_available(_parsed(spark, source, max_files), f"{work}/checkpoint", batch)
    result = anomalies.newest_epoch(spark)
    if result is None:
        return spark.createDataFrame([], schemas.PROCESSED_PAYMENTS).withColumn("amount", F.lit(None).cast("double"))
    return result.select(*schemas.PROCESSED_PAYMENTS.fieldNames())


def _context_rows(before: DataFrame, key, lookback: int = 6) -> DataFrame:
    """The last ``lookback`` rows before each client's cut, found in a widening time range.

    Only rows within ``days`` of the cut are ranked, so a busy client's old
    history is never read into one task; the range grows only for clients that
    have older rows but too few recent ones.
    """
    cut_date = F.col("_cut.transaction_date")
    days = 1
    while True:
        since = F.timestamp_add("DAY", F.lit(-days), cut_date)
        recent = before.where(F.col("transaction_date") >= since)
        rank = F.row_number().over(Window.partitionBy("client_id_x").orderBy(key.desc()))
        context = recent.withColumn("_r", rank).where(F.col("_r") <= lookback).drop("_r")
        found = context.groupBy("client_id_x").agg(F.count(F.lit(1)).alias("_got"))
        older = before.where(F.col("transaction_date") < since).select("client_id_x").distinct()
        short = older.join(found, "client_id_x", "left").where(F.coalesce(F.col("_got"), F.lit(0)) < lookback)
        if short.isEmpty():
            return context
        days *= 8


def rolling_client_mean_job(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Seven-row rolling client mean of model rows, revised when late records arrive.

    Per micro-batch the complete rows (amount, purchase and posting time
    present) are stored. For each client that received rows, the batch's cut
    is the smallest ordering key among its new rows: only the client's rows at
    or after the cut can change, so only they are recomputed, with the six
    rows before the cut as context. A stored value stays valid until a later
    batch's cut falls at or before its key, so a batch costs in proportion to
    the rows after its earliest late row, not to the client's whole history.
    """
    rows_store = EpochStore(f"{work}/rows")
    cuts_store = EpochStore(f"{work}/cuts")
    results = EpochStore(f"{work}/weekly_avg")
    cols = ["client_id_x", *ROLLING_ORDER]
    key = F.struct(*[F.col(c) for c in ROLLING_ORDER])

    def batch(df: DataFrame, epoch: int) -> None:
        rows = df.where(F.col("amount").isNotNull() & F.col("date").isNotNull() & F.col("timestamp").isNotNull())
        rows = rows.withColumnRenamed("date", "transaction_date").select(*cols)
        rows_store.write(rows, epoch)
        cuts_store.write(rows.groupBy("client_id_x").agg(F.min(key).alias("_cut")), epoch)
        cuts = cuts_store.read(spark).where(F.col("epoch") == epoch).drop("epoch")
        history = rows_store.read(spark).where(F.col("epoch") <= epoch).drop("epoch").join(cuts, "client_id_x")
        after = history.where(key >= F.col("_cut"))
        context = _context_rows(history.where(key < F.col("_cut")), key)
        segment = after.withColumn("_new", F.lit(True)).unionByName(context.withColumn("_new", F.lit(False)))
        means = rolling_mean(segment, "client_id_x", "amount", ROLLING_ORDER, n=7, out="weekly_avg")
        results.write(means.where("_new").select(*cols, "weekly_avg"), epoch)

    run_available(_parsed(spark, source, max_files), f"{work}/checkpoint", batch)
    stored = results.read(spark)
    if stored is None:
        return spark.createDataFrame([], "id_x long, client_id_x long, transaction_date timestamp_ntz, weekly_avg double")
    # A value is superseded by any later batch of its client whose cut is at or before its key.
    later = Window.partitionBy("client_id_x").orderBy(F.col("epoch").desc()).rowsBetween(Window.unboundedPreceding, -1)
    cuts = cuts_store.read(spark).withColumn("_later", F.min("_cut").over(later)).select("client_id_x", "epoch", "_later")
    valid = stored.join(cuts, ["client_id_x", "epoch"]).where(F.col("_later").isNull() | (key < F.col("_later")))
    return valid.select("id_x", "client_id_x", "transaction_date", "weekly_avg")


def feature_table_job(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Keep the processed rows and the per-client and per-merchant running statistics current.

    The statistics are streaming aggregates kept in the state store; the
    featured table is assembled from the stored rows on read, with the table
    mean and deviation and the dense codes taken at that moment.
    """
    rows_work, clients_work, merchants_work = f"{work}/rows", f"{work}/clients", f"{work}/merchants"
    processed = clean_payments_job(spark, source, rows_work, max_files)
    clients = client_spending_job(spark, source, clients_work, max_files)
    merchants = merchant_spending_job(spark, source, merchants_work, max_files)
    return build_features(processed, client_stats=clients, merchant_stats=merchants)


# Jobs over a stored table -------------------------------------------------------


def _on_table(job):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return job(spark, table_stream_source(data_dir), run_dir(spark, job.__name__))

    run.__name__ = job.__name__.removesuffix("_job")
    run.__doc__ = f"Stream the stored payment table through :func:`{job.__name__}`."
    return run


stream_clean_payments = _on_table(clean_payments_job)
stream_invalid_amounts = _on_table(invalid_amounts_job)
stream_client_spending = _on_table(client_spending_job)
stream_merchant_spending = _on_table(merchant_spending_job)
stream_top_clients = _on_table(top_clients_job)
stream_daily_volume = _on_table(daily_volume_job)
stream_missing_counts = _on_table(missing_counts_job)
stream_amount_anomalies = _on_table(amount_anomalies_job)
stream_rolling_client_mean = _on_table(rolling_client_mean_job)
stream_feature_table = _on_table(feature_table_job)

