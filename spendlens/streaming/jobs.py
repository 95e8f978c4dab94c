"""The service's streaming jobs.

Every job reads a table folder as a file stream (oldest file first), keeps
its progress in a checkpoint under ``work``, and can be stopped and started
again: offsets are committed only after a micro-batch's output is written,
and outputs are keyed by batch id so a replayed batch replaces itself.
With ``available_now`` the job processes what is there and returns the
current table; otherwise it keeps running until the query is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField,
                               StructType)

from ..functions.categories import CATEGORIES
from ..functions.numbers import hours_between, utc_date
from ..operators import bayes, ratings
from ..operators.payments import distinct_payments, shares_from_sums
from ..sources.schemas import PAY_HISTORY, SPEND_SHARES, TYPE_RATINGS
from ..sources.tables import read_table, stream_table
from . import changelog
from .keyed import BUCKET_KEYS, KeyedTable

LATENESS_HOURS = 72


def _start(stream_df: DataFrame, name: str, work: str, handler=None, mode: str = "update",
           available_now: bool = True):
    writer = (stream_df.writeStream.outputMode(mode)
              .option("checkpointLocation", f"{work}/checkpoints/{name}"))
    if handler is not None:
        writer = writer.foreachBatch(handler)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# --- spend shares -----------------------------------------------------------

SEEN = StructType([StructField("pay_id", LongType())])
USER_SUMS = StructType([StructField("uno", LongType()), *[StructField(c, LongType()) for c in CATEGORIES]])


def count_once(seen: KeyedTable, batch: DataFrame, batch_id: int, count, ids: DataFrame | None = None) -> None:
    """Hand ``count`` the payments that no earlier batch had, once each, then remember their ids.

    Ids are looked up only in the stored ranges that the batch falls into.  They
    are published last, so a batch that failed before is counted anew.  The ids are
    read three times and the batch once more: either can be persisted, the
    ``pay_id`` column then being given as ``ids`` if only that is.
    """
    ids = batch.select("pay_id") if ids is None else ids
    known, ranges = seen.near(ids, batch_id)
    count(distinct_payments(batch, rows=ids.count()).join(known, "pay_id", "left_anti"))
    if ranges:
        seen.publish(known.union(ids).distinct(), ranges, batch_id)


def spend_profiles_stream(spark: SparkSession, base: str, work: str, available_now: bool = True,
                          compact_every: int = 10, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Maintain per-user spend shares as payment files arrive.

    Seen ``pay_id`` values and per-user category sums lie in keyed tables on
    disk, so memory doesn't grow with them.  A micro-batch appends the new
    shares of only those users whose sums changed to the change table.  Its
    payment ids are kept until it is done, as several steps need nothing else.
    """
    out = f"{work}/spend_shares"
    seen = KeyedTable(spark, f"{work}/seen_payments", SEEN, "pay_id", bucket_keys)
    sums = KeyedTable(spark, f"{work}/user_sums", USER_SUMS, "uno", bucket_keys)

    def handle(batch: DataFrame, batch_id: int) -> None:
        def count(fresh: DataFrame) -> None:
            added = fresh.groupBy("uno").agg(*[F.sum(c).alias(c) for c in CATEGORIES]).persist()
            old, touched = sums.near(added, batch_id)
            now = (old.withColumn("changed", F.lit(False)).union(added.withColumn("changed", F.lit(True)))
                   .groupBy("uno").agg(*[F.sum(c).alias(c) for c in CATEGORIES], F.max("changed").alias("changed"))).persist()
            changelog.write_batch(shares_from_sums(now.where("changed"), ["uno"]), out, batch_id)
            if touched:
                sums.publish(now, touched, batch_id)
            now.unpersist()
            added.unpersist()

        ids = batch.select("pay_id").persist()
        count_once(seen, batch, batch_id, count, ids)
        ids.unpersist()
        if changelog.due(batch_id, compact_every):
            changelog.compact(spark, out, SPEND_SHARES, ["uno"])

    paid = stream_table(spark, base, "pay_history").where(F.col("uno").isNotNull())
    changelog.run_to_end(_start(paid, "spend_shares", work, handle, "append", available_now))
    return changelog.read_current(spark, out, SPEND_SHARES, ["uno"])


# --- daily category spend ---------------------------------------------------

DAILY_SCHEMA = StructType([StructField("day", DateType()), StructField("category", StringType()),
                           StructField("amount", LongType()), StructField("n_payments", LongType())])


def daily_category_spend_stream(spark: SparkSession, base: str, work: str,
                                available_now: bool = True, lateness_hours: int = LATENESS_HOURS,
                                bucket_keys: int = BUCKET_KEYS) -> tuple[DataFrame, DataFrame]:
    """Daily spend per category, closing each day after the lateness allowance.

    A record counts when it arrived at most ``lateness_hours`` after it was
    made; later records go to a side table instead.  The rule is applied
    per record, from its own two timestamps, so the result does not depend
    on how records are spread over micro-batches: a day is final once the
    arrival clock is ``lateness_hours`` past its end.  Each batch writes what
    it adds to its days; seen ``pay_id`` values lie in a keyed table on disk,
    so that repeats count once.  Returns ``(daily, too_late)``.
    """
    delay = hours_between(F.col("paid_at"), F.col("ingested_at"))
    on_time = (stream_table(spark, base, "pay_history")
               .where(F.col("paid_at").isNotNull() & ~F.coalesce(delay > lateness_hours, F.lit(False))))
    out = f"{work}/daily_spend"
    seen = KeyedTable(spark, f"{work}/seen_payments", SEEN, "pay_id", bucket_keys)

    def handle(batch: DataFrame, batch_id: int) -> None:
        count_once(seen, batch, batch_id, lambda fresh: changelog.write_batch(daily_spend(fresh), out, batch_id))

    running = [_start(on_time, "daily_spend", work, handle, "append", available_now),
               _start_late(spark, base, work, available_now, lateness_hours)]
    try:
        for query in running:
            changelog.run_to_end(query)
    finally:
        for query in running:
            query.stop()  # nothing to do for one that has ended
    added = changelog.read_batches(spark, out, DAILY_SCHEMA)
    daily = added.groupBy("day", "category").agg(*[F.sum(c).alias(c) for c in ("amount", "n_payments")])
    return daily, _late(spark, work)


def daily_spend(payments: DataFrame) -> DataFrame:
    """Amount and number of payments per UTC day and category; summed per day before the categories become rows."""
    days = payments.groupBy(utc_date(F.col("paid_at")).alias("day")).agg(
        *[F.struct(F.lit(c).alias("category"), F.sum(c).alias("amount"), F.count_if(F.col(c) > 0).alias("n_payments")).alias(c)
          for c in CATEGORIES])
    return days.select("day", F.inline(F.array(*CATEGORIES)))


def _start_late(spark: SparkSession, base: str, work: str, available_now: bool, lateness_hours: int):
    delay = hours_between(F.col("paid_at"), F.col("ingested_at"))
    late = (stream_table(spark, base, "pay_history").withColumn("delay_hours", delay)
            .where(F.col("delay_hours") > lateness_hours).dropDuplicates(["pay_id"]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, f"{work}/too_late", batch_id)

    return _start(late, "too_late", work, handle, "append", available_now)


def _late(spark: SparkSession, work: str) -> DataFrame:
    schema = StructType([*PAY_HISTORY.fields, StructField("delay_hours", DoubleType())])
    return changelog.read_batches(spark, f"{work}/too_late", schema).drop("batch_id")


def late_records_stream(spark: SparkSession, base: str, work: str, available_now: bool = True,
                        lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Payments that came too late for the daily spend stream, with their delay.

    They are what a closed day lacks.  A record delivered again is listed once,
    also across batches and restarts.
    """
    changelog.run_to_end(_start_late(spark, base, work, available_now, lateness_hours))
    return _late(spark, work)


# --- pair ratings -----------------------------------------------------------

PAIR_KEYS = ["source", "target"]
# A rater's latest rating of a pair, and what makes it the latest.
RATER_SCHEMA = StructType([
    StructField("rater_uno", LongType()), StructField("source", StringType()), StructField("target", StringType()),
    StructField("rate", DoubleType()),
    StructField("version", StructType([TYPE_RATINGS["rated_at"], TYPE_RATINGS["rating_id"]]))])
# Sums are decimals, so that what a newer rating replaces is taken off exactly.
PAIR_SUMS = "source string, target string, total decimal(38,12), n_raters bigint"


def rating_steps(old: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raters' latest ratings after a batch, and by how much it moves each pair's sum and number of raters."""
    both = (old.select("rater_uno", *PAIR_KEYS, F.struct("rate", "version").alias("old"))
            .join(new.select("rater_uno", *PAIR_KEYS, F.struct("rate", "version").alias("new")),
                  ["rater_uno", *PAIR_KEYS], "full"))
    newer = F.col("new").isNotNull() & (F.col("old").isNull() | (F.col("new.version") > F.col("old.version")))
    latest = both.select("rater_uno", *PAIR_KEYS, F.when(newer, F.col("new")).otherwise(F.col("old")).alias("now"))
    exact = [F.coalesce(F.col(f"{side}.rate").cast("decimal(28,12)"), F.lit(0)) for side in ("new", "old")]
    moves = both.where(newer).groupBy(*PAIR_KEYS).agg(
        F.sum(exact[0] - exact[1]).alias("total"), F.count_if(F.col("old").isNull()).alias("n_raters"))
    return latest.select("rater_uno", *PAIR_KEYS, "now.rate", "now.version"), moves


def cf_update_stream(spark: SparkSession, base: str, work: str, available_now: bool = True,
                     bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Keep pair ratings current as ratings arrive; each rater's latest valid rating of a pair counts.

    A batch looks up the earlier ratings of its own raters only, and moves the
    pairs' sums by what its newer ratings add and replace.  Invalid ratings go
    to quarantine with a reason.  Pair ratings and the popularity list are
    written as version ``v=<batch>``, marked complete last.  A rating arriving
    after a newer one, or again, changes nothing.
    """
    raters = KeyedTable(spark, f"{work}/rater_latest", RATER_SCHEMA, "rater_uno", bucket_keys)
    sums_dir, pairs_dir, popularity_dir = (f"{work}/{name}" for name in ("pair_sums", "pair_ratings", "popularity"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid, bad = ratings.clean_ratings(batch)
        changelog.write_batch(bad, f"{work}/rating_quarantine", batch_id)
        new = ratings.latest_rater_ratings(valid).persist()
        old, touched = raters.near(new, batch_id)
        latest, moves = rating_steps(old, new)
        before = changelog.latest_complete_version(spark, sums_dir, below=batch_id)
        if before:
            moves = moves.union(spark.read.schema(PAIR_SUMS).parquet(before))
        sums_v, pairs_v = f"{sums_dir}/v={batch_id}", f"{pairs_dir}/v={batch_id}"
        (moves.groupBy(*PAIR_KEYS).agg(F.sum("total").cast("decimal(38,12)").alias("total"), F.sum("n_raters").alias("n_raters"))
         .write.mode("overwrite").parquet(sums_v))
        rate = (F.col("total").cast("double") / F.col("n_raters")).alias("rate")
        pairs = spark.read.schema(PAIR_SUMS).parquet(sums_v).select(*PAIR_KEYS, rate, "n_raters")
        pairs.write.mode("overwrite").parquet(pairs_v)
        ratings.popularity(pairs).write.mode("overwrite").parquet(f"{popularity_dir}/v={batch_id}")
        raters.publish(latest, touched, batch_id)
        for done in (sums_v, pairs_v):
            changelog.mark_complete(spark, done)
        new.unpersist()

    changelog.run_to_end(_start(stream_table(spark, base, "type_ratings"), "ratings", work, handle, "append", available_now))
    version = changelog.latest_complete_version(spark, pairs_dir)
    if version is None:
        return spark.createDataFrame([], "source string, target string, rate double, n_raters bigint")
    return spark.read.parquet(version)


# --- naive Bayes model ------------------------------------------------------

def nb_batch_handler(spark: SparkSession, seed: bayes.NBCounts, work: str, compact_every: int = 10):
    """The micro-batch step of :func:`nb_update_stream`.

    Writes the batch's rejected examples and count deltas under its batch
    id (a replay replaces them), then the model version built from the
    prototype counts and all deltas so far, marked complete last.  Every
    ``compact_every`` batches the deltas are summed into a snapshot.
    """
    w_path, n_path, quarantine, models = (f"{work}/nb_weight_deltas", f"{work}/nb_label_deltas",
                                          f"{work}/example_quarantine", f"{work}/nb_models")
    w_schema = StructType([StructField("label", StringType()), StructField("feature", StringType()),
                           StructField("weight", DoubleType())])
    n_schema = StructType([StructField("label", StringType()), StructField("n_examples", LongType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = bayes.parse_examples(batch)
        changelog.write_batch(rejected, quarantine, batch_id)
        delta = bayes.counts_from_examples(accepted)
        changelog.write_batch(delta.weights, w_path, batch_id)
        changelog.write_batch(delta.labels, n_path, batch_id)
        if changelog.due(batch_id, compact_every):
            changelog.compact_sums(spark, w_path, w_schema, ["label", "feature"], ["weight"])
            changelog.compact_sums(spark, n_path, n_schema, ["label"], ["n_examples"])
        so_far = bayes.NBCounts(changelog.read_batches(spark, w_path, w_schema).drop("batch_id"),
                                changelog.read_batches(spark, n_path, n_schema).drop("batch_id"))
        model_v = f"{models}/v={batch_id}"
        bayes.fit(seed.union(so_far)).write.mode("overwrite").parquet(model_v)
        changelog.mark_complete(spark, model_v)

    return handle


def current_nb_model(spark: SparkSession, work: str) -> DataFrame | None:
    """The newest complete model version under ``work``, if any."""
    version = changelog.latest_complete_version(spark, f"{work}/nb_models")
    return spark.read.parquet(version) if version else None


def nb_update_stream(spark: SparkSession, base: str, work: str,
                     available_now: bool = True, compact_every: int = 10) -> DataFrame:
    """Keep the spend-type model current as labelled examples arrive.

    Each micro-batch writes its own count deltas (summed weights per label
    and feature, example counts per label) under its batch id, so a replay
    replaces rather than adds.  The model version ``v=<batch>`` is the
    prototype counts plus all deltas so far, written and then marked
    complete.  Rejected examples go to quarantine with a reason.
    """
    seed = bayes.counts_from_prototypes(read_table(spark, base, "pay_prototypes"))
    src = stream_table(spark, base, "pay_examples")
    handle = nb_batch_handler(spark, seed, work, compact_every)
    changelog.run_to_end(_start(src, "examples", work, handle, "append", available_now))
    model = current_nb_model(spark, work)
    return model if model is not None else bayes.fit(seed)
