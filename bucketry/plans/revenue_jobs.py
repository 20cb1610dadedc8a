"""Revenue jobs on the transaction feed.

Transactions are valid revenue events with their bucket and their file's
arrival key. The exact de-duplicated totals are stored per 5-minute bucket
with the seen ids; hourly and daily reports roll the stored totals up.
Audits compare the modes (exact, cross-batch, Bloom filter, raw) and list
the redeliveries behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketry.functions.event_time import DAY_MS, HOUR_MS, bucket_start
from bucketry.operators import bloom, revenue
from bucketry.operators.hot_keys import join_summaries
from bucketry.plans import feeds
from bucketry.plans.metric import IncrementalRun
from bucketry.plans.metrics import revenue_exact
from bucketry.plans.unique_users import resume_in_two_runs
from bucketry.session import run_folder
from bucketry.sources.tables import file_order

BLOOM_BITS, BLOOM_HASHES = bloom.size_for(bloom.DEFAULT_IDS, bloom.DEFAULT_FP_RATE)


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Valid transactions: ``file_id, line_no, fired_ts, tx_id, amount, modified_at, producer, time``."""
    return feeds.bucketed(spark, folder, "revenue", arrival=True)


def backfill(spark: SparkSession, folder: str, state_folder: str | None = None, events: DataFrame | None = None) -> IncrementalRun:
    """Store exact totals and seen ids per bucket from all landed files in one batch; ``events`` are these already decoded."""
    metric = revenue_exact()
    run = IncrementalRun(spark, metric, state_folder or run_folder(spark, "revenue_exact"))
    run.apply(transactions(spark, folder) if events is None else metric.events(events), run=0, batch=0)
    return run


def backfill_revenue_exact(spark: SparkSession, folder: str) -> DataFrame:
    """``time, revenue, transactions`` with each ``(bucket, tx_id)`` counted once."""
    return backfill(spark, folder).report()


def revenue_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    return resume_in_two_runs(spark, folder, revenue_exact(), "revenue_exact_resume").report()


def roll_up(run: IncrementalRun, width_ms: int, name: str) -> DataFrame:
    """Totals per longer period from the stored totals alone."""
    return run.current()["totals"].groupBy(bucket_start("time", width_ms).alias(name)).agg(
        F.sum("revenue").cast("long").alias("revenue"), F.sum("transactions").cast("long").alias("transactions")
    )


def revenue_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return roll_up(backfill(spark, folder), HOUR_MS, "hour")


def revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    return roll_up(backfill(spark, folder), DAY_MS, "day")


def revenue_no_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.raw_totals(feeds.bucketed(spark, folder, "revenue"))


def revenue_gross_and_refunds(spark: SparkSession, folder: str) -> DataFrame:
    kept = revenue.kept_rows(transactions(spark, folder))
    amount = F.col("amount").cast("long")
    return kept.groupBy("time").agg(
        F.sum(F.when(amount > 0, amount).otherwise(0)).cast("long").alias("gross"),
        F.sum(F.when(amount < 0, amount).otherwise(0)).cast("long").alias("refunds"),
        F.sum(amount).cast("long").alias("net"),
        F.sum(F.when(amount == 0, 1).otherwise(0)).cast("long").alias("zero_rows"),
    )


def tx_first_delivery_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid row flagged as the counted delivery or a duplicate.

    The kept row of each pair is found by a partial aggregation and brought
    back to the pair's rows, which stay spread over the tasks however many a
    single pair has.
    """
    tx = transactions(spark, folder)
    first = F.min(F.struct("modified_at", "file_id", "fired_ts", "amount", "line_no")).alias("first")
    pairs = tx.groupBy(*revenue.PAIR).agg(F.count(F.lit(1)).alias("deliveries"), first)
    flagged = join_summaries(tx, pairs, revenue.PAIR, "deliveries", F.concat_ws(":", "file_id", "line_no"))
    return flagged.select(
        "file_id", "line_no", "time", "tx_id", "amount",
        ((F.col("file_id") == F.col("first.file_id")) & (F.col("line_no") == F.col("first.line_no"))).alias("kept"),
        (file_order() > F.struct("first.modified_at", "first.file_id")).alias("seen_before"),
    )


def redelivered_transactions(spark: SparkSession, folder: str) -> DataFrame:
    tx = transactions(spark, folder)
    pairs = tx.groupBy("time", "tx_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("file_id").alias("files"),
        F.count_distinct("amount").alias("amounts"),
        F.min(F.struct("modified_at", "file_id", "fired_ts", "amount", "line_no")).alias("_k"),
    ).where(F.col("deliveries") >= 2)
    return pairs.select(
        "time", "tx_id", "deliveries", "files", "amounts",
        F.col("_k.file_id").alias("first_file_id"), F.col("_k.amount").alias("kept_amount"),
    )


def tx_ids_in_several_buckets(spark: SparkSession, folder: str) -> DataFrame:
    kept = revenue.kept_rows(transactions(spark, folder))
    return kept.groupBy("tx_id").agg(
        F.count(F.lit(1)).alias("buckets"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"),
        F.sum(F.col("amount").cast("long")).alias("counted_amount"),
    ).where(F.col("buckets") >= 2)


def bloom_false_positive_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per bucket, rows and revenue the Bloom-filter mode loses against cross-batch exact."""
    acc = revenue.bloom_accepted(transactions(spark, folder), BLOOM_BITS, BLOOM_HASHES)
    ok = F.col("accepted")
    return acc.groupBy("time").agg(
        F.sum("rows").cast("long").alias("exact_rows"),
        F.sum("revenue").cast("long").alias("exact_revenue"),
        F.sum(F.when(ok, F.col("rows")).otherwise(0)).cast("long").alias("bloom_rows"),
        F.sum(F.when(ok, F.col("revenue")).otherwise(0)).cast("long").alias("bloom_revenue"),
    ).select(
        "time", "exact_rows", "exact_revenue", "bloom_rows", "bloom_revenue",
        (F.col("exact_rows") - F.col("bloom_rows")).alias("lost_rows"),
        (F.col("exact_revenue") - F.col("bloom_revenue")).alias("lost_revenue"),
    )


def revenue_bloom_sized_per_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Bloom-filter revenue that keeps 1% false positives in buckets of any size.

    The filters are stored with the totals; the report leaves them out.
    """
    path = run_folder(spark, "revenue_bloom_sized")
    revenue.bloom_sized(transactions(spark, folder)).write.parquet(path)
    return spark.read.parquet(path).drop("bloom")


def bloom_saturation_report(spark: SparkSession, folder: str) -> DataFrame:
    ids = feeds.bucketed(spark, folder, "revenue").groupBy("time").agg(F.count_distinct("tx_id").alias("ids"))
    return ids.select(
        "time", "ids", (F.col("ids") > bloom.DEFAULT_IDS).alias("over_capacity"),
        bloom.false_positive_rate(F.col("ids"), BLOOM_BITS, BLOOM_HASHES).alias("fp_rate"),
    )


def revenue_state_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The totals each touched bucket holds after each file, files taken in arrival order.

    A pair counts in the file where it first appears, so the total after file
    ``f`` is the running sum, over the bucket's touched files in arrival
    order, of the amounts first counted in each. The window runs over one row
    per (bucket, touched file), not over transactions. Each file's version is
    written to a folder of its own before being returned.
    """
    tx = transactions(spark, folder)
    kept = revenue.kept_rows(tx)
    delta = kept.groupBy("time", "modified_at", "file_id").agg(
        F.sum(F.col("amount").cast("long")).alias("_rev"), F.count(F.lit(1)).alias("_n")
    )
    touched = tx.select("time", "modified_at", "file_id").distinct()
    steps = touched.join(delta, ["time", "modified_at", "file_id"], "left")
    order = Window.partitionBy("time").orderBy("modified_at", "file_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    versions = steps.select(
        "file_id", "time",
        F.sum(F.coalesce("_rev", F.lit(0))).over(order).cast("long").alias("revenue_after"),
        F.sum(F.coalesce("_n", F.lit(0))).over(order).cast("long").alias("transactions_after"),
    )
    path = run_folder(spark, "revenue_state_versions")
    versions.repartition("file_id").write.partitionBy("file_id").parquet(path)
    return spark.read.schema(versions.schema).parquet(path).select(*versions.columns)


# Expected-result SQL (DuckDB) of the exact revenue reports. ``kept`` holds the one
# counted row of each (bucket, tx_id) pair.
EXACT_REVENUE_PER_BUCKET_SQL = feeds.with_valid(
    "SELECT time, sum(amount)::BIGINT AS revenue, count(*) AS transactions FROM kept GROUP BY time", "revenue"
)
CROSS_BATCH_REVENUE_PER_BUCKET_SQL = feeds.with_valid(
    """SELECT time, sum(amount)::BIGINT AS revenue, count(*) AS accepted_rows FROM (
         SELECT t.* FROM transactions t JOIN kept k USING (time, tx_id)
         WHERE t.modified_at = k.modified_at AND t.file_id = k.file_id) GROUP BY time""",
    "revenue",
)
RAW_REVENUE_PER_BUCKET_SQL = feeds.with_valid(
    "SELECT time, sum(amount)::BIGINT AS revenue, count(*) AS rows FROM transactions GROUP BY time", "revenue"
)
EXACT_REVENUE_PER_HOUR_SQL = feeds.with_valid(
    f"""SELECT {feeds.bucket_sql('time', HOUR_MS)} AS hour, sum(amount)::BIGINT AS revenue, count(*) AS transactions
        FROM kept GROUP BY 1""",
    "revenue",
)
EXACT_REVENUE_PER_DAY_SQL = feeds.with_valid(
    f"""SELECT {feeds.bucket_sql('time', DAY_MS)} AS day, sum(amount)::BIGINT AS revenue, count(*) AS transactions
        FROM kept GROUP BY 1""",
    "revenue",
)
GROSS_AND_REFUNDS_PER_BUCKET_SQL = feeds.with_valid(
    """SELECT time, sum(CASE WHEN amount > 0 THEN amount ELSE 0 END)::BIGINT AS gross,
              sum(CASE WHEN amount < 0 THEN amount ELSE 0 END)::BIGINT AS refunds,
              sum(amount)::BIGINT AS net, count(*) FILTER (WHERE amount = 0) AS zero_rows
       FROM kept GROUP BY time""",
    "revenue",
)
FIRST_DELIVERY_FLAGS_SQL = feeds.with_valid(
    """SELECT t.file_id, t.line_no, t.time, t.tx_id, t.amount,
              (t.file_id = k.file_id AND t.line_no = k.line_no) AS kept,
              (t.modified_at > k.modified_at OR (t.modified_at = k.modified_at AND t.file_id > k.file_id)) AS seen_before
       FROM transactions t JOIN kept k USING (time, tx_id)""",
    "revenue",
)
REDELIVERED_PAIRS_SQL = feeds.with_valid(
    """SELECT time, tx_id, count(*) AS deliveries, count(DISTINCT t.file_id) AS files,
              count(DISTINCT t.amount) AS amounts, any_value(k.file_id) AS first_file_id,
              any_value(k.amount) AS kept_amount
       FROM transactions t JOIN kept k USING (time, tx_id) GROUP BY time, tx_id HAVING count(*) >= 2""",
    "revenue",
)
IDS_IN_SEVERAL_BUCKETS_SQL = feeds.with_valid(
    """SELECT tx_id, count(*) AS buckets, min(time) AS first_time, max(time) AS last_time,
              sum(amount)::BIGINT AS counted_amount FROM kept GROUP BY tx_id HAVING count(*) >= 2""",
    "revenue",
)
REVENUE_AFTER_EACH_FILE_SQL = feeds.with_valid(
    """SELECT file_id, time,
              sum(coalesce(d.rev, 0)) OVER w::BIGINT AS revenue_after,
              sum(coalesce(d.n, 0)) OVER w::BIGINT AS transactions_after
       FROM (SELECT DISTINCT time, modified_at, file_id FROM transactions) s
       LEFT JOIN (SELECT time, modified_at, file_id, sum(amount) AS rev, count(*) AS n FROM kept GROUP BY ALL) d
            USING (time, modified_at, file_id)
       WINDOW w AS (PARTITION BY time ORDER BY modified_at, file_id ROWS UNBOUNDED PRECEDING)""",
    "revenue",
)
BLOOM_FILL_PER_BUCKET_SQL = feeds.with_valid(
    f"""SELECT time, count(DISTINCT tx_id) AS ids, count(DISTINCT tx_id) > {bloom.DEFAULT_IDS} AS over_capacity,
              pow(1 - exp(-{BLOOM_HASHES} * count(DISTINCT tx_id) / {BLOOM_BITS}.0), {BLOOM_HASHES}) AS fp_rate
       FROM transactions GROUP BY time""",
    "revenue",
)
