"""Revenue per bucket with redelivered transactions removed.

Transactions are rows ``time`` (bucket), ``tx_id``, ``amount``, ``fired_ts``
and the arrival key of their file (``modified_at``, ``file_id``), plus
``line_no`` where known. De-duplication is per ``(time, tx_id)`` pair: the
same id in another bucket is another transaction. Sums are BIGINT.

Modes:

* **exact**: each pair counts once, with its row from the earliest file
  holding it and, inside that file, the smallest ``(fired_ts, amount)``.
* **cross-batch**: with one file per batch, every row of a pair in its first
  file counts (repeats inside that file included), later rows do not.
* **bloom**: as cross-batch, but "seen before" is asked of a Bloom filter per
  bucket, so false positives drop some first deliveries.
* **once overall**: an id counts once in the whole feed, even if it comes again
  in another bucket. A filter that grows with the ids tells which were seen.
* **raw**: every row counts.

Each mode has a whole-table form (one pass over all files, used by
backfills and reports) and an incremental step that folds one batch into
stored state. The whole-table forms never gather a pair's rows in one
place: rows are first summed per ``(time, tx_id, file)`` and the earliest
file is then picked with ``min_by``, both partial aggregations, so even an
id that holds a third of all rows is reduced on every task first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketry.operators import bloom, growing_bloom
from bucketry.operators.hot_keys import join_summaries

PAIR = ["time", "tx_id"]


def _file_key() -> Column:
    return F.struct("modified_at", "file_id")


def kept_rows(tx: DataFrame) -> DataFrame:
    """The one counted row of each pair: ``time, tx_id, amount, fired_ts, file_id, line_no, modified_at``."""
    line = F.col("line_no") if "line_no" in tx.columns else F.lit(None).cast("int")
    pick = F.min(F.struct("modified_at", "file_id", "fired_ts", "amount", line.alias("line_no")))
    return tx.groupBy(*PAIR).agg(pick.alias("_k")).select(
        *PAIR, "_k.amount", "_k.fired_ts", "_k.file_id", "_k.line_no", "_k.modified_at"
    )


def exact_totals(tx: DataFrame) -> DataFrame:
    """``time, revenue, transactions`` counting each pair once."""
    return kept_rows(tx).groupBy("time").agg(
        F.sum(F.col("amount").cast("long")).alias("revenue"), F.count(F.lit(1)).alias("transactions")
    )


def first_file_groups(tx: DataFrame) -> DataFrame:
    """Per pair, its first file and the rows and amount it holds there.

    ``time, tx_id, modified_at, file_id, rows, revenue``.
    """
    per_file = tx.groupBy(*PAIR, "modified_at", "file_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("amount").cast("long")).alias("revenue")
    )
    first = F.min_by(F.struct("modified_at", "file_id", "rows", "revenue"), _file_key())
    return per_file.groupBy(*PAIR).agg(first.alias("_f")).select(*PAIR, "_f.*")


def cross_batch_totals(tx: DataFrame) -> DataFrame:
    """``time, revenue, accepted_rows`` with one file per batch (all rows of a pair's first file)."""
    return first_file_groups(tx).groupBy("time").agg(
        F.sum("revenue").alias("revenue"), F.sum("rows").alias("accepted_rows")
    )


def bloom_accepted(tx: DataFrame, bits: int, hashes: int) -> DataFrame:
    """Pairs a per-bucket Bloom filter accepts, files taken one per batch in arrival order.

    An id is rejected in its first file when every one of its bits was set by
    ids whose first file came earlier; an id rejected then sets no new bit,
    so the filter before a file is simply the union of the earlier first
    deliveries. That makes the file-by-file outcome a set computation:
    ``E(time, position)`` is the earliest first file setting a position, and
    a pair is accepted when one of its positions has ``E`` equal to its own
    first file. Returns ``time, tx_id, rows, revenue, accepted``.
    """
    return _accepted(_probes(first_file_groups(tx), bits, hashes))


def _probes(first: DataFrame, bits: int | Column, hashes: int) -> DataFrame:
    """One row per first delivery and bit position ``_pos``."""
    return first.select("*", F.explode(bloom.positions(F.col("tx_id"), bits, hashes)).alias("_pos"))


def _accepted(probes: DataFrame) -> DataFrame:
    earliest = probes.groupBy("time", "_pos").agg(F.min(_file_key()).alias("_e"))
    return probes.join(earliest, ["time", "_pos"]).groupBy(*PAIR).agg(
        F.any_value("rows").alias("rows"), F.any_value("revenue").alias("revenue"),
        F.bool_or(F.col("_e") == _file_key()).alias("accepted"),
    )


def bloom_sized(tx: DataFrame, fp_rate: float = bloom.DEFAULT_FP_RATE) -> DataFrame:
    """The Bloom-filter mode with each bucket's filter sized for the bucket's distinct ids.

    Returns ``time, ids, filter_bits, revenue, accepted_rows, bloom``: filter
    and total share a row. A filter takes about 10 bits per id at 1%.
    """
    first = first_file_groups(tx)
    ids = first.groupBy("time").agg(F.count(F.lit(1)).alias("_n"))
    sizes = ids.select("time", "_n", F.col("_n").alias("ids"), bloom.bits_for(F.col("_n"), fp_rate).alias("filter_bits"))
    sized = join_summaries(first, sizes, ["time"], "_n", F.timestamp_micros(F.xxhash64("tx_id")))
    probes = _probes(sized, F.col("filter_bits"), bloom.size_for(p=fp_rate)[1])
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("_pos") % 64).cast("int"))
    words = probes.groupBy("time", F.floor(F.col("_pos") / 64).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
    return sizes.drop("_n").join(_accepted_totals(_accepted(probes)), "time").join(bloom.pack(words, ["time"]), "time")


def bloom_totals(tx: DataFrame, bits: int, hashes: int) -> DataFrame:
    """``time, revenue, accepted_rows`` of the Bloom-filter mode (buckets with valid rows)."""
    return _accepted_totals(bloom_accepted(tx, bits, hashes))


def _accepted_totals(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("time").agg(
        F.sum(F.when(F.col("accepted"), F.col("revenue")).otherwise(0)).cast("long").alias("revenue"),
        F.sum(F.when(F.col("accepted"), F.col("rows")).otherwise(0)).cast("long").alias("accepted_rows"),
    )


def raw_totals(tx: DataFrame) -> DataFrame:
    """``time, revenue, rows`` with every row counted."""
    return tx.groupBy("time").agg(
        F.sum(F.col("amount").cast("long")).alias("revenue"), F.count(F.lit(1)).alias("rows")
    )


# Incremental steps: fold one batch into stored state. ``previous_*`` hold the
# stored rows of the buckets the batch touches only.

def exact_step(batch: DataFrame, previous_totals: DataFrame, previous_seen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New ``(totals, seen)`` rows for the touched buckets.

    totals: ``time, revenue, transactions``; seen: ``time, tx_id`` of pairs
    first counted in this batch.
    """
    kept = kept_rows(batch).join(previous_seen.select(*PAIR), PAIR, "left_anti")
    totals = _add_totals(batch, kept.select("time", "amount", F.lit(1)), previous_totals, ["revenue", "transactions"])
    return totals, kept.select(*PAIR)


def _pairs(batch: DataFrame) -> DataFrame:
    """The rows and the amount that a batch holds of each pair: ``time, tx_id, _rows, _sum``."""
    return batch.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("_rows"), F.sum(F.col("amount").cast("long")).alias("_sum"))


def cross_batch_step(batch: DataFrame, previous_totals: DataFrame, previous_seen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New ``(totals, seen)`` rows: totals ``time, revenue, accepted_rows``."""
    fresh = _pairs(batch).join(previous_seen.select(*PAIR), PAIR, "left_anti")
    totals = _add_totals(batch, fresh.select("time", "_sum", "_rows"), previous_totals, ["revenue", "accepted_rows"])
    return totals, fresh.select(*PAIR)


def bloom_step(batch: DataFrame, previous: DataFrame, bits: int, hashes: int) -> DataFrame:
    """New state rows ``time, revenue, accepted_rows, bloom`` for the touched buckets.

    Filter and total are produced together so that they are written in the
    same row.
    """
    stored_words = bloom.words_of(previous, ["time"])
    pairs = _pairs(batch)
    verdict = bloom.contains(pairs, ["time"], "tx_id", stored_words, bits, hashes)
    accepted = pairs.join(verdict, PAIR).where(~F.col("present"))
    totals = _add_totals(batch, accepted.select("time", "_sum", "_rows"), previous, ["revenue", "accepted_rows"])
    words = bloom.insert(accepted.select(*PAIR), ["time"], "tx_id", bits, hashes, stored_words)
    packed = bloom.pack(words, ["time"])
    return totals.join(packed, "time", "left").select(
        "time", "revenue", "accepted_rows",
        F.coalesce(F.col("bloom"), F.array().cast(bloom.WORDS_TYPE)).alias("bloom"),
    )


def first_seen_overall(batch: DataFrame, previous_seen: DataFrame, rate: float) -> DataFrame:
    """The ids of a batch that count when each counts once in the whole feed: ``segment, tx_id, time, amount``.

    ``batch`` has each row's ``segment`` of the growing filter of seen ids. An
    id counts by its first row in the order of file, fired_ts and amount.
    """
    first = F.min(F.struct("modified_at", "file_id", "fired_ts", "amount", "time")).alias("_k")
    ids = batch.groupBy("segment", "tx_id").agg(first).select("segment", "tx_id", "_k.time", "_k.amount")
    return growing_bloom.unseen(ids, "tx_id", previous_seen, rate)


def once_overall_totals(batch: DataFrame, fresh: DataFrame, previous_totals: DataFrame) -> DataFrame:
    """New totals of the buckets that a batch touches, given its ids that count."""
    return _add_totals(batch, fresh.select("time", "amount", F.lit(1)), previous_totals, ["revenue", "transactions"])


def _add_totals(batch: DataFrame, counted: DataFrame, previous: DataFrame, names: list[str]) -> DataFrame:
    """The totals ``names`` of touched buckets: ``previous`` ones plus ``counted`` rows (time and what each adds)."""
    nothing = F.lit(0).cast("long")  # for touched buckets in which no row counts
    parts = batch.select("time", nothing, nothing).union(counted).union(previous.select("time", *names))
    return parts.toDF("time", *names).groupBy("time").agg(*[F.sum(n).alias(n) for n in names])
