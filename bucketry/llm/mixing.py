"""Mixing sources to target weights by pivotal dependent rounding.

A document's share of its source's target is a number of copies, mostly not a
whole one. Rounding the fractions one by one would miss the targets by chance.
Instead two documents of a source are paired, and words move at random from one
to the other until one has none or all of its words. The expected number of
copies stays right for every document, and the words of a pair stay the same.
Each group of documents leaves one open document per source at most; these
residuals meet again in fewer groups, up a tree, until one is left per source.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketry.llm.tables import read_documents, saved
from bucketry.llm.words import WORD_PATTERN

#: The weights 1, 2 and 3 repeat over the sources in order.
WEIGHTS = 3
#: A source gives at most so many times its words.
MOST_COPIES = 3

GROUP_ROWS = 20_000
#: Groups whose residuals meet on the next level, and parts by source within a level.
FAN_IN = 64
SOURCE_PARTS = 256


def word_count(text: Column) -> Column:
    """The number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) for ``sizes`` (source, source_size): the words each source gives.

    The targets add up to all words, in proportion to the weights, except that
    none is over ``most`` times its source's size; the others share the excess
    by weight. With the sources in the order in which they reach that limit,
    the words per weight are the largest rest per remaining weight. There is
    one row per source, so these windows need no partitions.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weighted = sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % WEIGHTS + 1).withColumn(
        "limit", most * F.col("source_size") / F.col("weight"))
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum(most * F.col("source_size")).over(by_limit), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_limit), F.lit(0))
    level = F.max("level").over(everything)
    return weighted.withColumn("level", rest / open_weight).select(
        "source", "source_size", F.least(most * F.col("source_size").cast("double"), level * F.col("weight")).alias("target"))


def settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Move ``words`` between the open rows of each source until at most one is open.

    A row is open while its words lie between 0 and its ``size``. The order of
    the rows given doesn't matter.
    """
    rows = rows.sort_values("doc_id", kind="stable")
    size, words, draw = (rows[c].tolist() for c in ("size", "words", "draw"))
    waiting: dict[str | None, int] = {}
    for i, source in enumerate(rows["source"].tolist()):
        if not 0 < words[i] < size[i]:
            continue
        j = waiting.pop(source, None)
        if j is None:
            waiting[source] = i
            continue
        gain = min(size[i] - words[i], words[j])
        loss = min(words[i], size[j] - words[j])
        giver, taker = (j, i) if draw[i] * (gain + loss) < loss else (i, j)
        room = size[taker] - words[taker]
        if room <= words[giver]:
            words[giver] -= room
            words[taker] = size[taker]
        else:
            words[taker] += words[giver]
            words[giver] = 0.0
        left = next((k for k in (i, j) if 0 < words[k] < size[k]), None)
        if left is not None:
            waiting[source] = left
    return rows.assign(words=words)


def _draw(seed: int) -> Column:
    """A number from 0 to 1 that depends on the doc_id and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))


def mix(rows: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """How many words the mix takes of each of ``rows`` (doc_id, source, size).

    Returns doc_id, source, size, source_size, target (of its source) and
    taken, a multiple of the size. Null is a source like others. A source's
    taken words miss its target by less than one document. The choice depends
    on the doc_ids alone, so reruns agree. Rows without words take none; an
    empty table gives an empty result.
    """
    units = saved(rows.select("doc_id", "source", "size"), "document-words")
    targets = saved(source_targets(units.groupBy("source").agg(F.sum("size").alias("source_size")), most), "source-targets")
    share = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    groups = max(1, -(-units.count() // GROUP_ROWS))
    level = (
        units.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("whole", F.floor(share) * F.col("size"))
        .select("doc_id", "source", "size", "source_size", "target", "whole", (share * F.col("size") - F.col("whole")).alias("words"),
                F.pmod(F.xxhash64("doc_id", F.lit(0)), F.lit(groups)).alias("group"), F.lit(0).alias("part"), _draw(1).alias("draw")))
    settled, seed = [], 1
    while True:
        level = saved(level.groupBy("group", "part").applyInPandas(settle, level.schema), "mixed")
        is_open = (F.col("words") > 0) & (F.col("words") < F.col("size"))
        seed += 1
        if groups == 1:
            rounded = F.when(is_open, F.when(_draw(seed) < F.col("words") / F.col("size"), F.col("size")).otherwise(0)).otherwise(F.col("words"))
            settled.append(level.withColumn("words", rounded.cast("double")))
            break
        settled.append(level.where(~is_open))
        groups = -(-groups // FAN_IN)
        level = level.where(is_open).withColumns({
            "group": F.floor(F.col("group") / FAN_IN), "draw": _draw(seed),
            "part": F.pmod(F.xxhash64("source"), F.lit(SOURCE_PARTS)).cast("int")})
    result = settled[0]
    for more in settled[1:]:
        result = result.unionByName(more)
    return result.select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.round("words")).cast("long").alias("taken"))


def mix_documents(docs: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """``docs`` mixed to the targets: every row as often as the mix takes it, all columns as they are.

    Rows with the same doc_id and source are taken together. Rows without
    words count for nothing and stay once.
    """
    words = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    copies = mix(words.groupBy("doc_id", "source").agg(F.sum("size").alias("size")), most).select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"),
        F.when(F.col("size") == 0, 1).otherwise(F.col("taken") / F.col("size")).cast("int").alias("_copies"))
    rows = docs.select(F.struct("*").alias("row")).join(
        copies.where("_copies > 0"),
        F.col("row.doc_id").eqNullSafe(F.col("_id")) & F.col("row.source").eqNullSafe(F.col("_source")))
    return rows.select("row", F.explode(F.sequence(F.lit(1), "_copies"))).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix takes of every document."""
    docs = read_documents(spark, folder)
    return mix(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))).select(
        "doc_id", "size", "source_size", "target", "taken")
