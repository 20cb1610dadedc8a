"""Shards of near-equal bytes by a k-d tree over the documents' metadata.

Every node of the tree is split at the weighted median of its widest metadata
dimension, until a leaf holds the bytes of one shard. Only sums per node and
dimension value reach Spark's driver, so all nodes of a level share a few
aggregations, whatever the table's size. The narrow rows are written once per
level, so that no level is computed again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketry.llm.tables import read_documents, saved
from bucketry.operators.hot_keys import join_summaries

SHARDS = 24
#: Each dimension has at most so many values, and a text's copies are cut at so many places.
VALUES = 4096
#: Ties are ordered by 60 bits of a hash of the text. A cut is sought among 4096
#: ranges of it, then within one of them, down to a single text.
TEXT_BITS = (48, 36, 24, 12, 0)
#: A cut may miss its target by this share of a shard to keep equal texts together.
TOLERANCE = 0.002
ROWS_PER_RUN = 20_000


@dataclass
class Node:
    """The shards from ``first`` on, ``shards`` of them, and where the node is cut in two.

    Rows before the cut, in the order of (dimension ``axis``, text, row), go to
    the first ``shards // 2`` shards.
    """

    first: int
    shards: int
    size: float
    axis: int = 0
    value: int = 0
    text_cut: int = 0
    row_cut: int = 0


def metadata(docs: DataFrame) -> DataFrame:
    """doc_id, size, text_crc32 and the dimensions of ``docs`` (doc_id, text, lang, source).

    The dimensions are whole numbers below VALUES: the source and the language
    by hash, and the length on a logarithmic scale. Equal texts get the same
    source and language, the smallest of the group, so that they stay
    together. Ties are ordered by a hash of the text, then of the doc_id. Null
    texts have no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    place = lambda *c: F.pmod(F.xxhash64(*c), F.lit(VALUES)).cast("int")
    rows = saved(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text).cast("long") + 8).alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"), place("source").alias("source_place"), place("lang").alias("lang_place")), "document-sizes")
    groups = rows.groupBy("text_hash").agg(
        F.count("*").alias("copies"), F.min("source_place").alias("source"), F.min("lang_place").alias("lang"))
    return join_summaries(rows, groups, ["text_hash"], "copies", F.xxhash64("doc_id", F.lit(3))).select(
        "doc_id", "size", "text_crc32", F.array("source", "lang", F.floor(F.log2("size") * 64).cast("int")).alias("at"),
        F.shiftrightunsigned("text_hash", 4).alias("text_place"), place("doc_id", F.lit(1)).alias("row_place"))


def _with_cuts(rows: DataFrame, nodes: list[Node]) -> DataFrame:
    """``rows`` (leaf, ...) with the cut of their leaf; rows of other leaves have nulls."""
    values = ", ".join(f"({n.first}, {n.shards // 2}, {n.axis}, {n.value}, {n.text_cut}, {n.row_cut})" for n in nodes)
    cuts = rows.sparkSession.sql(f"SELECT * FROM VALUES {values} AS cuts(leaf, half, axis, value, text_cut, row_cut)")
    return rows.join(F.broadcast(cuts), "leaf", "left")


def _descend(rows: DataFrame, nodes: list[Node]) -> DataFrame:
    """``rows`` (leaf, ...) moved from the cut nodes to their halves."""
    at = F.get("at", F.col("axis"))
    before = F.expr("text_place < text_cut or (text_place = text_cut and row_place < row_cut)")
    stays = F.col("half").isNull() | (at < F.col("value")) | ((at == F.col("value")) & before)
    leaf = F.when(stays, F.col("leaf")).otherwise(F.col("leaf") + F.col("half"))
    return _with_cuts(rows, nodes).select(*[c for c in rows.columns if c != "leaf"], leaf.alias("leaf"))


def _cut(sums: dict[int, float], wanted: float) -> tuple[int, float]:
    """The value in which the running sum passes ``wanted``, and the sum before it."""
    before = 0.0
    for value in sorted(sums):
        if before + sums[value] > wanted or value == max(sums):
            return value, before
        before += sums[value]
    raise ValueError("no values to cut")


def _sums(rows: DataFrame, value: str) -> dict[int, dict[int, float]]:
    found: dict[int, dict[int, float]] = {}
    for r in rows.groupBy("leaf", value).agg(F.sum("size").alias("size")).collect():
        found.setdefault(r["leaf"], {})[r[value]] = float(r["size"])
    return found


def _tied(rows: DataFrame, nodes: list[Node]) -> DataFrame:
    """The rows of ``nodes`` that have the value in which their node is cut."""
    return _with_cuts(rows, nodes).where(F.get("at", F.col("axis")) == F.col("value"))


def _cut_between(node: Node, texts: dict[int, float], short: dict[int, float], slack: float, bits: int) -> bool:
    """Cut ``node`` between two ranges of texts if that is near enough to its target.

    Otherwise ``text_cut`` is the range to cut within. ``short`` has the bytes
    that are still wanted before the cut.
    """
    node.text_cut, before = _cut(texts, short[node.first])
    short[node.first] -= before
    over = texts[node.text_cut] - short[node.first]
    if min(short[node.first], over) > slack:
        return False
    node.text_cut = (node.text_cut + (over < short[node.first])) << bits
    return True


def with_shards(points: DataFrame, shards: int) -> DataFrame:
    """``points`` (size, at, text_place, row_place, ...) with ``leaf``, the shard that the k-d tree gives them."""
    rows = points.withColumn("leaf", F.lit(0))
    root_size = float(points.agg(F.sum("size")).first()[0] or 0)
    slack = TOLERANCE * root_size / shards
    spread: dict[int, int] = {}
    level = [Node(0, shards, root_size)] if root_size and shards > 1 else []
    while level:
        sums: dict[int, dict[int, dict[int, float]]] = {}
        by_value = rows.select("leaf", "size", F.posexplode("at").alias("axis", "value"))
        for r in by_value.groupBy("leaf", "axis", "value").agg(F.sum("size").alias("size")).collect():
            sums.setdefault(r["leaf"], {}).setdefault(r["axis"], {})[r["value"]] = float(r["size"])
        level = [n for n in level if n.first in sums]
        spread = spread or {axis: max(max(v) - min(v), 1) for axis, v in sums[0].items()}
        short = {}
        for n in level:
            widths = {axis: (max(v) - min(v)) / spread[axis] for axis, v in sums[n.first].items()}
            n.axis = max(sorted(widths), key=widths.__getitem__)
            wanted = n.size * (n.shards // 2) / n.shards
            n.value, before = _cut(sums[n.first][n.axis], wanted)
            short[n.first] = wanted - before
        large = level
        for bits in TEXT_BITS:
            if large:
                within = _tied(rows, large).where(F.shiftright("text_place", bits + 12) == F.col("text_cut"))
                texts = _sums(within.withColumn("range", F.shiftright("text_place", bits)), "range")
                large = [n for n in large if not _cut_between(n, texts[n.first], short, slack, bits)]
        if large:
            places = _sums(_tied(rows, large).where("text_place = text_cut"), "row_place")
            for n in large:
                n.row_cut, before = _cut(places[n.first], short[n.first])
                n.row_cut += places[n.first][n.row_cut] / 2 < short[n.first] - before
        rows = saved(_descend(rows, level), "shard-level")
        halves = []
        for n in level:
            half, each = n.shards // 2, n.size / n.shards
            halves += [Node(n.first, half, half * each), Node(n.first + half, n.shards - half, (n.shards - half) * each)]
        level = [n for n in halves if n.shards > 1]
    return rows


def numbered(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` (doc_id, row_place, ...) with ``slot``, numbered without gaps from 0 in each ``group``.

    A group is numbered in many runs at once: the runs' lengths give the
    number at which each begins.
    """
    runs = max(1, rows.count() // ROWS_PER_RUN)
    rows = rows.withColumn("run", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(runs)))
    lengths = rows.groupBy(group, "run").agg(F.count("*").alias("length"))
    before = Window.partitionBy(group).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    begins = lengths.select(group, "run", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("begin"))
    place = F.row_number().over(Window.partitionBy(group, "run").orderBy("doc_id"))
    return rows.withColumn("place", place).join(begins, [group, "run"]).withColumn("slot", F.col("begin") + F.col("place") - 1)


def shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text, lang, source) into one of ``shards`` shards of near-equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text plus 8 for the doc_id),
    text_crc32, law ("bytes"), shard, slot (the place in the shard, without
    gaps from 0) and grown_shard (null: the law sets no rule for more shards).
    Equal texts share a shard unless a group is too large for the balance.
    Nulls in any column are values like others. Other columns are ignored; an
    empty table gives an empty result.
    """
    placed = with_shards(saved(metadata(docs), "shard-metadata"), shards).withColumnRenamed("leaf", "shard")
    return numbered(placed, "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return shard(read_documents(spark, folder))
