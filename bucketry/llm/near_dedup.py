"""Near-duplicate documents by SimHash and a covering code.

Two fingerprints that differ in at most ``max_bits`` bits differ in at most
half as many bits in one of their two halves. For each half, the code words of
the Hamming code of length 31 serve as anchors: every 31-bit word lies within
one bit of an anchor (the covering radius). A fingerprint is copied to every
anchor within the covering radius plus half the threshold. Then it meets each
of its partners at the anchor next to it, in one half or the other, and only
fingerprints at the same anchor are compared. One bit of each half takes no
part in the anchors, only in the comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketry.llm.components import smallest_reachable
from bucketry.llm.tables import read_documents, saved
from bucketry.llm.words import small_batches, split_words

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2

CODE_BITS = 31
COVERING_RADIUS = 1

#: Fingerprints at one anchor that are compared pair by pair; more are linked through shared neighbours.
PAIRWISE = 64


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """The 64-bit SimHash of each text: a bit is set if it is set in over half of the shingle hashes.

    Shingles keep their repeats. A text with fewer words is one shingle, a text
    without words (or null) has the fingerprint 0.
    """
    words, per_text = split_words(texts)
    size = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    joined = b" ".join(words.cast(pa.binary()).to_pylist())
    start = np.cumsum(size + 1) - size - 1
    end = start + size
    first = np.cumsum(per_text) - per_text
    shingles = np.where(per_text > 0, np.maximum(per_text - shingle_words + 1, 1), 0)
    owner = np.repeat(np.arange(len(per_text)), shingles)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + first[owner]
    last = np.minimum(at + shingle_words, (first + per_text)[owner]) - 1
    hashed = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(start[at].tolist(), end[last].tolist())], dtype="<u8")
    result = np.zeros(len(per_text), dtype="<u8")
    some = np.flatnonzero(shingles)
    if len(some):
        ones = _count_bits(hashed, (np.cumsum(shingles) - shingles)[some])
        result[some] = np.packbits(2 * ones > shingles[some, None], axis=1, bitorder="little").view("<u8").ravel()
    return result


def _count_bits(hashed: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How often each of the 64 bits is set in each run of ``hashed`` that begins at ``starts``.

    A table spreads the bits of a byte over the eight bytes of a word, so that
    one addition counts eight bits. Runs are first cut to 255 hashes, which a
    byte can count.
    """
    spread = np.unpackbits(np.arange(256, dtype=np.uint8), bitorder="little").view("<u8")
    cuts = np.union1d(starts, np.arange(0, len(hashed), 255))
    counts = np.add.reduceat(spread[hashed.view(np.uint8)].reshape(-1, 8), cuts, axis=0).view(np.uint8)
    return np.add.reduceat(counts.reshape(-1, 64), np.searchsorted(cuts, starts), axis=0, dtype=np.int64)


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) for each row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            marks = fingerprints(batch.column("text"), shingle_words).view(np.int64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(marks)})

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def flips_to_anchors(radius: int) -> list[list[int]]:
    """For each syndrome of the Hamming code, the bits to flip to reach every code word within ``radius``.

    The syndrome of a word is the exclusive or of the positions, counted from
    1, of its set bits; code words have the syndrome 0.
    """
    flips: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for weight in range(radius + 1):
        for places in combinations(range(1, CODE_BITS + 1), weight):
            syndrome = 0
            for p in places:
                syndrome ^= p
            flips[syndrome].append(sum(1 << (p - 1) for p in places))
    return flips


def _syndrome(word: Column) -> Column:
    total = F.lit(0)
    for k in range(5):
        mask = sum(1 << (p - 1) for p in range(1, CODE_BITS + 1) if p >> k & 1)
        total = total + F.bit_count(word.bitwiseAND(F.lit(mask))) % 2 * (1 << k)
    return total


def at_anchors(marks: DataFrame, max_bits: int) -> DataFrame:
    """``marks`` (fingerprint) copied to their anchors: anchor, fingerprint, nearest.

    ``nearest`` tells the copy at the one anchor within the covering radius.
    """
    flips = flips_to_anchors(COVERING_RADIUS + max_bits // 2)
    table = F.array(*[F.array(*[F.lit(f).cast("long") for f in row]) for row in flips])
    low = F.lit((1 << CODE_BITS) - 1).cast("long")
    half = F.explode(F.array(F.lit(0), F.lit(1))).alias("half")
    halves = marks.select("fingerprint", half).withColumn(
        "word", F.when(F.col("half") == 0, F.col("fingerprint")).otherwise(F.shiftrightunsigned("fingerprint", 32)).bitwiseAND(low))
    copies = halves.select("fingerprint", "half", "word", F.explode(F.element_at(table, _syndrome(F.col("word")) + 1)).alias("flip"))
    return copies.select(
        (F.col("word").bitwiseXOR(F.col("flip")) + F.shiftleft(F.col("half").cast("long"), CODE_BITS)).alias("anchor"),
        "fingerprint", (F.bit_count("flip") <= COVERING_RADIUS).alias("nearest"))


def _neighbours(mark: Column, distance: int) -> Column:
    flips = [sum(1 << p for p in places) for weight in range(distance + 1) for places in combinations(range(64), weight)]
    signed = [f - (1 << 64) if f >> 63 else f for f in flips]
    return F.explode(F.transform(F.array(*[F.lit(f).cast("long") for f in signed]), lambda f: mark.bitwiseXOR(f)))


def close_fingerprints(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect the distinct ``marks`` (fingerprint) within ``max_bits`` bits.

    Every pair in reach is joined by a link or by a chain of links, and every
    link is within ``max_bits``. At anchors with up to PAIRWISE fingerprints
    the pairs are compared directly. Where more crowd together, each one is
    copied to all words within half the threshold: two fingerprints share such
    a word exactly if they are in reach, and all at one word link to the
    smallest. So the links grow with the fingerprints, not with their square.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be an even number")
    here = Window.partitionBy("anchor")
    crowded = saved(at_anchors(marks, max_bits).withColumn("n", F.count("*").over(here)).where("n > 1"), "anchors")
    few = crowded.where(f"n <= {PAIRWISE}")
    left = few.where("nearest").select("anchor", F.col("fingerprint").alias("a"))
    right = few.select("anchor", F.col("fingerprint").alias("b"))
    differ = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = left.join(right, (left.anchor == right.anchor) & (differ > 0) & (differ <= max_bits)).select("a", "b")
    many = crowded.where(f"n > {PAIRWISE}").select("fingerprint").distinct()
    shared = many.select("fingerprint", _neighbours(F.col("fingerprint"), max_bits // 2).alias("word"))
    stars = shared.select(F.col("fingerprint").alias("a"), F.min("fingerprint").over(Window.partitionBy("word")).alias("b"))
    return pairs.union(stars.where("a <> b"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, fingerprint (16 hex digits) and component_id.

    Documents link if their fingerprints differ in at most ``max_bits`` bits;
    component_id is the smallest doc_id that links lead to, the document's own
    included. Texts without words, null ones among them, share the fingerprint
    0 and link like others. Null doc_ids are never the smallest; a group with
    no other has a null component_id. Other columns are ignored, and an empty
    table gives an empty result.
    """
    marked = saved(with_fingerprints(docs, shingle_words), "fingerprints")
    marks = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = smallest_reachable(close_fingerprints(marks.select("fingerprint"), max_bits))
    rooted = marks.join(roots, marks.fingerprint == roots.node, "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first_id")
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(least, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    All columns come back as they are. Rows with the same doc_id count as one
    document. Rows with a null doc_id always stay.
    """
    found = near_duplicate_groups(docs, shingle_words, max_bits)
    extra = found.where("doc_id <> component_id").select(F.col("doc_id").alias("_extra"))
    return docs.join(extra, docs.doc_id == extra._extra, "left_anti")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, one row for each document."""
    return near_duplicate_groups(read_documents(spark, folder))
