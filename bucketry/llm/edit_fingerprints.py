"""Fingerprints that tell how close two texts are in edits.

Randomised edit embedding: a shared random walk reads a text's characters. At
every step it emits the character it stands on, then a coin that depends on the
step and the character decides whether it moves on. Walks over two texts that
differ by an edit soon fall into step again, so the emitted sequences differ in
few places. A fingerprint samples the sequence at shared random steps.

Walks over texts with many scattered edits are seldom in step. The search for
similar documents therefore samples short runs of characters wherever they
stand. Each sample is a band that finds candidates, which are verified by their
real edit distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketry.llm.exact_dedup import digest
from bucketry.llm.tables import read_documents, saved

SAMPLES = 128
#: The coins repeat after so many steps, and characters share them in so many classes.
STEPS, CLASSES = 4096, 64
#: A sample stands for so many characters from where the walk is.
SAMPLE_CHARACTERS = 12
SEED = 20
SIMILARITY = 0.8
#: The search samples runs of so many characters, in texts of at most that
#: length, and at most BANDS of each. Short texts have few unchanged long runs.
RUN_CHARACTERS = {2: 32, 4: 256, 8: 1 << 40}
BANDS = 128
RUNS_PER_PARTITION = 8


def _waits() -> list[bytes]:
    """For each class of characters and step, how many steps the walk stays on such a character."""
    coins = np.random.default_rng(SEED).random((CLASSES, STEPS)) < 0.5
    waits, run = np.zeros((CLASSES, STEPS), dtype=np.uint8), np.zeros(CLASSES, dtype=np.int64)
    for step in [*range(STEPS - 1, -1, -1)] * 2:
        run = np.where(coins[:, step], 1, run + 1)
        waits[:, step] = run
    return [row.tobytes() for row in waits]


def _choices(most: int = 1 << 40) -> np.ndarray:
    """For each sample, the steps it may be at, in ascending order.

    A text's sample is at the last of them that its walk reaches. That step is
    evenly spread over the walk, and it is the same for nearly all texts of
    nearly that length.
    """
    draw = np.random.default_rng(SEED + 1)
    rows = []
    for _ in range(SAMPLES):
        row = [0]
        while row[-1] < most:
            row.append(int((row[-1] + 1) / draw.random()))
        rows.append(row)
    return np.array([r + [most] * (max(map(len, rows)) - len(r)) for r in rows])


WAITS = _waits()
CHOICES = _choices()
FACTORS = np.random.default_rng(SEED + 2).integers(1, 1 << 62, SAMPLE_CHARACTERS, dtype=np.uint64) * 2 + 1


class Walk(NamedTuple):
    """A text's code points, and the step at which the walk comes to each."""

    codes: np.ndarray
    steps: np.ndarray


def walk(codes: np.ndarray, begun: Walk | None = None) -> Walk:
    """Walk over ``codes``, after the text that ``begun`` has walked over."""
    step = 0
    if begun is not None and len(begun.codes):
        step = int(begun.steps[-1])
        step += WAITS[begun.codes[-1] % CLASSES][step % STEPS]
    reached = []
    for character in (codes % CLASSES).astype(np.uint8).tobytes():
        reached.append(step)
        step += WAITS[character][step % STEPS]
    steps = np.fromiter(reached, dtype=np.int64, count=len(reached))
    if begun is None:
        return Walk(codes, steps)
    return Walk(np.concatenate([begun.codes, codes]), np.concatenate([begun.steps, steps]))


def fingerprint(walked: Walk) -> bytes:
    """One byte for each sample; zeros for an empty text."""
    n = len(walked.codes)
    if not n:
        return bytes(SAMPLES)
    step = CHOICES[np.arange(SAMPLES), (CHOICES < 2 * n).sum(1) - 1]
    at = np.searchsorted(walked.steps, step, side="right") - 1
    place = at[:, None] + np.arange(SAMPLE_CHARACTERS)
    seen = np.where(place < n, walked.codes[np.minimum(place, n - 1)], 0).astype(np.uint64)
    mixed = (seen * FACTORS).sum(1)
    return ((mixed ^ (mixed >> np.uint64(32))) * FACTORS[0] >> np.uint64(56)).astype(np.uint8).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """The share of equal samples, from 0 to 1."""
    return float((np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)).mean())


def code_points(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-32-le"), dtype="<u4").astype(np.int64)


def run_bands(codes: np.ndarray) -> np.ndarray:
    """Hashes of sampled runs of characters; texts with many runs in common share some.

    The runs are dealt into BANDS by their hash, and the least of each band is taken.
    """
    codes = codes.astype(np.uint64)
    found = [np.zeros(0, dtype=np.uint64)]
    for length, longest in RUN_CHARACTERS.items():
        n = len(codes) - length + 1
        if n > 0 and len(codes) <= longest:
            mixed = sum(codes[i : i + n] * FACTORS[i] for i in range(length))
            mixed = (mixed ^ (mixed >> np.uint64(32))) * FACTORS[0]
            mixed ^= mixed >> np.uint64(29)
            least = np.full(BANDS, np.iinfo(np.uint64).max)
            np.minimum.at(least, (mixed % np.uint64(BANDS)).astype(np.int64), mixed)
            found.append(least[least < np.iinfo(np.uint64).max])
    return np.unique(np.concatenate(found)).view(np.int64)


def edit_distance(a: str, b: str) -> int:
    """The least number of inserted, deleted or replaced characters that turn ``a`` into ``b``.

    Works on a whole column of the usual table at once, as the bits of two
    integers that tell where neighbours differ by plus or minus one.
    """
    if not a:
        return len(b)
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << (len(a) - 1)
    plus, minus, distance = full, 0, len(a)
    for c in b:
        same = where.get(c, 0)
        zero = (((same & plus) + plus) ^ plus) | same | minus
        up, down = minus | (full & ~(zero | plus)), plus & zero
        distance += bool(up & top) - bool(down & top)
        up, down = (up << 1 | 1) & full, (down << 1) & full
        plus, minus = down | (full & ~(zero | up)), up & zero
    return distance


class Compared(NamedTuple):
    """A document's fingerprint beside those of its edited text and of the next document."""

    doc_id: int | None
    n_chars: int
    edited_sha256: str
    fingerprint: str
    edited_fingerprint: str
    near_edited: float
    near_next: float


SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def compare(rows: Iterator[tuple[int, bool, int | None, str | None]]) -> Iterator[Compared]:
    """Compare each row (run, borrowed, doc_id, text) with the next one of its run.

    The edited text has the last half of the characters replaced by as many
    from the start of the next text. A borrowed row only serves the row before
    it, and ends the run.
    """
    before: tuple[int | None, Walk, bytes] | None = None
    current = None
    for run, borrowed, doc_id, text in rows:
        if run != current:
            current, before = run, None
        elif before is None:
            continue
        walked = walk(code_points(text))
        mark = fingerprint(walked)
        if before is not None:
            own_id, own, own_mark = before
            half = len(own.codes) // 2
            kept = Walk(*(a[: len(own.codes) - half] for a in own))
            edited = walk(walked.codes[:half], kept)
            edited_mark = fingerprint(edited)
            edited_text = edited.codes.astype("<u4").tobytes().decode("utf-32-le")
            yield Compared(own_id, len(own.codes), hashlib.sha256(edited_text.encode()).hexdigest(), own_mark.hex(),
                           edited_mark.hex(), likeness(own_mark, edited_mark), likeness(own_mark, mark))
        before = None if borrowed else (doc_id, walked, mark)


def _batch(rows: list[Compared]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([r._asdict() for r in rows])


def _compare_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("run", "borrowed", "doc_id", "text")
    rows = (tuple(v.as_py() for v in row) for b in batches for row in zip(*(b.column(c) for c in names)))
    found = compare(rows)
    while kept := list(islice(found, 1000)):
        yield _batch(kept)


def compared_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of ``docs`` (doc_id, text), of their edited texts, and how alike they are.

    The next document is the one with the next larger doc_id; the first follows
    the last. Returns the fields of Compared. The doc_ids are cut into runs, a
    few for each shuffle partition. Each run is read in order, and also gets
    the first document of the next run, so every text is shuffled once. A null
    text is empty; null doc_ids come first, and rows with the same doc_id in
    the order of their texts. Other columns are ignored, and an empty table
    gives an empty result.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = partitions * RUNS_PER_PARTITION
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("place")
    cuts = docs.select(place).agg(F.percentile_approx("place", [k / runs for k in range(1, runs)], 100 * runs)).first()[0] or []
    edges = F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts))])
    rows = docs.select(F.col("doc_id").cast("long"), "text", place).withColumn(
        "run", F.size(F.filter(edges, lambda edge: edge <= F.col("place"))))
    firsts = saved(rows.groupBy("run").agg(F.min("place").alias("first")), "runs")
    in_turn = Window.orderBy("run")
    last = F.max("run").over(Window.partitionBy())
    borrowers = firsts.select(F.col("first"), F.coalesce(F.lag("run").over(in_turn), last).alias("borrower"))
    borrowed = rows.join(F.broadcast(borrowers), F.col("place") == F.col("first")).select(
        F.col("borrower").alias("run"), F.lit(True).alias("borrowed"), "place", "doc_id", "text")
    ranged = rows.select("run", F.lit(False).alias("borrowed"), "place", "doc_id", "text").unionByName(borrowed)
    return ranged.repartition(partitions, "run").sortWithinPartitions("run", "borrowed", "place", "text").mapInArrow(_compare_in_order, SCHEMA)


def similar_documents(docs: DataFrame, queries: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """(query_id, doc_id, similarity) for the ``docs`` that are at least so similar to one of ``queries``.

    Both have doc_id and text. The similarity is one minus the edit distance
    over the longer length. Equal texts are compared once; doc_id and query_id
    are the smallest of their group of equal texts, and pairs with the same
    text are left out.

    Candidates share a sampled run of characters and are near enough in length.
    With edits at random places nearly all pairs down to a similarity of 0.8
    are found. Pairs of long texts without eight unchanged characters in a row
    are not.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bands = [run_bands(code_points(t.as_py())) for t in b.column("text")]
            yield pa.record_batch({"doc_id": b.column("doc_id"), "text": b.column("text"), "bands": pa.array(bands, pa.list_(pa.int64()))})

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            alike = [1 - edit_distance(x, y) / max(len(x), len(y), 1) for x, y in zip(b.column("query_text").to_pylist(), b.column("text").to_pylist())]
            yield pa.record_batch({"query_id": b.column("query_id"), "doc_id": b.column("doc_id"), "similarity": pa.array(alike, pa.float64())})

    def banded(rows: DataFrame, name: str) -> DataFrame:
        text = F.coalesce("text", F.lit("")).alias("text")
        distinct = rows.groupBy(digest(F.col("text")).alias("digest")).agg(F.min("doc_id").alias("doc_id"), F.first(text).alias("text"))
        return saved(distinct.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, text string, bands array<long>"), name)

    left, right = banded(queries, "query-bands"), banded(docs, "document-bands")
    pairs = left.select(F.col("doc_id").alias("query_id"), F.length("text").alias("query_chars"), F.explode("bands").alias("band")).join(
        right.select("doc_id", F.length("text").alias("n_chars"), F.explode("bands").alias("band")), "band").where(
        1 - F.abs(F.col("n_chars") - F.col("query_chars")) / F.greatest("n_chars", "query_chars") >= least).select("query_id", "doc_id").distinct()
    texts = pairs.join(left.select(F.col("doc_id").alias("query_id"), F.col("text").alias("query_text")), "query_id").join(
        right.select("doc_id", "text"), "doc_id").where("text <> query_text")
    return texts.select("query_id", "doc_id", "query_text", "text").mapInArrow(
        verify, "query_id long, doc_id long, similarity double").where(F.col("similarity") >= least)


def document_edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, compared with its edited text's and the next document's."""
    return compared_with_next(read_documents(spark, folder))
