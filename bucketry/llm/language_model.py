"""Scoring texts with a hidden Markov language model.

Latent states follow one another, and each state has its own distribution over
word classes: frequent words are classes of their own, other words share a
class by their last letters. Within a class a word has its share of the
training counts, so the model is a distribution over all known words and one
unknown word per class. The states are trained by Baum-Welch: tasks add up
expected counts over their documents, and Spark adds those up. A scaled forward
recursion gives the exact likelihood of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketry.llm.samples import held_out
from bucketry.llm.tables import read_documents, saved
from bucketry.llm.words import small_batches, split_words

FOLDS = 10
#: Added to every word's count, known or not.
PRIOR = 0.1
#: The token that ends a text; no word holds a line break.
END = "\n"

STATES = 8
ROUNDS = 4
#: Words with a class of their own, and endings with one.
FREQUENT_WORDS = 2_000
ENDINGS = 2_000
ENDING_LETTERS = 2
#: Words whose counts are sent to the tasks; those of all others are joined.
KNOWN_WORDS = 100_000
#: Positions whose chances are held at once.
POSITIONS = 1 << 15
#: Texts that the states' first distributions are drawn from.
SEED_TEXTS = 2_000


@dataclass
class Vocabulary:
    """Counts of the training words: the most frequent ones, and totals by class.

    Classes are numbered: frequent words, then endings, then all other words.
    """

    words: pa.Array
    counts: np.ndarray
    endings: pa.Array
    class_counts: np.ndarray
    class_words: np.ndarray

    @property
    def classes(self) -> int:
        return len(self.class_counts)

    def classify(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place among the most frequent ones (-1: not there) and its class."""
        place = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy(zero_copy_only=False)
        ending = pc.index_in(pc.utf8_slice_codeunits(words, -ENDING_LETTERS), value_set=self.endings)
        own = min(FREQUENT_WORDS, len(self.words))
        shared = own + pc.fill_null(ending, len(self.endings)).to_numpy(zero_copy_only=False)
        return place, np.where((place >= 0) & (place < own), place, shared)

    def log_shares(self) -> np.ndarray:
        """log10 of the share that each of the most frequent words has in its class."""
        _, group = self.classify(self.words)
        shares = (self.counts + PRIOR) / (self.class_counts + PRIOR * (self.class_words + 1))[group]
        return np.where(np.arange(len(group)) < FREQUENT_WORDS, 0.0, np.log10(shares))


def _lower_words(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """The words of each text of a batch with its end, and the place of the text of each."""
    words, per_text = split_words(batch.column("text"))
    owner = np.repeat(np.arange(len(per_text)), per_text)
    owner = np.concatenate([owner, np.arange(len(per_text))])
    order = np.argsort(owner, kind="stable")
    return pa.concat_arrays([words, pa.array([END] * len(per_text), pa.string())]).take(pa.array(order)), owner[order]


def count_words(docs: DataFrame) -> DataFrame:
    """(word, count) over all ``docs`` (text), ends included; tasks count before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = split_words(batch.column("text"))[0].value_counts()
            ends = pa.array([END], pa.string()), pa.array([batch.num_rows], pa.int64())
            yield pa.record_batch({
                "word": pa.concat_arrays([found.field("values"), ends[0]]), "count": pa.concat_arrays([found.field("counts"), ends[1]])})

    return docs.select("text").mapInArrow(run, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


def most_frequent(counts: DataFrame, most: int = KNOWN_WORDS) -> DataFrame:
    """The frequent words of ``counts`` (word, count), at most ``most``.

    They are all words from some count on. That count comes from a histogram,
    so no task has to sort or return a long list of its own.
    """
    step = F.floor(F.log2("count") * 16).alias("step")
    least, total = 0, 0
    for r in sorted(counts.groupBy(step).agg(F.count("*").alias("n")).collect(), reverse=True):
        total += r["n"]
        if total > most:
            least = r["step"] + 1
            break
    return counts.where(step >= least)


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The bounded part of the word counts (word, count) that every task gets."""
    top = most_frequent(counts).toPandas().sort_values(["count", "word"], ascending=[False, True])
    own = top["word"][:FREQUENT_WORDS].tolist()
    others = counts.join(F.broadcast(counts.sparkSession.createDataFrame([(w,) for w in own], "word string")), "word", "left_anti") if own else counts
    ending = F.expr(f"right(word, {ENDING_LETTERS})").alias("ending")
    by_ending = others.groupBy(ending).agg(F.sum("count").alias("total"), F.count("*").alias("words"))
    best = by_ending.orderBy(F.desc("total"), "ending").limit(ENDINGS).toPandas()
    every = others.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    rest = [every[0] - best["total"].sum(), every[1] - best["words"].sum()]
    return Vocabulary(
        pa.array(top["word"].tolist(), pa.string()), top["count"].to_numpy(dtype=float), pa.array(best["ending"].tolist(), pa.string()),
        np.concatenate([top["count"][:FREQUENT_WORDS], best["total"], rest[:1]]).astype(float),
        np.concatenate([np.ones(len(own)), best["words"], rest[1:]]).astype(float))


def _parts(positions: int) -> list[slice]:
    """Cut the positions of texts into parts whose chances fit in memory."""
    return [slice(a, a + POSITIONS) for a in range(0, positions, POSITIONS)]


@dataclass
class Markov:
    """First-state chances, state changes, and each state's distribution over word classes."""

    first: np.ndarray
    change: np.ndarray
    emit: np.ndarray

    def _forward(self, texts: np.ndarray, active: np.ndarray, before: np.ndarray | None) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
        """Scaled forward recursion over some positions of texts side by side, the longest first.

        ``texts`` has a row per position and ``active`` the number of texts
        that reach it; ``before`` are the states' chances one position earlier.
        Returns the states' chances, the scales and the emissions by position.
        """
        by_class = np.ascontiguousarray(self.emit.T)
        chances, scales, emissions = [], [], []
        for row, n in zip(texts, active):
            seen = by_class[row[:n]]
            now = (self.first if before is None else before[:n] @ self.change) * seen
            scale = now.sum(1)
            now /= scale[:, None]
            chances.append(now)
            scales.append(scale)
            emissions.append(seen)
            before = now
        return chances, scales, emissions

    def likelihood(self, texts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The log10 likelihood of each text."""
        active = np.searchsorted(-lengths, -np.arange(len(texts)), side="left")
        likelihood, before = np.zeros(len(lengths)), None
        for part in _parts(len(texts)):
            chances, scales, _ = self._forward(texts[part], active[part], before)
            for scale in scales:
                likelihood[: len(scale)] += np.log10(scale)
            before = chances[-1]
        return likelihood

    def expected_counts(self, texts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Expected first states, state changes and emissions, one after the other.

        The chances are only kept at the edges of parts of long texts, and
        computed again from there on the way back.
        """
        active = np.searchsorted(-lengths, -np.arange(len(texts)), side="left")
        parts, edges, found = _parts(len(texts)), [None], None
        for part in parts:
            found = self._forward(texts[part], active[part], edges[-1])
            edges.append(found[0][-1])
        ahead = np.ones((0, len(self.first)))
        change, emit = np.zeros_like(self.change), np.zeros_like(self.emit)
        for part, before in zip(reversed(parts), reversed(edges[:-1])):
            chances, scales, emissions = found or self._forward(texts[part], active[part], before)
            found, posterior = None, [np.zeros(0)] * len(chances)
            for t in range(len(chances) - 1, -1, -1):
                beta = np.ones_like(chances[t])
                if len(ahead):
                    change += chances[t][: len(ahead)].T @ ahead
                    beta[: len(ahead)] = ahead @ self.change.T
                posterior[t] = chances[t] * beta
                ahead = emissions[t] * beta / scales[t][:, None]
            states = np.concatenate(posterior)
            seen = np.concatenate([row[:n] for row, n in zip(texts[part], active[part])])
            emit += [np.bincount(seen, weights=states[:, k], minlength=self.emit.shape[1]) for k in range(len(self.first))]
        return np.concatenate([posterior[0].sum(0), (change * self.change).ravel(), emit.ravel()])

    def updated(self, counts: np.ndarray, background: np.ndarray) -> Markov:
        """The model that fits the expected counts, smoothed a little."""
        k = len(self.first)
        first, change, emit = np.split(counts, [k, k + k * k])
        share = lambda x: x / x.sum(-1, keepdims=True)
        return Markov(share(first + 0.1), share(change.reshape(k, k) + 0.1), share(emit.reshape(k, -1) + 100 * background))


def side_by_side(classes: list[np.ndarray], most: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of similar length laid next to each other: their places, a row per position, and lengths.

    A block has at most about ``most`` places, filled or not.
    """
    lengths = np.array([len(c) for c in classes])
    order = np.argsort(-lengths, kind="stable")
    at = 0
    while at < len(order):
        longest = lengths[order[at]]
        chosen = order[at : at + max(1, most // longest)]
        block = np.zeros((len(chosen), longest), dtype=np.int64)
        block[np.arange(longest) < lengths[chosen][:, None]] = np.concatenate([classes[i] for i in chosen])
        yield chosen, np.ascontiguousarray(block.T), lengths[chosen]
        at += len(chosen)


def encoded(docs: DataFrame, known: Vocabulary) -> DataFrame:
    """``docs`` (doc_id, text) as word classes, with what is known of their words' counts.

    ``base`` and ``share`` sum log10 of the counts plus PRIOR and of the shares
    in the class over the most frequent words; ``rare`` lists the other words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        logs, shares = np.log10(vocabulary.counts + PRIOR), vocabulary.log_shares()
        for batch in small_batches(batches):
            words, owner = _lower_words(batch)
            coded = words.dictionary_encode()
            index = coded.indices.to_numpy(zero_copy_only=False)
            places, groups = vocabulary.classify(coded.dictionary)
            place, group, n = places[index], groups[index].astype(np.int16), batch.num_rows
            is_known = place >= 0
            total = lambda values: np.bincount(owner[is_known], weights=values[place[is_known]], minlength=n) if len(values) else np.zeros(n)
            tokens = np.bincount(owner, minlength=n)
            rare = np.bincount(owner[~is_known], minlength=n)
            starts = lambda lengths: pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "n_tokens": pa.array(tokens, pa.int64()),
                "n_frequent": pa.array(tokens - rare, pa.int64()), "base": pa.array(total(logs)), "share": pa.array(total(shares)),
                "classes": pa.ListArray.from_arrays(starts(tokens), pa.array(group)),
                "rare": pa.ListArray.from_arrays(starts(rare), words.filter(pa.array(~is_known)))})

    return docs.mapInArrow(
        run, "doc_id long, held_out boolean, n_tokens long, n_frequent long, base double, share double, classes array<short>, rare array<string>")


def first_model(texts: list[np.ndarray], background: np.ndarray) -> Markov:
    """A start for Baum-Welch: the word classes of a few groups of like texts.

    The groups grow around texts that are far from the earlier ones.
    """
    usual = np.sqrt(background)
    rows = np.array([np.bincount(t, minlength=len(background)) for t in texts], dtype=float).reshape(-1, len(background))
    unit = np.sqrt(rows / np.maximum(rows.sum(1, keepdims=True), 1))
    centres = [usual]
    for _ in range(STATES):
        centres.append(unit[np.argmin((unit @ np.array(centres).T).max(1))] if len(unit) else usual)
    middle = np.array(centres[1:])
    for _ in range(8 if len(unit) else 0):
        group = np.argmax(unit @ middle.T, axis=1)
        middle = np.array([unit[group == k].mean(0) if (group == k).any() else middle[k] for k in range(STATES)])
        middle /= np.linalg.norm(middle, axis=1, keepdims=True)
    emit = middle**2 + 0.05 * background
    stay = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
    return Markov(np.full(STATES, 1 / STATES), stay, emit / emit.sum(1, keepdims=True))


def train(texts: DataFrame, background: np.ndarray, rounds: int = ROUNDS) -> Markov:
    """Baum-Welch over all of ``texts`` (doc_id, classes). A draw of about SEED_TEXTS only gives the start."""
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(max(texts.count(), 1)))
    drawn = texts.where(draw < SEED_TEXTS).orderBy("doc_id").select("classes").toArrow()["classes"]
    model = first_model([np.array(c.as_py()) for c in drawn], background)
    for _ in range(rounds):
        shared = texts.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for batch in batches:
                rows = [c.values.to_numpy() for c in batch.column("classes")]
                for _, block, lengths in side_by_side(rows):
                    total = total + shared.value.expected_counts(block, lengths)
            if isinstance(total, np.ndarray):
                yield pa.record_batch({"place": pa.array(np.arange(len(total))), "count": pa.array(total)})

        sums = texts.select("classes").mapInArrow(run, "place long, count double").groupBy("place").agg(F.sum("count").alias("count")).toPandas()
        if len(sums):
            model = model.updated(sums.sort_values("place")["count"].to_numpy(), background)
    return model


def score_texts(docs: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Score each of ``docs`` (doc_id, text) with a model trained on those that aren't held out.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (tokens seen
    in training), train_tokens, base_score (log10 probability by word counts
    alone) and score (log10 probability by the model). A null text is empty and
    has the end alone. Null doc_ids stay null and are held out; other columns
    are ignored. An empty table gives an empty result, and with nothing to
    train on every word is unknown.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", held_out(F.col("doc_id"), folds).alias("held_out"))
    counts = saved(count_words(rows.where("not held_out")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    known = vocabulary(counts)
    texts = saved(encoded(rows, known).withColumn("row", F.monotonically_increasing_id()), "word-classes")
    background = (known.class_counts + PRIOR) / (known.class_counts + PRIOR).sum()
    shared = docs.sparkSession.sparkContext.broadcast(train(texts.where("not held_out"), background))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(batch.num_rows)
            for places, block, lengths in side_by_side([c.values.to_numpy() for c in batch.column("classes")]):
                found[places] = shared.value.likelihood(block, lengths)
            yield pa.record_batch({**{c: batch.column(c) for c in kept}, "likelihood": pa.array(found)})

    kept = ["row", "doc_id", "held_out", "n_tokens", "n_frequent", "base", "share"]
    likely = texts.select(*kept, "classes").mapInArrow(
        run, "row long, doc_id long, held_out boolean, n_tokens long, n_frequent long, base double, share double, likelihood double")

    own = min(FREQUENT_WORDS, len(known.words))
    endings = [*known.endings.to_pylist(), None]
    table = docs.sparkSession.createDataFrame(
        [(e, float(c + PRIOR * (w + 1))) for e, c, w in zip(endings, known.class_counts[own:], known.class_words[own:])], "ending string, size double")
    rare = texts.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").withColumn("ending", F.expr(f"right(word, {ENDING_LETTERS})"))
    size = F.coalesce("size", F.lit(float(known.class_counts[-1] + PRIOR * (known.class_words[-1] + 1))))
    count = F.coalesce("count", F.lit(0)) + F.lit(PRIOR)
    sums = rare.join(F.broadcast(table.where("ending is not null")), "ending", "left").groupBy("row").agg(
        F.sum(F.log10(count)).alias("rare_base"), F.sum(F.log10(count / size)).alias("rare_share"), F.count("count").alias("rare_known"))
    none = F.lit(0)
    return likely.join(sums, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_frequent") + F.coalesce("rare_known", none)).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", none) - F.col("n_tokens") * float(np.log10(total + PRIOR * (distinct + 1)))).alias("base_score"),
        (F.col("likelihood") + F.col("share") + F.coalesce("rare_share", none)).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The language model's score of every document."""
    return score_texts(read_documents(spark, folder))
