"""Severity of toxic language by cumulative-link ordinal regression.

The features are words and beginnings of words, so that inflected forms count
too. One weight per feature is shared by all severity grades; each grade has
its own threshold on the same scale. The chance that a text exceeds a grade is
the logistic function of the text's weights minus that grade's threshold, and
the sum of these chances is the expected severity.

Labels only say whether a document is toxic. The grade of a toxic training
document is the number of words in it that mark toxic documents, in steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketry.llm.samples import labelled_sample
from bucketry.llm.tables import read_documents, read_labels, saved
from bucketry.llm.words import small_batches, split_words

#: Labelled documents that the model is fitted on, at most.
TRAINING_DOCUMENTS = 6_000
#: Features have a weight if at least so many of these documents hold them,
#: and toxic ones do so much more often than by chance, in standard deviations.
LEAST_DOCUMENTS = 4
LEAST_DEVIATION = 4.0
#: Lengths of the beginnings of words that are features.
BEGINNINGS = (4, 5, 6, 7)
#: The least number of marking words for the second grade, the third and so on.
GRADE_STEPS = (4, 8)
MARKS = "".join(chr(b) for b in range(33, 127) if not chr(b).isalnum())


def features(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The distinct features of each text: the text's place and the feature.

    Words have no marks around them; the beginning of a longer word ends in a
    space.
    """
    words, per_text = split_words(texts)
    known = pc.utf8_trim(words, characters=MARKS).dictionary_encode()
    owner = np.repeat(np.arange(len(per_text)), per_text)
    size = max(len(known.dictionary), 1)
    pairs = np.unique(owner * size + known.indices.to_numpy(zero_copy_only=False))
    owner, distinct = pairs // size, known.dictionary.take(pa.array(pairs % size))
    owners, found = [owner], [distinct]
    for n in BEGINNINGS:
        longer = pc.greater(pc.utf8_length(distinct), n)
        owners.append(owner[longer.to_numpy(zero_copy_only=False)])
        found.append(pc.binary_join_element_wise(pc.utf8_slice_codeunits(distinct.filter(longer), 0, n), "", " "))
    return np.concatenate(owners), pa.concat_arrays(found)


@dataclass
class Severity:
    """Weights of features and the thresholds of the grades."""

    features: pa.Array
    weights: np.ndarray
    thresholds: np.ndarray

    def exceeding(self, texts: pa.Array) -> np.ndarray:
        """For each text, the chances that its severity exceeds grade 0, 1 and so on."""
        owner, found = features(texts)
        place = pc.index_in(found, value_set=self.features)
        owner = owner[place.is_valid().to_numpy(zero_copy_only=False)]
        pairs = np.unique(owner * max(len(self.weights), 1) + place.drop_null().to_numpy())
        owner, column = pairs // max(len(self.weights), 1), pairs % max(len(self.weights), 1)
        total = np.bincount(owner, weights=self.weights[column], minlength=len(texts))
        return 1 / (1 + np.exp(self.thresholds - total[:, None]))


@dataclass
class Examples:
    """Labelled documents by the features that may have a weight: pairs of a document and a feature's place."""

    owner: np.ndarray
    column: np.ndarray
    toxic: np.ndarray

    def grades(self, is_word: np.ndarray) -> np.ndarray:
        """0 for documents that aren't toxic, else 1 and more by the number of marking words."""
        marks = np.bincount(self.owner, weights=is_word[self.column], minlength=len(self.toxic))
        return np.where(self.toxic > 0, 1 + np.searchsorted(GRADE_STEPS, marks, side="right"), 0)

    def slopes(self, weights: np.ndarray, thresholds: np.ndarray, above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How the summed log loss changes with each weight and threshold; ``above`` tells which grades each document exceeds."""
        total = np.bincount(self.owner, weights=weights[self.column], minlength=len(self.toxic))
        error = 1 / (1 + np.exp(thresholds - total[:, None])) - above
        return np.bincount(self.column, weights=error.sum(1)[self.owner], minlength=len(weights)), -error.sum(0)


def fit(examples: Examples, names: list[str], steps: int = 500, rate: float = 0.05, least_gain: float = 1.0) -> Severity:
    """Learn the weights of the features ``names`` and the thresholds by gradient descent.

    A weight leaves zero only if it would mend the errors of more than
    ``least_gain`` documents.
    """
    grades = examples.grades(np.array([not n.endswith(" ") for n in names], dtype=float))
    above = (grades[:, None] > np.arange(len(GRADE_STEPS) + 1)).astype(float)
    weights, thresholds = np.zeros(len(names)), np.arange(1.0, len(GRADE_STEPS) + 2)
    mean, square = np.zeros(len(names) + len(thresholds)), np.zeros(len(names) + len(thresholds))
    for step in range(1, steps + 1):
        slope, lift = examples.slopes(weights, thresholds, above)
        idle = (weights == 0) & (np.abs(slope) <= least_gain)
        slope = np.concatenate([np.where(idle, 0, slope + least_gain * np.sign(weights)), lift]) / len(above)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        weights, thresholds = weights - move[: len(names)], np.sort(thresholds - move[len(names) :])
    return Severity(pa.array(names, pa.string()), weights, thresholds)


def _feature_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        owner, found = features(batch.column("text"))
        coded = found.dictionary_encode()
        size = max(len(coded.dictionary), 1)
        pairs = np.unique(owner * size + coded.indices.to_numpy(zero_copy_only=False))
        ends = np.searchsorted(pairs // size, np.arange(batch.num_rows + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), coded.dictionary.take(pa.array(pairs % size)))
        yield pa.record_batch({"features": lists, "toxic": batch.column("label").cast(pa.int32())})


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Severity:
    """A model fitted on at most ``most`` labelled rows of ``docs``; with none, no text is toxic.

    Tasks turn the texts into features and count them. Only the features that
    mark toxic documents, and which document holds which, reach Spark's driver.
    """
    sample = labelled_sample(docs, labels, "toxic", most).mapInArrow(_feature_lists, "features array<string>, toxic int")
    rows = saved(sample.withColumn("row", F.monotonically_increasing_id()), "toxicity-features")
    number, toxic = rows.agg(F.count("*"), F.sum("toxic")).first()
    if not number:
        return Severity(pa.array([], pa.string()), np.zeros(0), np.full(len(GRADE_STEPS) + 1, 10.0))
    share = toxic / number
    held = rows.select("row", "toxic", F.explode("features").alias("feature"))
    chance = F.col("documents") * share
    marking = held.groupBy("feature").agg(F.count("*").alias("documents"), F.sum("toxic").alias("in_toxic")).where(
        (F.col("documents") >= LEAST_DOCUMENTS)
        & ((F.col("in_toxic") - chance) / F.sqrt(F.greatest(chance * (1 - share), F.lit(1e-9))) >= LEAST_DEVIATION))
    names = sorted(r["feature"] for r in marking.select("feature").collect())
    places = docs.sparkSession.createDataFrame(list(enumerate(names)), "place int, feature string")
    found = held.join(F.broadcast(places), "feature").groupBy("row").agg(F.sort_array(F.collect_list("place")).alias("places"))
    bags = rows.select("row", "toxic").join(found, "row", "left").orderBy("toxic", "places").select("toxic", "places").collect()
    owner = np.repeat(np.arange(number), [len(b["places"] or []) for b in bags])
    column = np.array([p for b in bags for p in b["places"] or []], dtype=np.int64)
    return fit(Examples(owner, column, np.array([float(b["toxic"]) for b in bags])), names)


def toxicity(docs: DataFrame, model: Severity) -> DataFrame:
    """doc_id, severity (expected, from 0), grade (likeliest to be reached) and toxic for each of ``docs`` (doc_id, text).

    A text is toxic if its grade is 1 or more. Null and empty texts count as
    texts without words. Equal rows get equal results, null doc_ids stay null,
    other columns are ignored, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.features.to_pylist(), model.weights, model.thresholds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights, thresholds = shared.value
        reader = Severity(pa.array(names, pa.string()), weights, thresholds)
        for batch in small_batches(batches):
            chances = reader.exceeding(batch.column("text"))
            grade = (chances >= 0.5).sum(1)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "severity": pa.array(chances.sum(1)),
                "grade": pa.array(grade.astype(np.int32)), "toxic": pa.array(grade > 0)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, severity double, grade int, toxic boolean")


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The expected severity of toxic language in every document."""
    docs = read_documents(spark, folder)
    return toxicity(docs, train(docs, read_labels(spark, folder)))
