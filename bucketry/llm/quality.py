"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the bag has a label. Every passage is
encoded from the characters it is made of. A gated attention weighs the
passages, and the weighted sum is scored. The weights of the encoder, the
attention and the score are learnt together from the documents' labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bucketry.llm.samples import held_out, labelled_sample
from bucketry.llm.tables import read_documents, read_labels
from bucketry.llm.words import small_batches

#: Labelled documents that the model is fitted on, at most.
TRAINING_DOCUMENTS = 6_000
FOLDS = 5
THRESHOLD = 0.3

PASSAGE_BYTES = 512
ENCODED = 16
ATTENTION = 8


def character_classes() -> np.ndarray:
    """The class of each byte: every ASCII punctuation mark, line breaks, digits, capitals, small letters, others."""
    classes = np.zeros(256, dtype=np.int64)
    marks = [b for b in range(32, 127) if not chr(b).isalnum()]
    classes[marks] = np.arange(1, len(marks) + 1)
    for n, group in enumerate((b"\n", b"0123456789", bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(128, 256)))):
        classes[list(group)] = len(marks) + 1 + n
    return classes


CLASSES = character_classes()
FEATURES = int(CLASSES.max()) + 1


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for every passage of every text, and each text's first row.

    A text is cut into equal passages of about PASSAGE_BYTES. The features are
    the roots of the shares of the character classes. An empty or null text
    has one passage of zeros.
    """
    whole = pc.fill_null(texts, "").cast(pa.binary())
    sizes = pc.binary_length(whole).to_numpy(zero_copy_only=False).astype(np.int64)
    parts = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
    first = np.cumsum(parts) - parts
    place = np.arange(parts.sum()) - np.repeat(first, parts)
    size, count = np.repeat(sizes, parts), np.repeat(parts, parts)
    lengths = size * (place + 1) // count - size * place // count
    found = CLASSES[np.frombuffer(b"".join(whole.to_pylist()), dtype=np.uint8)]
    found += np.repeat(np.arange(len(lengths)) * FEATURES, lengths)
    counts = np.bincount(found, minlength=len(lengths) * FEATURES).reshape(-1, FEATURES)
    return np.sqrt(counts / np.maximum(lengths, 1)[:, None]), first


class Model:
    """Encoder, gated attention and score; ``fit`` learns them by gradient descent with adaptive steps."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, ENCODED), "encode_bias": (ENCODED,), "attend": (ENCODED, ATTENTION),
                  "gate": (ENCODED, ATTENTION), "weigh": (ATTENTION,), "score": (ENCODED,), "score_bias": (1,)}
        self.weights = {k: draw.normal(0, 0.3, s) if "bias" not in k else np.zeros(s) for k, s in shapes.items()}

    def _forward(self, rows: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        owner = np.repeat(np.arange(len(first)), np.diff(first, append=len(rows)))
        encoded = np.tanh(rows @ w["encode"] + w["encode_bias"])
        attend = np.tanh(encoded @ w["attend"])
        gate = 1 / (1 + np.exp(-encoded @ w["gate"]))
        power = (attend * gate) @ w["weigh"]
        share = np.exp(power - np.maximum.reduceat(power, first)[owner])
        share /= np.add.reduceat(share, first)[owner]
        document = np.add.reduceat(share[:, None] * encoded, first)
        score = 1 / (1 + np.exp(-(document @ w["score"] + w["score_bias"])))
        return {"owner": owner, "encoded": encoded, "attend": attend, "gate": gate, "share": share, "document": document, "score": score}

    def scores(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._forward(rows, first)["score"]

    def _gradients(self, rows: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(rows, first)
        error = (f["score"] - labels) / len(labels)
        to_document = error[:, None] * w["score"]
        to_passage = to_document[f["owner"]]
        relevance = (to_passage * f["encoded"]).sum(1)
        mean = np.add.reduceat(f["share"] * relevance, first)[f["owner"]]
        to_power = f["share"] * (relevance - mean)
        to_attend = to_power[:, None] * w["weigh"] * f["gate"] * (1 - f["attend"] ** 2)
        to_gate = to_power[:, None] * w["weigh"] * f["attend"] * f["gate"] * (1 - f["gate"])
        to_encoded = f["share"][:, None] * to_passage + to_attend @ w["attend"].T + to_gate @ w["gate"].T
        to_encoded *= 1 - f["encoded"] ** 2
        return {
            "encode": rows.T @ to_encoded, "encode_bias": to_encoded.sum(0), "attend": f["encoded"].T @ to_attend,
            "gate": f["encoded"].T @ to_gate, "weigh": (f["attend"] * f["gate"]).T @ to_power,
            "score": f["document"].T @ error, "score_bias": error.sum(keepdims=True)}

    def fit(self, rows: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 0.02) -> Model:
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            for k, g in self._gradients(rows, first, labels).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.weights[k] -= rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        return self


def train(docs: DataFrame, labels: DataFrame, folds: int | None = FOLDS, most: int = TRAINING_DOCUMENTS) -> Model:
    """A model fitted on at most ``most`` labelled rows of ``docs`` that aren't held out.

    Tasks turn the texts into features; only those reach Spark's driver. With
    no labelled rows the model keeps its first weights.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows, first = passages(batch.column("text"))
            bags = [r.astype(np.float32).tobytes() for r in np.split(rows, first[1:])]
            yield pa.record_batch({"bag": pa.array(bags, pa.binary()), "label": batch.column("label").cast(pa.int32())})

    sample = labelled_sample(docs, labels, "quality", most, folds).mapInArrow(run, "bag binary, label int").orderBy(F.xxhash64("bag")).collect()
    if not sample:
        return Model()
    bags = [np.frombuffer(r["bag"], dtype=np.float32).reshape(-1, FEATURES) for r in sample]
    sizes = np.array([len(b) for b in bags])
    return Model().fit(np.concatenate(bags).astype(np.float64), np.cumsum(sizes) - sizes, np.array([float(r["label"]) for r in sample]))


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` (text, ...) with ``score``, the model's probability that a document is good."""
    shared = docs.sparkSession.sparkContext.broadcast(model.weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Model()
        reader.weights = shared.value
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(reader.scores(*passages(batch.column("text"))))], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("score", T.DoubleType())]))


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from THRESHOLD on) for each of ``docs`` (doc_id, text).

    Empty and null texts have a score too, and equal texts equal scores. Null
    doc_ids stay null and count as held out. Other columns are ignored, and an
    empty table gives an empty result.
    """
    rows = scored(docs.select("doc_id", "text"), train(docs, labels))
    return rows.select("doc_id", held_out(F.col("doc_id"), FOLDS).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the model rejects, all columns as they are."""
    packed = docs.select(F.col("text"), F.struct("*").alias("row"))
    return scored(packed, train(docs, labels)).where(F.col("score") >= THRESHOLD).select("row.*")


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    return document_quality(read_documents(spark, folder), read_labels(spark, folder))
