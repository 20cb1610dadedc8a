"""Packing tokenized documents into sequences of a fixed length.

Bounded-space online best-fit: a fixed number of sequences is open at a time. A
piece goes to the open sequence that it fills best. The free spaces of the open
sequences are the set bits of one large integer, so that sequence is found with
a shift and a mask. When a piece needs one more open sequence than allowed, the
fullest closes first.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from bucketry.llm.tables import read_documents, saved
from bucketry.llm.vocabularies import vocabulary
from bucketry.llm.words import small_batches, split_words

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
GROUP_PIECES = 50_000
#: More than a group has pieces, which are fewer than twice GROUP_PIECES. Long
#: pieces come first, and their sequences have to stay open for the short ones.
#: So with this bound none has to close early; a smaller one saves memory.
OPEN_SEQUENCES = 1 << 17
#: Words whose ids a worker process keeps at hand.
KEPT_WORDS = 1_200_000
MARKS = "".join(chr(b) for b in range(33, 127) if not chr(b).isalnum())


def word_parts(word: str) -> tuple[str, str]:
    """A word and the ASCII marks at its end, which the vocabulary never joins.

    It may join them to a last letter that it splits into a letter and a mark,
    so such words stay whole, as do those with the start of a special token.
    Capitals of ASCII words are made small, as the vocabulary does.
    """
    if word.isalpha() and word.isascii():
        return word.lower(), ""
    core = word.rstrip(MARKS)
    if "<|" in word or not core:
        return word, ""
    if core.isascii():
        return core.lower(), word[len(core) :]
    last = unicodedata.normalize("NFC", core)[-1].lower()[-1]
    return (core, word[len(core) :]) if last.isalnum() else (word, "")


class WordIds(dict):
    """The token ids of each word, as little-endian 32-bit numbers in bytes.

    The vocabulary drops white space and never joins over it, so a text's ids
    are those of its words. Each word is tokenized once, while it is kept.
    """

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks run side by side already
        self._tokenizer = Tokenizer.from_str(definition)

    def _learn(self, words: list[str]) -> None:
        if len(self) > KEPT_WORDS:
            self.clear()
        new = [w for w in words if w not in self]
        split = list(map(word_parts, new))
        parts = list(set(chain.from_iterable(split)).difference(self))
        if parts:
            found = self._tokenizer.encode(parts, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, dtype="<u4").tobytes()
            edges = (4 * np.searchsorted(np.array(found.word_ids), np.arange(len(parts) + 1))).tolist()
            self.update(zip(parts, (ids[a:b] for a, b in zip(edges, edges[1:]))))
        for word, (core, marks) in zip(new, split):
            self[word] = self[core] + self[marks] if marks else self[core]

    def of(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text. A null text is empty."""
        words, sizes = split_words(texts, lower=False)
        words = words.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(distinct)
        ids = pa.array(list(map(self.__getitem__, distinct)), pa.large_binary()).take(words.indices)
        _, offsets, values = ids.buffers()
        edges = np.frombuffer(offsets, dtype=np.int64)[np.concatenate([[0], np.cumsum(sizes)])].tolist() if len(ids) else [0] * (len(sizes) + 1)
        values = memoryview(values) if values else b""
        return (bytes(values[a:b]) for a, b in zip(edges, edges[1:]))


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """A worker process keeps what it has learnt from one task to the next."""
    return WordIds(definition)


def pieces(docs: DataFrame, definition: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The tokens of ``docs`` (doc_id, text) cut into pieces of at most ``length``.

    Returns doc_id, piece, start, length and ids_crc32. A document is the ids
    of its text, then END_ID; a null text is empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = word_ids(definition.value)
        for batch in small_batches(batches):
            rows: list[tuple[int, int, int, int, int]] = []
            for doc, tokens in zip(batch.column("doc_id").to_pylist(), ids.of(batch.column("text"))):
                tokens += END_ID.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(tokens), 4 * length)):
                    part = tokens[at : at + 4 * length]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: list[int], capacity: int, most_open: int) -> tuple[list[int], list[int]]:
    """The sequence and the offset of each length, in the order given."""
    free = 0  # bit s is set if an open sequence has s free places
    by_space: dict[int, list[int]] = {}
    is_open = made = 0
    sequences, offsets = [], []
    for length in lengths:
        fitting = free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = by_space[space].pop()
            if not by_space[space]:
                free ^= 1 << space
            is_open -= 1
        else:
            space, sequence = capacity, made
            made += 1
        sequences.append(sequence)
        offsets.append(capacity - space)
        if space > length:
            if is_open == most_open:
                fullest = (free & -free).bit_length() - 1
                by_space[fullest].pop()
                if not by_space[fullest]:
                    free ^= 1 << fullest
                is_open -= 1
            by_space.setdefault(space - length, []).append(sequence)
            free |= 1 << (space - length)
            is_open += 1
    return sequences, offsets


def pack(parts: DataFrame, capacity: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """``parts`` (length, ...) with sequence_id and offset, their place in a sequence of ``capacity``.

    The pieces are dealt at random into groups that are packed side by side,
    the longest first.
    """
    parts = saved(parts.withColumn("row", F.monotonically_increasing_id()), "pieces")
    groups = max(1, parts.count() // GROUP_PIECES)
    parts = parts.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "row"], ascending=[False, True])
        sequences, offsets = best_fit(rows["length"].tolist(), capacity, most_open)
        return rows.assign(sequence_id=np.array(sequences, dtype=np.int64) * groups + rows["group"], offset=offsets)

    places = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    return parts.groupBy("group").applyInPandas(run, T.StructType([*parts.schema, *places])).drop("row", "group")


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into sequences of at most SEQUENCE_TOKENS tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset. Only documents longer than a sequence are cut. A
    null or empty text is one piece with the end token alone. Each of several
    equal rows is packed. Null doc_ids stay null, other columns are ignored,
    and an empty table gives an empty result. ``tokenizers`` is the folder of
    the vocabulary.
    """
    return pack(pieces(docs, vocabulary(docs.sparkSession, VOCABULARY, tokenizers)))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in the packed sequences."""
    return pack_documents(read_documents(spark, folder))
