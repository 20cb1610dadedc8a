"""Token counts under a byte-level BPE vocabulary, without producing tokens.

The count of a piece of text is its bytes minus the merges that apply to it. A
heap yields the adjacent pair with the lowest rank, and a linked list joins its
two symbols, so a long piece costs n log n steps.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketry.llm.tables import read_documents
from bucketry.llm.vocabularies import vocabulary
from bucketry.llm.words import small_batches

VOCABULARY = "byte_bpe_50k.json"
LIMIT = 512
#: Stretches and pieces of text whose counts a worker process keeps at hand.
KEPT = 500_000

#: How the vocabulary cuts text into pieces; no merge crosses a cut.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A single space inside a text always begins a new piece.
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def byte_symbols() -> list[str]:
    """The character that stands for each byte in the vocabulary's merges.

    Visible characters of Latin-1 stand for themselves; the other bytes, in
    order, take the characters from 256 on.
    """
    visible = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in visible else next(others)) for b in range(256)]


def count_after_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left when no adjacent pair has a rank any more."""
    end = left = len(symbols)
    following = list(range(1, end + 1))
    preceding = list(range(-1, end - 1))
    heap = [(ranks[pair], i) for i, pair in enumerate(pairwise(symbols)) if pair in ranks]
    heapify(heap)
    while heap:
        rank, i = heappop(heap)
        j = following[i]
        if j == end or ranks.get((symbols[i], symbols[j])) != rank:
            continue  # one of the two has been merged meanwhile
        symbols[i] += symbols[j]
        symbols[j] = ""
        left -= 1
        k = following[i] = following[j]
        if k != end:
            preceding[k] = i
            if (new := ranks.get((symbols[i], symbols[k]))) is not None:
                heappush(heap, (new, i))
        h = preceding[i]
        if h >= 0 and (new := ranks.get((symbols[h], symbols[i]))) is not None:
            heappush(heap, (new, h))
    return left


class TokenCounter(dict):
    """The token counts of stretches of text, worked out once while they are kept."""

    def __init__(self, definition: str):
        super().__init__()
        model = json.loads(definition)
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(model["model"]["merges"])}
        self._special = re.compile("|".join(re.escape(t["content"]) for t in model["added_tokens"]) or r"(?!)")
        self._symbols = byte_symbols()
        self._pieces: dict[str, int] = {}

    def __missing__(self, stretch: str) -> int:
        """Special tokens count as one each, as the tokenizer library has it by default."""
        total = len(self._special.findall(stretch))
        for part in self._special.split(stretch):
            for piece in PIECE.findall(part):
                n = self._pieces.get(piece)
                if n is None:
                    n = self._pieces[piece] = count_after_merges([self._symbols[b] for b in piece.encode()], self._ranks)
                total += n
        self[stretch] = total
        return total

    def count(self, text: str) -> int:
        for kept in (self, self._pieces):
            if len(kept) > KEPT:
                kept.clear()
        first, *others = LONE_SPACE.split(text)
        return self[first] + sum([self[" " + s] for s in others])


@lru_cache(maxsize=1)
def token_counter(definition: str) -> TokenCounter:
    """A worker process keeps what it has counted from one task to the next."""
    return TokenCounter(definition)


def token_counts(docs: DataFrame, tokenizers: str | None = None, limit: int = LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) for each of ``docs`` (doc_id, text).

    A null text is empty and has no tokens. Each of several equal rows is
    counted, null doc_ids stay null, other columns are ignored, and an empty
    table gives an empty result. ``tokenizers`` is the folder of the
    vocabulary.
    """
    definition = vocabulary(docs.sparkSession, VOCABULARY, tokenizers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(definition.value)
        for batch in small_batches(batches):
            texts = pc.fill_null(batch.column("text"), "")
            counts = pa.array([counter.count(t) for t in texts.to_pylist()], pa.int64())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                "n_tokens": counts, "over_limit": pc.greater(counts, limit)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The token count of every document."""
    return token_counts(read_documents(spark, folder))
