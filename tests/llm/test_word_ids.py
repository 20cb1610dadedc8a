"""Token ids put together word by word against those of whole texts."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bucketry.llm.packing import VOCABULARY, WordIds


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def test_ids_equal_those_of_whole_texts(definition):
    # Bengali U+09DF and Hindi U+095C are split into a letter and a mark, which joins the punctuation after it.
    texts = ["হয়, হয়.", "कड़! (ड़)", "It's 10,000 <|endoftext|>, he'll say...", "", "\t\n", "İ. ½, ①!"]
    draw = random.Random(6)
    letters = "abZ éহয়ड़̇İı'.,<|>\t\n\x0b\x85  ½①漢🙂'sll9"
    texts += ["".join(draw.choices(letters, k=draw.randint(0, 25))) for _ in range(5000)]
    ids, whole = WordIds(definition), Tokenizer.from_str(definition)
    for text, found in zip(texts, ids.of(pa.array(texts)), strict=True):
        assert np.frombuffer(found, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    assert list(ids.of(pa.array([None, None], pa.string()))) == [b"", b""]
