"""Personal data against plain regular expressions, and disguises that the tests make up."""

import hashlib
import os
import random
import re

import pytest

from bucketry.llm.personal_data import KINDS, document_personal_data, identifiers, personal_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _plain(text):
    fits = {
        "email": lambda found, digits: True,
        "ip": lambda found, digits: all(int(p) <= 255 for p in found.split(".")),
        "card": lambda found, digits: 12 <= len(digits) <= 19 and _luhn(digits),
        "phone": lambda found, digits: 9 <= len(digits) <= 15,
    }
    return sorted((m.start(), KINDS.index(kind), m.end()) for kind, form in FORMS.items() for m in re.finditer(form, text)
                  if fits[kind](m.group(), re.sub("[^0-9]", "", m.group())))


def test_plain_data_on_random_texts():
    draw = random.Random(3)
    for letters in ("a@.-_ b1", "0123456789. -", "+0123456789() -.", "a1@.+- (9"):
        for _ in range(5000):
            text = "".join(draw.choices(letters, k=draw.randint(0, 40)))
            assert [(s.start, KINDS.index(s.kind), s.end) for s in identifiers(text)[0]] == _plain(text)


# Made-up addresses and numbers; what lies between the brackets ‹ › is to be found.
@pytest.mark.parametrize("kind, text", [
    ("email", "write to ‹jane (at) example (dot) com› today"),
    ("email", "‹jane.doe at mail dot example dot org›, she said"),
    ("email", "‹jаne@exаmple.com› with Cyrillic letters"),
    ("email", "‹joe＠mail．com›"),
    ("email", "‹x@y​z.com› hides a character"),
    ("email", "‹john [dot] doe@example.com›"),
    ("ip", "server ‹192[.]168[.]0[.]1›"),
    ("ip", "server ‹10 (punkt) 0 (punkt) 0 (punkt) 7›"),
    ("card", "‹four one one one 1111 1111 1111›"),
    ("card", "‹４１１１ １１１１ １１１１ １１１１›"),
    ("card", "‹quatre un un un un un un un un un un un un un un un›"),
    ("phone", "call ‹plus four nine one five one two three four five›"),
    ("phone", "call ‹+1 (017) 555–7713›"),
])
def test_disguised_data(kind, text):
    start, end = text.index("‹"), text.index("›") - 1
    _, hidden = identifiers(text.replace("‹", "").replace("›", ""))
    assert [(s.start, s.end, s.kind) for s in hidden] == [(start, end, kind)]


@pytest.mark.parametrize("text", [
    "we met at the dot on the map", "look at example.com", "at noon (dot) we left", "one, two, three and four", "plus one more",
    "call +1 (017) 555-7713 one day", "Null Punkt drei", "1 2 3 4 5", "un point de vue", "café at home"])
def test_ordinary_texts_hide_nothing(text):
    assert identifiers(text)[1] == []


def test_odd_rows(spark):
    rows = [(None, "a@b.c"), (1, None), (1, None), (2, ""), (3, "🙂 é a@b.c"), (4, "a" * 3_000_000 + "@b.c"), (5, "1 " * 1_000_000)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, spans string")
    found = sorted((r.doc_id or 0, [(s.kind, s.start, s.end) for s in r.spans]) for r in personal_data(docs).collect())
    assert found == [(0, [("email", 0, 5)]), (1, []), (1, []), (2, []), (3, [("email", 4, 9)]), (4, [("email", 0, 3_000_004)]), (5, [])]
    assert personal_data(docs.limit(0)).count() == 0


def test_digests_of_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = document_personal_data(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for r in found:
        plain = _plain(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == i for _, k, _ in plain) for i in range(4)]
        written = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in plain)
        assert r.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert r.n_disguised or r.spans == written
