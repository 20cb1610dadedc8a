"""Every operator against plain Python, on rows that the tests build."""

import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bucketry.llm import edit_fingerprints, exact_dedup, language_model, mixing, near_dedup, packing, quality, sharding, token_counts, toxicity

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, digest string, row int"
WORD = re.compile(r"[^\x20\x09-\x0d]+")


def _texts():
    """Made-up texts: plain ones, near copies of one, odd ones, and many copies of one."""
    draw = np.random.default_rng(1)
    words = ["the", "of", "Lake", "river", "stone.", "cold,", "bright", "été", "walks", "over", "under", "moss"]
    texts = [" ".join(draw.choice(words, n)) for n in draw.integers(1, 300, 60)]
    base = [f"w{i}" for i in range(600)]
    texts += [" ".join(base[:k] + ["changed"] + base[k:]) for k in range(0, 600, 60)]
    texts += [None, "", " \n\t ", "one", "Two words", "İ. J̌ ½, <|endoftext|>x", "a  b c \n", "漢字 🙂", "x" * 20_000, "long text " * 9_000]
    return texts + ["the same text"] * 50


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i, t, "en" if i % 3 else None, f"s{i % 5}" if i % 7 else None, None, "clash", i) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, COLUMNS).repartition(5).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def test_exact_duplicates(docs, texts):
    groups = collections.defaultdict(list)
    for i, t in texts.items():
        groups[t].append(i)
    for r in exact_dedup.duplicate_groups(docs).collect():
        group = groups[texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    repeated = exact_dedup.drop_duplicates(docs.union(docs))
    assert repeated.columns == docs.columns
    assert sorted(r.doc_id for r in repeated.collect()) == sorted(map(max, groups.values()))


def _fingerprint(text):
    words = WORD.findall(_lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashed = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed))


def _components(marks):
    root = {i: i for i in marks}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sorted(marks):
        for j in sorted(marks):
            if i < j and (marks[i] ^ marks[j]).bit_count() <= 2:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in marks}


def test_near_duplicates(docs, texts):
    marks = {i: _fingerprint(t) for i, t in texts.items()}
    groups = _components(marks)
    found = near_dedup.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{marks[i]:016x}", groups[i]) for i in texts}
    assert {r.doc_id for r in near_dedup.drop_near_duplicates(docs).collect()} == set(groups.values())


@pytest.mark.parametrize("pairwise", [64, 1])
def test_fingerprints_in_crowds_and_chains(spark, monkeypatch, pairwise):
    monkeypatch.setattr(near_dedup, "PAIRWISE", pairwise)
    draw = np.random.default_rng(2)
    marks = {}
    for centre in draw.integers(-(1 << 62), 1 << 62, 12).tolist():
        for _ in range(25):
            centre ^= (1 << int(draw.integers(0, 63))) | (1 << int(draw.integers(0, 63)))
            marks[len(marks)] = centre
    unsigned = {i: m & ((1 << 64) - 1) for i, m in marks.items()}
    want = collections.defaultdict(set)
    for i, c in _components(unsigned).items():
        want[c].add(marks[i])
    distinct = spark.createDataFrame([(m,) for m in set(marks.values())], "fingerprint long")
    got = collections.defaultdict(set)
    for r in near_dedup.smallest_reachable(near_dedup.close_fingerprints(distinct)).collect():
        got[r.root].add(r.node)
    assert sorted(map(sorted, got.values())) == sorted(sorted(g) for g in want.values() if len(g) > 1)


def test_shards(docs, texts):
    rows = sharding.shard(docs, shards=6).toPandas()
    assert dict(zip(rows.doc_id, rows["size"])) == {i: len(t.encode()) + 8 for i, t in texts.items()}
    assert dict(zip(rows.doc_id, rows.text_crc32)) == {i: zlib.crc32(t.encode()) for i, t in texts.items()}
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert rows.groupby("shard")["size"].sum().max() <= rows["size"].sum() / 6 + rows["size"].max()


def test_only_the_large_group_at_a_cut_is_split(spark):
    text = F.when(F.col("id") < 48_000, F.format_string("%06d", F.col("id") % 12_000)).otherwise("copies")
    docs = spark.range(120_000).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("en").alias("lang"), F.lit("s").alias("source"))
    rows = sharding.shard(docs, shards=2).join(docs, "doc_id").toPandas()
    shards = rows.groupby("text")["shard"].nunique()
    assert list(shards[shards > 1].index) == ["copies"]
    assert rows.groupby("shard")["size"].sum().max() <= 0.501 * rows["size"].sum()


def test_mix(docs, texts):
    rows = mixing.mix(docs.select("doc_id", "source", mixing.word_count(docs.text).alias("size")))
    found = rows.toPandas()
    assert dict(zip(found.doc_id, found["size"])) == {i: len(WORD.findall(t)) for i, t in texts.items()}
    found["source"] = found["source"].fillna("~")  # after every other name, as null is
    sizes = found.groupby("source")["size"].sum()
    order = sorted(sizes.index)
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, rest, open_ = {}, float(sizes.sum()), set(order)
    while over := {s for s in open_ if rest * weight[s] / sum(weight[o] for o in open_) > 3 * sizes[s]}:
        target |= {s: 3.0 * sizes[s] for s in over}
        open_ -= over
        rest = sizes.sum() - sum(target.values())
    target |= {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
    for source, group in found.groupby("source"):
        assert np.allclose(group.target, target[source])
        assert abs(group.taken.sum() - target[source]) <= group["size"].max()
    assert (found.taken <= 3 * found["size"]).all() and (found.taken % found["size"].clip(lower=1) == 0).all()
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)


def test_edit_fingerprints(docs, texts):
    ids = sorted(texts)
    found = {r.doc_id: r for r in edit_fingerprints.compared_with_next(docs).collect()}
    assert sorted(found) == ids
    for i, following in zip(ids, [*ids[1:], ids[0]]):
        half = len(texts[i]) // 2
        edited = texts[i][: len(texts[i]) - half] + texts[following][:half]
        assert found[i].n_chars == len(texts[i]) and found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].edited_fingerprint == edit_fingerprints.fingerprint(edit_fingerprints.walk(edit_fingerprints.code_points(edited))).hex()
        assert (found[i].near_next == 1) or texts[i] != texts[following]


def test_similar_documents_and_edit_distance(spark):
    assert [edit_fingerprints.edit_distance(*p) for p in (("kitten", "sitting"), ("", "ab"), ("abc", ""), ("ab", "ab"))] == [3, 2, 3, 0]
    draw = np.random.default_rng(3)
    base = "".join(draw.choice(list("abcdefgh "), 2_000))
    rows = [(0, base), (1, base[:500] + "inserted" + base[500:]), (2, "".join(draw.choice(list("abcdefgh "), 2_000))), (3, base), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = edit_fingerprints.similar_documents(docs, docs.where("doc_id = 0")).collect()
    assert [(r.query_id, r.doc_id) for r in found] == [(0, 1)] and found[0].similarity == pytest.approx(1 - 8 / 2_008)


def _scattered_edits(draw, text, share):
    """``text`` with this share of its characters replaced, deleted or followed by another one."""
    found = list(text)
    for i in draw.choice(len(text), int(share * len(text)), replace=False):
        other = str(draw.choice(list("abcdefgh ")))
        found[i] = (other, "", text[i] + other)[draw.integers(3)]
    return "".join(found)


def test_similar_documents_with_scattered_edits(spark):
    draw = np.random.default_rng(6)
    words = ["".join(draw.choice(list("abcdefgh"), n)) for n in draw.integers(2, 9, 400)]
    bases = [" ".join(draw.choice(words, 400))[:n] for n in (20, 40, 80, 150, 240, 270, 400, 600, 900, 1_500) for _ in range(3)]
    queries = dict(enumerate(bases))
    edited = {share: [_scattered_edits(draw, b, share) for b in bases] for share in (0.05, 0.1, 0.15, 0.2)}
    docs = {1_000 * k + i: t for k, texts in enumerate(edited.values(), 1) for i, t in enumerate(texts)}
    alike = {(q, d): 1 - edit_fingerprints.edit_distance(a, b) / max(len(a), len(b)) for q, a in queries.items() for d, b in docs.items() if a != b}
    tables = [spark.createDataFrame(list(t.items()), "doc_id long, text string") for t in (docs, queries)]
    found = {(r.query_id, r.doc_id): r.similarity for r in edit_fingerprints.similar_documents(*tables).collect()}
    assert found == {pair: pytest.approx(alike[pair]) for pair in found}
    for k in range(1, 5):
        wanted = {pair for pair, s in alike.items() if s >= 0.8 and pair[1] // 1_000 == k}
        assert len(wanted) > 20 and len(wanted & found.keys()) >= 0.9 * len(wanted)


def test_packing(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    found = packing.pack_documents(docs).toPandas()
    for i, group in found.sort_values("piece").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[i], add_special_tokens=False).ids, 1], dtype="<u4")
        want = [(k, len(ids[k : k + 4096]), zlib.crc32(ids[k : k + 4096].tobytes())) for k in range(0, len(ids), 4096)]
        assert list(zip(group.start, group.length, group.ids_crc32)) == want
    for _, group in found.sort_values("offset").groupby("sequence_id"):
        assert list(group.offset) == [0, *np.cumsum(group.length)[:-1]] and group.length.sum() <= 4096
    assert found.sequence_id.nunique() <= found.length.sum() / 4096 + 2


def test_best_fit_closes_the_fullest():
    assert packing.best_fit([6, 5, 4, 5], 10, 8) == ([0, 1, 0, 1], [0, 0, 6, 5])
    assert packing.best_fit([6, 5, 4, 5], 10, 1) == ([0, 1, 1, 2], [0, 0, 5, 0])


def test_short_pieces_fill_the_sequences_of_many_long_ones(spark):
    parts = spark.range(12_000).select(F.when(F.col("id") < 6_000, 3_000).otherwise(1_096).cast("long").alias("length"))
    found = packing.pack(parts).groupBy("sequence_id").agg(F.sum("length").alias("length")).collect()
    assert [r.length for r in found] == [4_096] * 6_000


def test_token_counts(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    found = token_counts.token_counts(docs).collect()
    want = {i: len(tokenizer.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in found} == {i: (len(texts[i].encode()), n, n > 512) for i, n in want.items()}


def test_language_model(docs, texts):
    found = {r.doc_id: r for r in language_model.score_texts(docs).collect()}
    tokens = {i: [*WORD.findall(_lower(t)), "\n"] for i, t in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    counts = collections.Counter(w for i, t in tokens.items() if not held[i] for w in t)
    total = counts.total()
    for i, t in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in t)
        assert found[i].base_score == pytest.approx(base)
        assert (found[i].held_out, found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (held[i], len(t), sum(w in counts for w in t), total)
    assert sum(r.score for r in found.values()) > sum(r.base_score for r in found.values())


def test_forward_recursion_sums_over_all_paths():
    draw = np.random.default_rng(4)
    share = lambda *shape: (x := draw.random(shape)) / x.sum(-1, keepdims=True)
    model = language_model.Markov(share(2), share(2, 2), share(2, 3))
    text = [0, 2, 1, 1]
    paths = np.ndindex(*[2] * len(text))
    total = sum(model.first[p[0]] * np.prod([model.change[a, b] for a, b in zip(p, p[1:])]) * np.prod([model.emit[s, w] for s, w in zip(p, text)]) for p in paths)
    assert model.likelihood(np.array(text)[:, None], np.array([4]))[0] == pytest.approx(np.log10(total))
    counts = model.expected_counts(np.array(text)[:, None], np.array([4]))
    assert [counts[:2].sum(), counts[2:6].sum(), counts[6:].sum()] == pytest.approx([1, 3, 4])


def test_quality_and_toxicity(spark):
    # Made-up texts: symbol noise stands for poor quality, two invented insults for toxic language.
    draw = np.random.default_rng(5)
    rows, labels = [], []
    for i in range(400):
        words = draw.choice(["calm", "water", "runs", "deep", "below", "stones"], int(draw.integers(5, 200))).tolist()
        poor, toxic = i % 5 == 0, i % 4 == 0
        words = [w + "###" for w in words] if poor else words
        words[1:3] = ["grubling", "snorfish"] if toxic else words[1:3]
        rows.append((i, " ".join(words)))
        labels.append((i, int(not poor), int(toxic)))
    docs = spark.createDataFrame([*rows, (1000, None), (None, "")], "doc_id long, text string")
    marks = spark.createDataFrame([*labels, (1000, None, None)], "doc_id long, quality int, toxic int")
    good = {r.doc_id: r for r in quality.document_quality(docs, marks).collect()}
    assert len(good) == 402 and all(0 <= r.score <= 1 for r in good.values())
    held = [i for i, _, _ in labels if good[i].held_out]
    assert held and np.mean([good[i].predicted == labels[i][1] for i in held]) > 0.95
    found = {r.doc_id: r for r in toxicity.toxicity(docs, toxicity.train(docs, marks)).collect()}
    assert np.mean([found[i].toxic == bool(t) for i, _, t in labels]) > 0.98 and not found[1000].toxic


def test_empty_tables(spark):
    docs = spark.createDataFrame([], COLUMNS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        exact_dedup.duplicate_groups(docs), exact_dedup.drop_duplicates(docs), near_dedup.near_duplicate_groups(docs), sharding.shard(docs),
        mixing.mix_documents(docs), edit_fingerprints.compared_with_next(docs), packing.pack_documents(docs), token_counts.token_counts(docs),
        language_model.score_texts(docs), quality.keep_good(docs, labels), toxicity.toxicity(docs, toxicity.train(docs, labels))]
    assert [r.count() for r in results] == [0] * len(results)
