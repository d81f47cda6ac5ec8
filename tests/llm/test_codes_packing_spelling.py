"""Vector codes, packed sequences and spelling variants against plain Python, on small tables with odd rows.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from pulsegrid.llm import packing, spelling, vector_codes

FOLDER = os.environ.get("TOKENIZER_DIR", "")
VECTORS = "vec_id BIGINT, embedding ARRAY<FLOAT>, label STRING, v INT"


def _codes(rows: list[tuple], parts: int = 8, entries: int = 16, rounds: int = 6) -> set[tuple]:
    """Codes by comparing every part with every entry."""
    rows = sorted(rows, key=lambda r: r[:2])
    length = len(rows[0][1])
    x = np.zeros((len(rows), -(-length // parts) * parts), int)
    x[:, :length] = np.floor(4096 * np.array([r[1] for r in rows], np.float32).astype(float))
    x = x.reshape(len(rows), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for i in range(rounds + 1):
        d = ((x[:, :, None] - books) ** 2).sum(3)
        at = d.argmin(2)
        for p, e in np.ndindex(books.shape[:2]):
            if i < rounds and (at[:, p] == e).any():
                books[p, e] = x[at[:, p] == e, p].sum(0) // (at[:, p] == e).sum()
    errors, labels = d.min(2).sum(1).tolist(), Counter()
    for r, e in zip(rows, errors):
        labels[r[2]] += e
    checksum = hashlib.sha256(",".join(str(c) for c in books.ravel()).encode()).hexdigest()
    return {(r[0], bytes(a.tolist()).hex(), e, labels[r[2]], checksum) for r, a, e in zip(rows, at, errors)}


@pytest.mark.parametrize(("n", "length"), [(400, 16), (5, 16), (90, 13)])
def test_codes_equal_brute_force(spark, n, length):
    rng = np.random.default_rng(n)
    x = rng.normal(size=(n, length)).astype(np.float32).round(1)
    rows = [(7 * i % 1000, v.tolist(), [None, "a", "b"][i % 3], i) for i, v in enumerate(x)]
    rows += [(2000, rows[0][1], "a", 0), (2001, [0.0] * length, None, 0)]
    odd = [(-1, None, "a", 0), (-2, [], "a", 0), (-3, [None] * length, "a", 0), (-4, [float("nan")] * length, "b", 0)]
    odd += [(-5, [float("inf")] * length, "b", 0), (3000, [1.0] * (length + 1), "b", 0)]
    got = vector_codes.encode_vectors(spark.createDataFrame(rows + odd, VECTORS).repartition(3)).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == _codes(rows)


def test_no_usable_vector_gives_no_code(spark):
    for rows in ([], [(1, None, "a", 0)]):
        assert vector_codes.encode_vectors(spark.createDataFrame(rows, VECTORS)).count() == 0


def test_bounds_never_hide_the_nearest_entry():
    rng = np.random.default_rng(4)
    book, x = rng.integers(-9, 9, (16, 3)), rng.integers(-9, 9, (3000, 3))
    pivots = vector_codes.choose_pivots(book[None])[0]
    at, d = vector_codes.nearest_entries(x, np.sqrt(vector_codes.distances(x[:, None], pivots)), book, pivots)
    every = ((x[:, None] - book) ** 2).sum(2)
    assert np.array_equal(at, every.argmin(1)) and np.array_equal(d, every.min(1))


def test_differencing_levels_the_windows():
    rng = random.Random(1)
    sizes = [rng.randint(1, 900) for _ in range(400)]
    sums = np.bincount(packing.differenced(sizes, 16), sizes, 16)
    assert sums.max() - sums.min() <= 3
    assert packing.differenced([], 4) == [] and sorted(packing.differenced([5, 5, 5], 3)) == [0, 1, 2]


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("n", [0, 1, 300])
def test_sequences_hold_every_token_once_without_padding(spark, n):
    from tokenizers import Tokenizer

    rng = random.Random(n)
    texts = [None, "", "one", " ".join(f"w{i}" for i in range(3000))] + [" ".join(rng.choices(["river", "stone,", "über"], k=rng.randint(1, 300))) for _ in range(n)]
    rows = [(None if i == 2 else i, x, i) for i, x in enumerate(texts[: n + 4 if n else 0])]
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, length INT").coalesce(2)
    got = packing.pack_documents(docs, path, capacity=256, group=8).collect()
    library, of_doc, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in got:
        assert r.ids_crc32 == crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids) > 0
        of_doc[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, text, _ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted(of_doc.pop(doc_id), key=lambda r: r.start)
        assert [x for r in pieces for x in r.ids] == ids
        assert all(r.doc_tokens == len(ids) and r.start == sum(p.length for p in pieces[:i]) for i, r in enumerate(pieces))
    assert not of_doc
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert all(r.offset == sum(p.length for p in pieces[:i]) for i, r in enumerate(pieces))
        total = sum(r.length for r in pieces)
        assert total <= 256 and total & (total - 1) == 0


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("group_words", [2000, 8])
def test_variants_equal_brute_force(spark, group_words):
    rng = random.Random(6)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 9))): rng.choice([1, 2, 15, 200, 200, 3000]) for _ in range(350)}
    table = spark.createDataFrame(list(words.items()), "word STRING, n BIGINT")
    got = {r.word: tuple(r)[1:] for r in spelling.variant_forms(table, group_words=group_words).collect()}
    near = {w: [x for x in words if _one_edit(w, x)] for w in words}
    best = {w: min(x, key=lambda x: (-words[x], x)) for w, x in near.items() if x}
    form = {w: b for w, b in best.items() if words[b] >= 10 * words[w]}
    want = {}
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        want[w] = (form.get(w), root, n, len(near[w]), words[form[w]] if w in form else None)
    assert got == want and any(form.get(f) for f in form.values())


def test_no_words_have_no_variants(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "Short x1 words")], "doc_id BIGINT, text STRING")
    assert spelling.variant_forms(spelling.count_words(spelling.document_words(docs))).count() == 0


def test_words_are_whole_runs_of_western_letters(spark):
    docs = spark.createDataFrame([(1, "Ärgerlich-STRASSEN \u0394xabcdefgh, abcdef")], "doc_id BIGINT, text STRING")
    assert [r.word for r in spelling.document_words(docs).collect()] == ["Ärgerlich", "strassen", "xabcdefgh"]
