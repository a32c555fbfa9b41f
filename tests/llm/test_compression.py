import random
import re
from collections import Counter

import numpy as np
import pytest

from estela.llm import hashing
from estela.llm.compression import chunk_bounds, compression_statistics, document_compression_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(inside),
    )


def prose(rng, words):
    vocabulary = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(3000)]
    return " ".join(rng.choices(vocabulary, k=words))


def made_up_texts():
    """Invented texts: prose, repetition, random data and odd cases."""
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "a b", "a b c a b c", "x\x85y\xa0z w \x1c q", "# <a> & b | c*\n\nx\nx\n x\nx"]
    texts += [" ".join(rng.choices("ab ça \n", k=n)) for n in (3, 5, 30, 200)]
    texts += [prose(rng, n) for n in (60, 300, 2000)]
    texts += ["again and " * 400, "".join(rng.choices("0123456789abcdefXYZ/+", k=3000))]
    texts += [prose(rng, 700) + " " + "spam! " * 2000, prose(rng, 3000) + " " + "spam! " * 100]
    return texts


def test_word_statistics_equal_plain_python(spark):
    texts = made_up_texts() * 2
    docs = spark.createDataFrame([(i % 20 or None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = Counter(tuple(r) for r in compression_statistics(docs).select(*names).collect())
    assert got == Counter((i % 20 or None, *plain_statistics(t)) for i, t in enumerate(texts))


def test_prose_stays_and_repetition_and_noise_go(spark, tmp_path):
    rng = random.Random(4)
    noise = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", k=60)) for _ in range(60))
    loops = " ".join(f"{a} {b} item" for a in range(40) for b in range(40))
    texts = [prose(rng, 60), prose(rng, 3000), noise, loops, prose(rng, 1500) + " " + loops, prose(rng, 49), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result = {r.doc_id: r for r in document_compression_rules(spark, str(tmp_path)).collect()}
    assert [result[i].kept for i in range(7)] == [True, True, False, False, False, False, False]
    assert [result[i].base_failed for i in range(7)] == [False, False, False, False, False, True, True]


def test_empty_table(spark):
    assert compression_statistics(spark.createDataFrame([], "doc_id string, text string")).collect() == []


def test_chunks_cover_a_text():
    for size in (0, 1, 4095, 4096, 6143, 6144, 50_000):
        chunks = chunk_bounds(size)
        assert chunks[0][0] == 0 and chunks[-1][1] == size
        assert all(a[1] == b[0] for a, b in zip(chunks, chunks[1:]))
        assert all(2048 <= b - a < 6144 for a, b in chunks) or len(chunks) == 1


@pytest.mark.parametrize("length", [7, 5000])
def test_long_data_is_hashed_as_in_one_piece(length):
    rng = np.random.default_rng(1)
    data = rng.integers(97, 100, 3 * hashing.SLICE_BYTES, dtype=np.uint8)
    starts = np.arange(0, len(data) - length, 1009)
    whole = hashing._stretch_hashes(data, starts, starts + length)
    assert (hashing.stretch_hashes(data, starts, starts + length) == whole).all()
