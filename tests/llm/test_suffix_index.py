import random

import numpy as np
import pytest

from estela.llm import suffix_index
from estela.llm.suffix_index import SuffixLevels, drop_earlier_strings, requested_windows, text_spans


def brute_force(rows, length):
    """Kept bytes and removed ranges of every row, by looking each window up in all earlier documents."""
    lowest = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            window = data[i : i + length]
            lowest[window] = min(lowest.get(window, 10**18), 10**17 if doc is None else doc)
    result = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if lowest[data[i : i + length]] < (10**17 if doc is None else doc):
                gone[i : i + length] = [True] * length
        spans, i = [], 0
        while i < len(data):
            j = i
            while j < len(data) and gone[j]:
                j += 1
            if j > i:
                spans.append((i, j))
            i = max(j, i + 1)
        result.append((doc, len(data), bytes(b for b, g in zip(data, gone, strict=True) if not g), spans))
    return sorted(result, key=repr)


@pytest.mark.parametrize(("batches", "batch_bytes"), [(2, 1), (9, 1), (9, 1 << 22)])
def test_equals_looking_up_every_window(spark, batches, batch_bytes):
    rng = random.Random(batches)
    words = ["á" + "".join(rng.choices("abcdeé", k=rng.randrange(1, 7))) for _ in range(60)]
    passages = [" ".join(rng.choices(words, k=n)) for n in (9, 12, 14, 30, 60)]
    rows = []
    for doc in rng.sample(range(500), 45):
        text = " ".join(rng.choices(words, k=rng.randrange(40)))
        for passage in rng.sample(passages, rng.randrange(3)):
            cut = rng.randrange(8)
            text += passage[cut : len(passage) - rng.randrange(8)] + rng.choice(["", "x", " y "]) + " ".join(rng.choices(words, k=5))
        rows.append((doc, text))
    rows += [(900, "wh " * 400), (901, "wh " * 300 + "a"), (7000, None), (7001, ""), (None, passages[4]), rows[0], rows[3]]
    rows += [(rows[5][0], passages[3]), (902, passages[4]), (903, passages[4]), (904, "z" * 49), (905, "z" * 49), (906, "z" * 51), (907, "z" * 50)]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, version int, id string")
    got = [
        (r.doc_id, r.n_bytes, bytes(r.kept), [tuple(s) for s in r.spans])
        for r in drop_earlier_strings(frame.repartition(batches), batch_bytes=batch_bytes).collect()
    ]
    assert sorted(got, key=repr) == brute_force(rows, 50)


def test_no_documents(spark):
    assert drop_earlier_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def indexed(texts, length=50):
    """Entries found in earlier texts, and the index, after all spans of the texts went in."""
    index, numbers = SuffixLevels(), np.arange(len(texts))
    return [index.add(entries) for entries in text_spans(texts, numbers, numbers, length)], index


def test_common_phrases_leave_nothing_to_take_apart():
    rng = random.Random(4)
    # Made up for the test: letters at random around phrases that are too short to be removed.
    phrases = ["".join(rng.choices("abcdefgh ", k=24)) for _ in range(5)]
    texts = ["".join("".join(rng.choices("abcdefgh ", k=40)) + rng.choice(phrases) for _ in range(50)).encode() for _ in range(40)]
    found, index = indexed(texts)
    assert sum(map(len, found)) == len(index.unsettled()) == 0


@pytest.mark.parametrize("block", [64, 1000, 1 << 17])
def test_repetitive_texts_in_blocks_of_any_size(monkeypatch, block):
    monkeypatch.setattr(suffix_index, "BLOCK_WINDOWS", block)
    rng = random.Random(block)
    for _ in range(30):
        pieces = ["".join(rng.choices("abc", k=rng.choice([1, 2, 3, 20, 40, 70]))) * rng.choice([1, 1, 4, 90]) for _ in range(6)]
        texts = ["".join(rng.choices(pieces, k=rng.randrange(5))).encode() for _ in range(12)]
        found, index = indexed(texts)
        unsettled, numbers = index.unsettled(), np.arange(len(texts))
        wanted = [[unsettled[name][unsettled["doc"] == n] for n in numbers] for name in ("start", "windows")]
        windows = SuffixLevels()
        found += [windows.add(entries) for entries in requested_windows(texts, numbers, numbers, *wanted, 50)]
        gone = [bytearray(len(text)) for text in texts]
        for entry in np.concatenate(found):
            size = int(entry["windows"]) + 49
            gone[entry["doc"]][entry["start"] : entry["start"] + size] = b"\1" * size
        kept = [bytes(b for b, g in zip(text, marks, strict=True) if not g) for text, marks in zip(texts, gone, strict=True)]
        expected = {doc: rest for doc, _, rest, _ in brute_force(list(enumerate(t.decode() for t in texts)), 50)}
        assert kept == [expected[n] for n in numbers]
