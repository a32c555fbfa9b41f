import random
import re

import pytest

from estela.llm.components import connected_components
from estela.llm.similarity import COUNTER_BITS, similar_groups


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def brute_force(texts, words, percent):
    sets = {}
    for i, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[j : j + words]) for j in range(max(1, len(found) - words + 1))} if found else set()
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[b]
    ]
    component = roots(sets, links)
    return {i: (len(sets[i]), component[i]) for i in texts}


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_groups_equal_comparing_all_pairs(spark, words, percent):
    rng = random.Random(words)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for size in (3, 12, 40, 90, 90):
        original = rng.choices(vocabulary, k=size)
        for edits in (0, 0, 1, 1, 1, 2, 2, 3, 4, 5, 6, 8):
            copy = list(original)
            for _ in range(edits):
                copy[rng.randrange(size)] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [t.upper() for t in texts[:3]] + ["É x y z", "é x y z", "a b c", None, "", " \n", "one", "ONE", "long " * 30_000]
    ids = rng.sample(range(1000), len(texts))
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, size int, id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(rows, words=words, percent=percent).collect()}
    assert got == brute_force(dict(zip(ids, texts, strict=True)), words, percent)


def test_dense_group_of_copies_of_copies(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = [rng.choices(vocabulary, k=60)]
    while len(texts) < 220:
        copy = list(rng.choice(texts[-40:] + texts[:3]))
        for _ in range(rng.randrange(1, 4)):
            copy[rng.randrange(60)] = rng.choice(vocabulary)
        texts.append(copy)
    ids = rng.sample(range(1000), len(texts))
    numbered = {i: " ".join(t) for i, t in zip(ids, texts, strict=True)}
    rows = spark.createDataFrame(list(numbered.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(rows, words=3, percent=80).collect()}
    assert got == brute_force(numbered, 3, 80)


def test_empty_table_and_repeated_rows(spark):
    rows = spark.createDataFrame([(5, "a b c d e f")] * 3 + [(2, "a b c d e F"), (None, "a b c d e f")], "doc_id long, text string")
    got = sorted(tuple(r) for r in similar_groups(rows.fillna(9)).collect())
    assert got == [(2, 2, 2), (5, 2, 2), (5, 2, 2), (5, 2, 2), (9, 2, 2)]
    assert {r.component_id for r in similar_groups(rows).collect()} == {2}
    assert similar_groups(rows.limit(0)).count() == 0


def test_driver_gets_one_byte_for_each_counter(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e F"), (3, "g h i j k l")], "doc_id long, text string")
    frame, sizes = type(rows), []
    collect = frame.collect

    def measured(self):
        found = collect(self)
        sizes.append(sum(len(value) for row in found for value in row if isinstance(value, (bytes, bytearray))))
        return found

    monkeypatch.setattr(frame, "collect", measured)
    assert {r.doc_id: r.component_id for r in similar_groups(rows).collect()} == {1: 1, 2: 1, 3: 3}
    assert 0 < sum(sizes) <= 1 << COUNTER_BITS


def test_components_of_random_graphs(spark, tmp_path):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(60)]
    links = chain + [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(90)] + [(400, 400)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), str(tmp_path / "graph")).collect()
    nodes = {n for link in links for n in link if link[0] != link[1]}
    assert {r.node: r.component for r in got} == roots(nodes, [x for x in links if x[0] != x[1]])
    assert len(got) == len(nodes)
