import time

import numpy as np
from pyspark.sql import functions as F

from estela.llm.contamination import contaminated
from estela.llm.quality import fit_rules, learn_quality, score_quality, with_statistics
from estela.llm.repeated_text import drop_repeated_passages, text_units, unit_runs

# All sentences here are made up for the test.
ITEM = "red foxes jump over seven lazy dogs while nine quiet owls watch from an old barn roof tonight"
PARTS = ITEM.split()
PASSAGE = (
    "Every spring the river rises slowly above the old stone bridge near town. Nobody minds. "
    "Children then float paper boats along the flooded market street until dusk arrives."
)


def docs(spark, texts, ids=None):
    rows = [(i, t, 0.5, "x") for i, t in zip(ids or range(len(texts)), texts, strict=True)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, id string")


def test_contamination_survives_reordering(spark):
    reordered = " ".join(PARTS[9:] + ["and", "then"] + PARTS[:9]).upper() + "!"
    texts = [f"Before. {ITEM}. After.", reordered, " ".join(PARTS[:7]), "nothing shared here", None, "", reordered]
    bench = spark.createDataFrame(
        [(7, ITEM, 1), (7, ITEM, 2), (8, None, 1), (9, "", 1), (10, "nothing shared", 1)], "item_id int, text string, doc_id int"
    )
    found = {(r.doc_id, r.item_id): (r.coverage, r.n_tiles) for r in contaminated(docs(spark, texts), bench).collect()}
    assert found == {(0, 7): (1.0, 1), (1, 7): (1.0, 2), (3, 10): (1.0, 1), (6, 7): (1.0, 2)}
    assert contaminated(docs(spark, []), bench).count() == 0
    assert contaminated(docs(spark, texts), bench.limit(0)).count() == 0


def test_tiles_match_a_plain_search():
    import random

    from estela.llm.contamination import tile

    def plain(a, b, least):
        """Greedy string tiling by trying every pair of positions."""
        used_a, used_b, total = set(), set(), 0
        while True:
            best = (0, 0, 0)
            for i in range(len(a)):
                for j in range(len(b)):
                    n = 0
                    while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] and i + n not in used_a and j + n not in used_b:
                        n += 1
                    best = max(best, (n, -i, -j))
            if best[0] < least:
                return total
            used_a.update(range(-best[1], -best[1] + best[0]))
            used_b.update(range(-best[2], -best[2] + best[0]))
            total += best[0]

    rng = random.Random(3)
    for _ in range(150):
        a, b = [rng.randrange(3) for _ in range(12)], [rng.randrange(3) for _ in range(20)]
        places = np.array([j for j in range(19) if any(a[i : i + 2] == b[j : j + 2] for i in range(11))], int)
        tiles = tile(np.array(a, np.uint64), np.array(b, np.uint64), places, 2)
        assert sum(n for *_, n in tiles) == plain(a, b, 2)
        assert all(a[i : i + n] == b[j : j + n] for i, j, n in tiles)


def test_repeated_passage_goes_from_later_documents(spark):
    texts = [
        f"First text opens with words of its own here today. {PASSAGE}",
        f"{PASSAGE}\nThis closing line belongs to the second text and nobody else.",
        f"Third one has this unique beginning sentence, long enough to stand. {PASSAGE.upper()}",
        "Short line.\nShort line.",
        "Short line.",
        None,
        "",
        "word " * 50_000,
    ]
    got = {r.doc_id: r for r in drop_repeated_passages(docs(spark, texts)).collect()}
    assert got[0].text == texts[0] and got[0].n_spans == 0
    assert got[1].text == "This closing line belongs to the second text and nobody else."
    assert got[2].text == "Third one has this unique beginning sentence, long enough to stand."
    for i in (3, 4, 6, 7):
        assert got[i].text == texts[i] and got[i].n_removed == 0
    assert got[5].text == ""
    for i in (1, 2):
        (span,) = got[i].spans
        assert got[i].text == texts[i][: span.start] + texts[i][span.end :]
        assert got[i].n_removed == span.end - span.start


def test_passage_of_short_sentences_goes_whatever_surrounds_it(spark):
    passage = "Rain fell. The boats came in. Nobody spoke.\n\nLamps were lit. Doors stayed shut. Then it cleared. All was well."
    texts = [
        f"An opening sentence that only the first text has, as far as known. {passage} He left.",
        f"Quite another beginning stands here, in the second of these texts. {passage} She stayed.",
        f"{passage}\nIt ends.",
        # Each of these sentences stands above, but never next to the others.
        "He left. Lamps were lit. She stayed. Rain fell. It ends. All was well. Nobody spoke. Doors stayed shut. He left.",
        "Over and out. " * 20,
    ]
    got = [r.text for r in drop_repeated_passages(docs(spark, texts)).orderBy("doc_id").collect()]
    assert got[0] == texts[0] and got[3] == texts[3]
    assert got[1] == "Quite another beginning stands here, in the second of these texts. She stayed."
    assert got[2] == "It ends."
    assert got[4].split() == ("Over and out. " * 3).split()


def test_runs_cover_every_passage_of_enough_words():
    import random

    rng = random.Random(5)
    for _ in range(200):
        text = " ".join("w " * rng.randrange(12) + f"w{i}." for i in range(12))
        units = text_units(text)
        runs = [(first, stop) for first, stop, _ in unit_runs(units)]
        assert len(set(runs)) == len(runs)
        for a in range(len(units)):
            for b in range(a + 1, len(units) + 1):
                if sum(len(words) for *_, words in units[a:b]) >= 8:
                    assert {i for x, y in runs if a <= x and y <= b for i in range(x, y)} == set(range(a, b))


def test_identical_rows_and_null_ids_keep_their_text(spark):
    rows = docs(spark, [PASSAGE, PASSAGE, PASSAGE], ids=[4, 4, None])
    got = sorted((r.doc_id is None, len(r.text)) for r in drop_repeated_passages(rows).collect())
    assert got == [(False, 0), (False, 0), (True, len(PASSAGE))]
    assert drop_repeated_passages(rows.limit(0)).count() == 0


def test_quality_rules_separate_noise(spark):
    good = [f"Plain sentence number {i} about rivers, boats and weather near the coast." for i in range(60)]
    bad = [f"BUY!! NOW!! ### {i} $$$ %%% CLICK!! ***" for i in range(60)]
    texts = docs(spark, [*good, *bad, None, ""])
    labels = texts.where("doc_id < 120 and doc_id % 3 > 0").select(
        "doc_id", (F.col("doc_id") < 60).cast("int").alias("quality"), F.lit("x").alias("text")
    )
    odd = labels.union(labels.limit(5)).union(spark.createDataFrame([(None, 1, "x"), (3, None, "x")], labels.schema))
    scores = {r.doc_id: r.score for r in score_quality(texts, learn_quality(texts, odd)).collect()}
    held_out = range(0, 120, 3)
    assert all((scores[i] >= 0.5) == (i < 60) for i in held_out)
    assert 0 <= scores[120] == scores[121] <= 1


def test_quality_without_both_classes_is_constant(spark):
    rows = with_statistics(docs(spark, ["a b", "c d"])).withColumn("label", F.lit(1))
    assert fit_rules(rows).intercept > 0 and not fit_rules(rows).weights
    assert fit_rules(rows.limit(0)).intercept == 0


def test_short_repeats_stay_and_are_listed(spark):
    notice = "All rights to this text are reserved by nobody."
    texts = [f"The first text says this.\n{notice}", f"{notice}\nThe second one ends with another line.", "Nothing here is found elsewhere at all."]
    got = [(r.text, r.n_removed, [tuple(s) for s in r.short_spans]) for r in drop_repeated_passages(docs(spark, texts)).orderBy("doc_id").collect()]
    assert got == [(texts[0], 0, []), (texts[1], 0, [(0, len(notice) + 1)]), (texts[2], 0, [])]


def test_repetitive_texts_are_tiled_quickly():
    from estela.llm.contamination import BenchmarkIndex

    index = BenchmarkIndex([(1, "echo " * 200), (2, "echo " * 199 + "end")], 5)
    began = time.monotonic()
    found = {item: (share, tiles) for _, item, share, tiles, _ in index.matches(["echo " * 100_000])}
    assert found == {1: (1.0, 1), 2: (0.995, 1)}
    assert time.monotonic() - began < 20
