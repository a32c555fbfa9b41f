import random
import re
from collections import Counter, defaultdict

import pytest

from estela.llm import divergence
from estela.llm.divergence import source_divergence


def plain_divergence(rows, min_docs, top):
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        groups[lang].add(source)
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        share = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            found = {
                "pair": [(sum(abs(share[s][t] - share[o][t]) for t in kept), o) for o in sources - {s}],
                "term": [(share[s][t] - usual[t], t) for t in kept if counts[lang, s][t] and share[s][t] > usual[t]],
            }
            for part, items in found.items():
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                for rank, (value, item) in enumerate(items[: top if part == "term" else None], 1):
                    out.add((lang, s, part, item, value, rank))
    return out


def made_up_rows():
    rng = random.Random(5)
    words = ["Tee", "tee", "ÉÉ", "zug", "a1b", "x-ray", "it's", "字", "字串", "\x7f", "ﬀ", "NBSP\xa0x"]
    rows = []
    for i in range(400):
        source = rng.choice(["s1", "s1", "s1", "s2", "s3", None])
        lang = rng.choice(["en", "en", "de", None])
        rows.append((" ".join(rng.choices(words + [f"w{i % 7}"], k=rng.randint(0, 12))), lang, source))
    rows += [(None, "en", "silent"), ("123", "lonely", "only"), ("rare", "few", "a"), ("", "few", "b"), (None, None, None)]
    return rows


@pytest.mark.parametrize("block", [4096, 2])
def test_audit_equals_plain_python(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, term int, entries string")
    got = source_divergence(docs, min_docs=20, top_terms=4).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_divergence(rows, 20, 4)


def test_spilled_stripes_add_up(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(divergence, "MAX_TERMS", 50)
    monkeypatch.setattr(divergence, "SEGMENT_BYTES", 16)
    monkeypatch.setattr(divergence, "PASS_BYTES", 200)
    rng = random.Random(6)
    texts = [" ".join("t" * rng.randint(1, 40) + rng.choice("abc") for _ in range(rng.choice([3, 500]))) for _ in range(30)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 30, "source": [f"s{i % 3}" for i in range(30)], "text": texts})
    docs, counts, stripes = Counter(), Counter(), 0
    for part in divergence._fold(iter([batch])):
        for row in part.to_pylist():
            stripes += 1
            for entry in row["entries"]:
                docs[row["term"], entry["source"]] += entry["docs"]
                counts[row["term"], entry["source"]] += entry["count"]
    assert counts == Counter((t, f"s{i % 3}") for i, text in enumerate(texts) for t in text.split())
    assert docs == Counter((t, f"s{i % 3}") for i, text in enumerate(texts) for t in set(text.split()))
    assert stripes > len({t for t, _ in counts})


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
