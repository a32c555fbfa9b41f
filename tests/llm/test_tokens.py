import os

import pytest
from tokenizers import Tokenizer

from estela.llm.bpe import decode, encode, unpack_ids
from estela.llm.token_counts import count_tokens
from estela.llm import words

# Texts made up for the test: contractions, control and Unicode spaces, marks, special strings.
TEXTS = [
    None,
    "",
    " ",
    "  \n\n a  b \t c\n",
    "It's we'll I'D  O'Neil ''s 'sa 're",
    "Straße ÇA ΑΣ İstanbul é a̧b ñ",
    "x\x1cy\x1fz\x85q\xa0r s　t​u﻿",
    "a<|endoftext|> b <|startoftext|>c <|EndOfText|><|endoftext|><|endoftext|>",
    "12345 ٣٤ ½ ² 漢字かな🙂🙂 👩‍👩‍👧 \U0001f1e9\U0001f1ea",
    "word " * 3000 + "end",
    "a" * 3000,
    " trailing   ",
    "same",
    "same",
]


def library(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def frame(spark, texts):
    rows = [(i, t, "extra", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens int")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_codes_equal_the_library(spark, name):
    tokenizer, path = library(name), os.path.join(os.environ["TOKENIZER_DIR"], name)
    docs = frame(spark, TEXTS)
    counts = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, path).collect()}
    coded = {r.doc_id: r for r in unpack_ids(decode(encode(docs, path), path)).collect()}
    assert {r.doc_id: r.ids for r in encode(docs, path, as_array=True).collect()} == {i: r.ids for i, r in coded.items()}
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert coded[i].ids == ids, text
        assert coded[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert counts[i] == (len((text or "").encode()), len(ids)) and coded[i].n_tokens == len(ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_long_texts_are_cut_between_words(monkeypatch, name):
    monkeypatch.setattr(words, "SEGMENT_CHARS", 7)
    tokenizer = library(name)
    table = words.WordTable(words.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name)), list)
    for text in TEXTS:
        got = []
        for found, special in table.parts(text or ""):
            got += [i for word in found for i in table[word]] if special is None else [special]
        assert got == tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_a_word_is_merged_once_whatever_its_case_and_the_signs_next_to_it():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    table = words.WordTable(words.read_tokenizer(path), list)
    for text in ["Word word, (WORD) word.", "Été\tété, (ÉTÉ) word."]:
        ids = [i for found, _ in table.parts(text) for word in found for i in table[word]]
        assert ids == library("word_bpe_49k.json").encode(text, add_special_tokens=False).ids
    assert set(table) == {"word", "été", ",", "(", ")", "."}


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert count_tokens(frame(spark, []), path).count() == 0
    assert encode(frame(spark, []), path).count() == 0
