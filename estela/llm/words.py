"""Pre-token tables: what a BPE tokenizer makes of each distinct word.

A BPE tokenizer first cuts a text into words (pre-tokens) and then merges
inside each word on its own, so the result for a word never depends on its
surroundings. :class:`WordTable` therefore runs the merges once per distinct
word and looks all repetitions up. Texts are normalised and cut into words as a
whole, so that a word is one entry whatever its case and the signs next to it,
and a new one costs its merges only. A table lives as long as its Python worker
and is emptied when its entries take about ``MAX_TABLE_BYTES``, so its memory
is bounded.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import regex

MAX_TABLE_BYTES = 48_000_000
# What an entry takes besides the characters of its word.
ENTRY_BYTES = 220
SEGMENT_CHARS = 1 << 18

# The word pattern that byte-level tokenizers apply when their file names none.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Unicode White_Space; Python's own \s also takes U+001C to U+001F.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Byte-level models write every byte as a visible character: these from U+0100 on, the others as in Latin-1.
_UNSEEN = [*range(33), *range(127, 161), 173]
_BYTE_LETTERS = "".join(chr(256 + _UNSEEN.index(byte) if byte in _UNSEEN else byte) for byte in range(256))

_CUT = regex.compile(rf"(?<=[^{WHITE_SPACE}]) (?=[^{WHITE_SPACE}])")


def _portable(pattern: str) -> str:
    """The pattern with ``\\s`` and ``\\S`` spelled out as Unicode white space."""
    inside_class = pattern.replace(r"[^\s", f"[^{WHITE_SPACE}")
    return inside_class.replace(r"\S", f"[^{WHITE_SPACE}]").replace(r"\s", f"[{WHITE_SPACE}]")


def word_pattern(config: dict) -> str:
    """The word pattern of a tokenizer file; ValueError for kinds not supported."""
    pre = config.get("pre_tokenizer") or {}
    steps = pre.get("pretokenizers", [pre])
    first = steps[0]
    if config["model"]["type"] != "BPE":
        raise ValueError("only BPE tokenizers are supported")
    if first.get("type") == "ByteLevel" and first.get("use_regex", True) and not first.get("add_prefix_space"):
        return BYTE_LEVEL_PATTERN
    if first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert"):
        return first["pattern"]["Regex"]
    raise ValueError(f"unsupported pre-tokenizer: {json.dumps(pre)[:200]}")


def segments(text: str) -> Iterator[str]:
    """The text in order, cut only before single spaces between words.

    Words never span such a cut, so very long texts are handled piecewise.
    """
    start = 0
    while len(text) - start > SEGMENT_CHARS:
        cut = _CUT.search(text, start + SEGMENT_CHARS)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def _lowers_ascii(normalizer: dict | None) -> bool:
    """Whether all that a normaliser does to ASCII is to lower its case and to merge white space."""
    steps = (normalizer or {}).get("normalizers", [normalizer or {}])
    spaces = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    return {"type": "Lowercase"} in steps and all(s == spaces or s["type"] in ("NFC", "Lowercase") for s in steps)


class WordTable(dict):
    """word -> value, computed from the word's token ids when first asked for."""

    def __init__(self, source: str, value: Callable[[list[int]], object]):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        config = json.loads(source)
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Kept, as every access to these properties makes a new wrapper.
        self.normalizer, self.merge = self.tokenizer.normalizer, self.tokenizer.model.tokenize
        self.value, self.held = value, 0
        self.find = regex.compile(_portable(word_pattern(config))).findall
        # Merged white space makes no difference where words leave it out, tried on letters, digits and signs.
        tried = "".join(self.find("  a a\ta 1  1\n1 .  .\r. "))
        self.lowers_ascii = _lowers_ascii(config.get("normalizer")) and tried.split() == [tried]
        steps = config["pre_tokenizer"].get("pretokenizers", [config["pre_tokenizer"]])
        self.byte_level = any(step["type"] == "ByteLevel" for step in steps)
        self.special = {t["content"]: t["id"] for t in config.get("added_tokens", [])}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.cut_special = regex.compile("|".join(f"({regex.escape(s)})" for s in longest_first)) if self.special else None

    def __missing__(self, word: str):
        if self.byte_level:
            plain = word.isascii() and word.isalnum()
            letters = word if plain else word.encode().decode("latin-1").translate(_BYTE_LETTERS)
            ids = [token.id for token in self.merge(letters)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = found = self.value(ids)
        self.held += ENTRY_BYTES + 4 * len(word)
        return found

    def normalized(self, text: str) -> str:
        if self.lowers_ascii and text.isascii():
            return text.lower()
        return self.normalizer.normalize_str(text) if self.normalizer else text

    def parts(self, text: str) -> Iterator[tuple[list[str], int | None]]:
        """Pieces of the text in order: (words, None) or ([], id of a special token)."""
        for segment in segments(text):
            if self.held > MAX_TABLE_BYTES:
                self.clear()
                self.held = 0
            pieces = [segment]
            if self.cut_special and self.cut_special.search(segment):
                pieces = [p for p in self.cut_special.split(segment) if p]
            for piece in pieces:
                if piece in self.special:
                    yield [], self.special[piece]
                else:
                    yield self.find(self.normalized(piece)), None


_tables: dict[tuple, WordTable] = {}


def word_table(source: str, kind: str, value: Callable[[list[int]], object]) -> WordTable:
    """This worker's table of one kind for a tokenizer's JSON source."""
    key = (kind, hash(source))
    if key not in _tables:
        _tables[key] = WordTable(source, value)
    return _tables[key]


def read_tokenizer(path: str) -> str:
    """A tokenizer's JSON source, read where the job is started.

    Its size is fixed by the vocabulary (a few MB), so it travels to the
    executors as a broadcast; they need no access to the file.
    """
    with open(path, encoding="utf-8") as file:
        return file.read()
