"""Passwords, access keys and other secrets in texts, found by column expressions.

Known forms are matched by pattern. Other keys betray themselves by randomness:
a window slides over every long token, its character counts are updated by one
character in and one out, and the token is reported when the entropy of
some window is above what its character class allows for ordinary tokens.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estela.sources.tables import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "entropy")
BLOCK = 512

WINDOW = 20
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"

# Least window entropy, in bits per character, by the class of the whole token and
# its length from each of LENGTHS on. Of truly random tokens, under 1 % stay below.
LENGTHS = (20, 24, 32, 40)
CLASSES = (
    (r"^[0-9]+$", (2.42, 2.57, 2.72, 2.82)),
    (r"^[0-9A-Fa-f]+$", (2.82, 2.96, 3.14, 3.2)),
    (r"^[0-9a-z_=/-]+$", (3.34, 3.48, 3.62, 3.7)),
    (r"^[0-9A-Z_=/-]+$", (3.34, 3.48, 3.62, 3.7)),
    (r".", (3.58, 3.68, 3.8, 3.8)),
)

# A small letter alone between capitals: common in random letters, rare in joined words.
MIXED = r"[A-Z][a-z][A-Z]"

# Tokens that look random but are no secrets: words and numbers apart from each other, as in
# paths and dates, UUIDs, and words with a number at the end.
ALLOWED = (
    rf"^(?!.*({MIXED}|[0-9][A-Za-z]|[A-Za-z][0-9]))",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    rf"^(?!.*{MIXED})[A-Za-z/_=-]*[0-9]{{0,4}}$",
)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What ``combine`` makes of zero and an array's whole numbers up to each of them.

    Arrays cannot be extended in place, so totals are built for blocks of
    ``BLOCK`` numbers, and each block is then moved by the total before it.
    """

    def totals(items: Column) -> Column:
        longer = lambda done, item: F.concat(done, F.array(combine(F.element_at(done, -1), item)))
        return F.aggregate(items, F.array(F.lit(0)), longer)

    def joined(blocks: Column) -> Column:
        before = totals(F.transform(blocks, lambda block: F.element_at(block, -1)))
        moved = lambda block, total: F.transform(F.slice(block, 2, BLOCK), lambda item: combine(total, item))
        return F.flatten(F.zip_with(blocks, F.slice(before, F.lit(1), F.size(blocks)), moved))

    def in_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items), F.lit(BLOCK))
        blocks = F.transform(starts, lambda start: totals(F.slice(items, start, F.lit(BLOCK))))
        return F.when(F.size(items) > 0, _bound(blocks, joined)).otherwise(F.array().cast("array<int>"))

    return _bound(values, in_blocks)


def _located(text: Column, found: Column, pattern: str) -> Column:
    """``(start, end, match)`` of each match in code points, from the texts between the matches."""
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    lengths = F.zip_with(found, between, lambda match, gap: F.char_length(gap) + F.char_length(match))

    def span(match: Column, end: Column) -> Column:
        return F.struct((end - F.char_length(match)).alias("start"), end.alias("end"), match.alias("match"))

    nothing = F.array().cast("array<struct<start: int, end: int, match: string>>")
    return F.when(F.size(found) > 0, F.zip_with(found, running(lengths, add), span)).otherwise(nothing)


def _apart(tokens: Column, known: Column) -> Column:
    """The tokens that no known span overlaps, found in one walk over both in order of their starts.

    Tokens do not overlap each other. So a span that starts inside a token comes
    right after it, and one that starts before it ends behind the token's start.
    """
    item = lambda s, match: F.struct(s["start"].alias("start"), match.alias("match"), s["end"].alias("end"))
    of_known = F.transform(known, lambda s: item(s, F.lit(None).cast("string")))
    in_order = F.array_sort(F.concat(of_known, F.transform(tokens, lambda t: item(t, t["match"]))))

    def free(items: Column) -> Column:
        reached = running(F.transform(items, lambda s: F.when(s["match"].isNull(), s["end"]).otherwise(0)), F.greatest)

        def marked(ends: Column) -> Column:
            def token(s: Column, i: Column) -> Column:
                after = F.get(items, i + 1)
                inside = F.coalesce(after["match"].isNull() & (after["start"] < s["end"]), F.lit(False))
                return F.when(s["match"].isNotNull() & (F.get(ends, i) <= s["start"]) & ~inside, s)

            return F.array_compact(F.transform(items, token))

        return _bound(reached, marked)

    return F.when((F.size(tokens) > 0) & (F.size(known) > 0), _bound(in_order, free)).otherwise(
        F.transform(tokens, lambda t: item(t, t["match"]))
    )


def window_entropy(token: Column) -> Column:
    """The highest Shannon entropy of any ``WINDOW`` characters in a row of a token.

    The state holds a count per character and the sum of ``n * log2(n)`` over
    them; a step adds one character and drops the one that leaves the window.
    """
    weights = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)])
    kind = "struct<counts: array<int>, total: double, best: double>"
    size = len(ALPHABET)
    start = F.struct(F.array_repeat(F.lit(0), size), F.lit(0.0), F.lit(0.0)).cast(kind)

    def changed(state: Column, char: Column, by: int) -> Column:
        at = F.instr(F.lit(ALPHABET), char)
        count = F.get(state["counts"], at - 1)
        counts = F.concat(
            F.slice(state["counts"], F.lit(1), at - 1), F.array(count + by), F.slice(state["counts"], at + 1, F.lit(size))
        )
        total = state["total"] + F.get(weights, count + by) - F.get(weights, count)
        return F.struct(counts, total, state["best"]).cast(kind)

    def highest(chars: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            moved = changed(state, F.get(chars, i - 1), 1)
            full = F.when(i > WINDOW, changed(moved, F.get(chars, i - 1 - WINDOW), -1)).otherwise(moved)
            entropy = F.when(i >= WINDOW, math.log2(WINDOW) - full["total"] / WINDOW).otherwise(0.0)
            return F.struct(full["counts"], full["total"], F.greatest(full["best"], entropy)).cast(kind)

        return F.aggregate(F.sequence(F.lit(1), F.size(chars)), start, step)["best"]

    return _bound(F.split(token, ""), highest)


def is_random(token: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Whether a token is too random for its character class and not on the allow-list."""
    limit = F.lit(None).cast("double")
    step = F.lit(0)
    for length in LENGTHS[1:]:
        step = step + (F.char_length(token) >= length).cast("int")
    for pattern, bits in reversed(CLASSES):
        limit = F.when(token.rlike(pattern), F.get(F.array(*map(F.lit, bits)), step)).otherwise(limit)
    suppressed = F.lit(False)
    for pattern in allowed:
        suppressed = suppressed | token.rlike(pattern)
    return F.when(suppressed, F.lit(False)).otherwise(window_entropy(token) >= limit)


def with_secrets(
    docs: DataFrame, text_col: str = "text", allowed: tuple[str, ...] = ALLOWED, name: str = "secrets"
) -> DataFrame:
    """``docs`` with a column ``name``: spans ``(start, kind, end)`` in order, in code points.

    ``kind`` is a position in ``KINDS``. Tokens on the allow-list (patterns) are
    not reported for entropy; known forms always are. A null text counts as
    empty. A column called ``name`` in ``docs`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    patterns = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "entropy": TOKEN}
    columns = [F.col(f"`{column}`") for column in docs.columns if column != name]
    rows = docs.select(F.struct(*columns).alias("row"), text.alias("text"))
    rows = rows.select("*", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(k) for k, p in patterns.items()])
    possible = F.exists("entropy", lambda t: t.rlike(f"[0-9]|{MIXED}"))
    rows = rows.withColumn("entropy", F.when(possible, F.col("entropy")).otherwise(F.array()))
    rows = rows.select("row", *[_located(F.col("text"), F.col(k), p).alias(k) for k, p in patterns.items()])
    value = lambda span: F.regexp_extract(span["match"], ASSIGN, 2)
    kept = {
        "assign": F.filter("assign", lambda s: F.char_length(value(s)) >= 6),
        "access": F.filter("access", lambda s: F.char_length(s["match"]) >= 20),
        "hex": F.col("hex"),
    }
    rows = rows.select("row", "entropy", *[column.alias(kind) for kind, column in kept.items()])

    def labelled(kind: str, spans: Column) -> Column:
        number = F.lit(KINDS.index(kind)).alias("kind")
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), number, s["end"].alias("end")))

    rows = rows.select("row", "entropy", F.concat(*[labelled(kind, F.col(kind)) for kind in kept]).alias("known"))
    rows = rows.select("row", "known", _apart(F.col("entropy"), F.col("known")).alias("entropy"))
    random = F.filter("entropy", lambda token: is_random(token["match"], allowed))
    found = F.array_sort(F.concat("known", labelled("entropy", random)))
    return rows.select("row.*", found.alias(name))


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its text replaced by ``mark``; overlapping spans become one.

    Rows without secrets, null texts included, are unchanged.
    """
    spans = "_secret_spans"
    text = F.col(text_col)

    def cut(blocks: Column, start: Column, end: Column) -> Column:
        first, last = F.floor(start / BLOCK).cast("int"), F.floor(end / BLOCK).cast("int")
        near = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
        return F.substring(near, start - first * BLOCK + 1, end - start)

    def without(blocks: Column, ends: Column) -> Column:
        def part(span: Column, i: Column) -> Column:
            reached = F.when(i > 0, F.get(ends, i - 1)).otherwise(0)
            return F.when(span["start"] >= reached, F.concat(cut(blocks, reached, span["start"]), F.lit(mark))).otherwise("")

        rest = cut(blocks, F.element_at(ends, -1), F.char_length(text))
        return F.concat(F.array_join(F.transform(spans, part), ""), rest)

    # The text in blocks, since a part of one long string is found by reading all before it.
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    ends = running(F.col(spans)["end"], F.greatest)
    redacted = _bound(blocks, lambda b: _bound(ends, lambda e: without(b, e)))
    redacted = F.when(F.size(spans) > 0, redacted).otherwise(text)
    columns = [redacted.alias(text_col) if name == text_col else F.col(f"`{name}`") for name in docs.columns]
    return with_secrets(docs, text_col, name=spans).select(*columns)


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document holds secrets, with counts of the known forms."""
    rows = with_secrets(read_table(spark, tables, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    known = F.filter("secrets", lambda s: s["kind"] < KINDS.index("entropy"))
    return rows.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(span_text(known).cast("binary"), 256).alias("base_sha256"),
        span_text(F.col("secrets")).alias("spans"),
    )
