"""Spelling variants of words, found through pivotal grams.

A gram is two neighbouring characters. A word's *prefix* is its three rarest grams, its *pivots* are two of them
that share no character. One edit (a character put in, left out or changed) breaks at most one pivot. The other one
is in the prefix of the word that the edit leads to, if the order of grams puts that word's prefix last; else the
roles are swapped. So every pair of words one edit apart meets when pivots are looked up among prefixes.

The place of a pivot narrows the search: an edit behind the first pivot leaves everything up to that pivot as it
is, and an edit before that leaves everything from the second pivot on. Grams are looked up with that side of
their word, and with the word's length, which an edit changes by one at most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.text_arrays import HASH_BASE, letter_runs, mixed, text_slices

COUNTED = 1 << 19
PREFIX = 3
PAIRS = 1 << 19
CODES = 256  # words hold characters up to U+00FF only


def word_counts(documents: DataFrame, min_length: int = 7) -> DataFrame:
    """(word, n) of the words of ``min_length`` characters or more in all texts, with their occurrences.

    A word is a maximal run of ASCII letters and of the letters from U+00C0 to U+00FF; only ASCII ones are
    lower-cased.
    """

    def run(batches):
        def merged(parts):
            table = pa.Table.from_batches(parts).group_by("word").aggregate([("n", "sum")])
            return table.rename_columns(["word", "n"]).combine_chunks().to_batches()

        held, size = [], 0
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                starts, ends, inside, _ = letter_runs(data, offsets)
                letters = np.concatenate([[0], np.cumsum(inside & ((data & 0xC0) != 0x80))])
                long = letters[ends] - letters[starts] >= min_length
                counted = pc.value_counts(span_strings(data, starts[long], ends[long]))
                held.append(pa.RecordBatch.from_arrays(
                    [counted.field(0).cast(pa.string()), counted.field(1)], names=["word", "n"]))
                size += len(counted)
                if size > COUNTED:
                    held = merged(held)
                    size = sum(map(len, held))
                    if size > COUNTED // 2:
                        yield from held
                        held, size = [], 0
        if held:
            yield from merged(held)

    texts = documents.select(F.col("text").cast("string")).where("text is not null")
    return texts.mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def span_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings of byte spans that follow each other, with ASCII letters in lower case."""
    edges = np.zeros(data.size + 1, np.int8)
    edges[starts] = 1
    edges[ends] -= 1
    kept = data[np.cumsum(edges[:-1], dtype=np.int8).astype(bool)]
    kept = kept + np.uint8(32) * ((kept >= 65) & (kept <= 90))
    places = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), starts.size, [None, pa.py_buffer(places), pa.py_buffer(kept)])


def letters_by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length among the words: which words have it, and their characters' codes, a row for each word."""
    words = words.cast(pa.large_string())
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    heads = (data & 0xC0) != 0x80
    codes = np.where(data == 0xC3, np.append(data[1:], np.uint8(0)) + np.uint8(0x40), data)[heads]
    places = np.concatenate([[0], np.cumsum(heads)])[offsets - offsets[0]]
    lengths = np.diff(places)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, codes[places[rows][:, None] + np.arange(length)]


def grams_of(letters: np.ndarray) -> np.ndarray:
    return letters[:, :-1].astype(np.int64) * CODES + letters[:, 1:]


def gram_counts(words: DataFrame) -> np.ndarray:
    """How often each gram stands in the words; the alphabet bounds the size of the result."""

    def run(batches):
        found = np.zeros(CODES * CODES, np.int64)
        for batch in batches:
            for _, letters in letters_by_length(batch.column(0)):
                found += np.bincount(grams_of(letters).ravel(), minlength=found.size)
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], names=["gram", "n"])

    rows = words.select("word").mapInArrow(run, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n")).collect()
    counts = np.zeros(CODES * CODES, np.int64)
    for gram, n in rows:
        counts[gram] = n
    return counts


def prefix_and_pivots(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which grams of each word are its prefix, and the places of its first and second pivot.

    All places of a gram that belongs to the prefix are part of it. The pivots are the rarest pair without a common
    character: going through the prefix from left to right, each gram joins the rarest one that ended before it.
    """
    rank = counts[grams] * CODES * CODES + grams
    prefix = rank <= np.partition(rank, PREFIX - 1, axis=1)[:, PREFIX - 1:PREFIX]
    cost = np.where(prefix, counts[grams].astype(float), math.inf)
    rows = np.arange(len(grams))
    best, first, second = np.full(len(grams), math.inf), np.zeros(len(grams), int), np.zeros(len(grams), int)
    rarest = np.zeros(len(grams), int)  # of the grams that ended before the present one
    for place in range(2, grams.shape[1]):
        rarest = np.where(cost[:, place - 2] < cost[rows, rarest], place - 2, rarest)
        total = cost[rows, rarest] + cost[:, place]
        better = total < best
        best = np.where(better, total, best)
        first, second = np.where(better, rarest, first), np.where(better, place, second)
    return prefix, first, second


def running_hashes(letters: np.ndarray) -> np.ndarray:
    """Hashes of each word's beginnings, by length from 1 on."""
    found = np.zeros(letters.shape, np.uint64)
    state = np.zeros(len(letters), np.uint64)
    for place in range(letters.shape[1]):
        state = mixed((state + letters[:, place] + np.uint64(1)) * HASH_BASE)
        found[:, place] = state
    return found


def letter_bits(letters: np.ndarray) -> np.ndarray:
    """Two bits for each kind of letter, its count modulo four in Gray code: one letter more or less flips one bit."""
    bits = np.zeros(len(letters), np.uint64)
    for place in range(letters.shape[1]):
        at = (letters[:, place] % np.uint8(32)).astype(np.uint64) * np.uint64(2)
        two = (bits >> at) & np.uint64(3)
        bits ^= np.where((two == 0) | (two == 3), np.uint64(1), np.uint64(2)) << at
    return bits


def gram_index(words: DataFrame, counts: np.ndarray) -> DataFrame:
    """(side, length, pivot, letters, word, n): each word's entries, two for each gram of its prefix.

    ``side`` is a hash of the word from its start through the gram, or from the gram to its end. ``pivot`` marks the
    entries by which the word also looks for others.
    """

    def run(batches):
        for batch in batches:
            for rows, letters in letters_by_length(batch.column(0)):
                length = letters.shape[1]
                prefix, first, second = prefix_and_pivots(grams_of(letters), counts)
                word, place = np.nonzero(prefix)
                sides = np.concatenate([running_hashes(letters)[word, place + 1],
                                        ~running_hashes(letters[:, ::-1])[word, length - place - 1]])
                pivot = np.concatenate([place == first[word], place == second[word]])
                word = np.tile(word, 2)
                taken = batch.take(pa.array(rows[word]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sides.view(np.int64)), pa.array(np.full(word.size, length, np.int32)), pa.array(pivot),
                     pa.array(letter_bits(letters)[word].view(np.int64)), *taken.columns],
                    names=["side", "length", "pivot", "letters", "word", "n"])

    columns = "side bigint, length int, pivot boolean, letters bigint, word string, n bigint"
    return words.select("word", "n").mapInArrow(run, columns)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of an index sorted by side and length whose letters differ by one edit at most."""

    def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        side, length, letters = (table.column(x).to_numpy() for x in ("side", "length", "letters"))
        letters = letters.view(np.uint64)
        new = (np.diff(side, prepend=side[:1]) != 0) | (np.diff(length, prepend=length[:1]) != 0)
        new[:1] = True
        heads = np.flatnonzero(new)  # of the lists, each with one side and length
        ends = np.append(heads[1:], side.size)
        asking = np.flatnonzero(table.column("pivot").to_numpy())
        own = np.searchsorted(heads, asking, "right") - 1
        for shift in (-1, 0, 1):
            other = np.clip(own + shift, 0, heads.size - 1)
            fits = (side[heads[other]] == side[asking]) & (length[heads[other]] == length[asking] + shift)
            asks, start = asking[fits], heads[other[fits]]
            count = ends[other[fits]] - start
            total = np.concatenate([[0], np.cumsum(count)])
            at = 0
            while at < asks.size:
                until = max(at + 1, int(np.searchsorted(total, total[at] + PAIRS, "right")) - 1)
                a = np.repeat(asks[at:until], count[at:until])
                b = np.arange(a.size) + np.repeat(start[at:until] - total[at:until] + total[at], count[at:until])
                near = np.flatnonzero(np.bitwise_count(letters[a] ^ letters[b]) <= 2)
                near = near[a[near] != b[near]]
                left, right = table.take(pa.array(a[near])), table.take(pa.array(b[near]))
                yield from pa.table([left["word"], left["n"], right["word"], right["n"]],
                                    names=["word", "n", "near", "near_n"]).to_batches()
                at = until

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        side = table.column("side").to_numpy()
        cut = int(np.searchsorted(side, side[-1])) if side.size else 0
        held = table.slice(cut)
        if cut:
            yield from pairs(table.slice(0, cut).combine_chunks())
    if held is not None:
        yield from pairs(held.combine_chunks())


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every two of the distinct ``words`` (word, n) one edit apart, in both orders.

    Words have four characters at least, none beyond U+00FF.
    """
    index = gram_index(words, gram_counts(words)).repartition("side").sortWithinPartitions("side", "length")
    pairs = index.mapInArrow(_candidates, "word string, n bigint, near string, near_n bigint")
    both = F.array(F.struct("word", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.where(F.levenshtein("word", "near", 1) == 1).select(F.inline(both)).distinct()


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each of the distinct ``words`` (word, n).

    ``n_near`` counts the words one edit apart. The most frequent of them (of equal ones the first in code-point
    order) is the word's ``form`` if it is at least ``ratio`` times as frequent, else the form is null. ``root`` is
    where the forms lead: the last of the word's form, that one's form and so on, or the word itself.
    """
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    known = words.join(best, "word", "left")
    usual = -F.col("best.minus_n") >= ratio * F.col("n")
    found = known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                         F.when(usual, F.col("best.near")).alias("form"),
                         F.when(usual, -F.col("best.minus_n")).alias("form_n")).checkpoint()
    # Each step is ``ratio`` times as frequent, and every join doubles the steps taken.
    most = found.agg(F.max("form_n")).first()[0] or 1
    steps = max(1, math.ceil(math.log(most, ratio)))
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
