"""Line-first cleaning of documents.

Every line with a word is judged on its own: by its punctuation, by signs of a
navigation bar and by boilerplate phrases. Lines that fail are removed; a
document that loses too much of its text that way is rejected as a whole.
Documents that are too short or repeat themselves too much are rejected before.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.text_arrays import (
    SPACES, in_repeated_windows, line_spans, map_texts, owners, per_text, repeats_earlier, span_hashes, word_spans)

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
BULLETS = np.isin(np.arange(256), list(b"|>*"))
# Phrases of page furniture, matched without regard to case.
BOILERPLATE = re.compile(
    rb"lorem ipsum|enable javascript|javascript is (?:disabled|required)|uses cookies|accept (?:all )?cookies|"
    rb"cookie policy|privacy policy|terms of (?:use|service)|all rights reserved|skip to (?:main )?content|"
    rb"sign up for our newsletter|share on (?:facebook|twitter)|click here to", re.IGNORECASE)
COLUMNS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
           "n_failed_lines bigint, lost_bytes bigint, line_bytes bigint, clean_text string")


def failing_lines(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first_word: np.ndarray,
                  last_word: np.ndarray) -> np.ndarray:
    """Which lines fail a rule. Words are given by the indexes of each line's first and one past its last."""
    if not starts.size:
        return np.zeros(0, bool)
    lines = np.column_stack([starts, ends]).ravel()
    tally = lambda kind: np.diff(np.concatenate([[0], np.cumsum(kind[data])])[lines])[::2]
    n_words, symbols = last_word - first_word, tally(SYMBOLS)
    noise = 20 * symbols > ends - starts
    navigation = (tally(BULLETS) >= 2) & (3 * tally(BULLETS) >= n_words)
    closing = data[ends - 1]
    unfinished = (n_words <= 8) & (((closing | 32) >= 97) & ((closing | 32) <= 122) | (closing >= 48) & (closing <= 57))
    boilerplate = np.zeros(starts.size, bool)
    found = [m.start() for m in BOILERPLATE.finditer(data.tobytes())]
    boilerplate[np.searchsorted(starts, found, "right") - 1] = True
    return noise | unfinished | navigation | (boilerplate & (n_words <= 40))


def clean_lines(documents: DataFrame, least_words: int = 50, most_repeated: float = 0.5,
                most_lost: float = 0.3, with_text: bool = True) -> DataFrame:
    """doc_id, counts over the whole text, ``clean_text`` without failed lines, and the verdicts, for every row.

    ``base_failed``: under ``least_words`` words, or over ``most_repeated`` of them inside repeated windows of
    three words. ``kept``: not so, and failed lines hold at most ``most_lost`` of the bytes of lines with words.
    A null text counts as empty and is rejected. ``with_text=False`` leaves ``clean_text`` null. Lines and
    words are compared by 64-bit hashes.
    """

    def measure(data: np.ndarray, offsets: np.ndarray) -> list:
        starts, ends, word_offsets = word_spans(data, offsets)
        line_starts, line_ends, line_offsets = line_spans(data, offsets)
        first, last = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
        wordy = last > first
        line_offsets = np.concatenate([[0], np.cumsum(wordy)])[line_offsets]
        line_starts, line_ends, first, last = line_starts[wordy], line_ends[wordy], first[wordy], last[wordy]
        failed = failing_lines(data, line_starts, line_ends, first, last)
        repeated = repeats_earlier(span_hashes(data, line_starts, line_ends), line_offsets)
        covered = in_repeated_windows(span_hashes(data, starts, ends), word_offsets)
        sizes = line_ends - line_starts
        sums = [np.diff(word_offsets), per_text(~SPACES[data] & ((data & 0xC0) != 0x80), offsets),
                per_text(SYMBOLS[data], offsets), per_text(repeated, line_offsets), per_text(covered, word_offsets),
                per_text(failed, line_offsets), per_text(sizes * failed, line_offsets), per_text(sizes, line_offsets)]
        return [*(x.astype(np.int64) for x in sums), texts(data, offsets, line_starts[failed], line_ends[failed], line_offsets, failed)]

    def texts(data, offsets, starts, ends, line_offsets, failed) -> pa.Array:
        if not with_text:
            return pa.nulls(offsets.size - 1, pa.string())
        edges = np.zeros(data.size + 1, np.int8)
        edges[starts], gone = 1, np.minimum(ends + 1, offsets[1:][owners(line_offsets)[failed]])
        np.add.at(edges, gone, -1)
        kept = np.cumsum(edges[:-1]) == 0
        places = np.concatenate([[0], np.cumsum(kept)])[offsets].astype(np.int32)
        return pa.Array.from_buffers(pa.string(), offsets.size - 1, [None, pa.py_buffer(places), pa.py_buffer(data[kept])])

    counted = map_texts(documents, COLUMNS, measure)
    base_failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (counted.withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("lost_bytes") <= most_lost * F.col("line_bytes"))))
