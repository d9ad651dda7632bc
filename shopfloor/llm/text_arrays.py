"""Words, lines and hashes of many texts at once, as numpy arrays.

Inside a Spark task the texts of an Arrow batch already lie behind each other
in one UTF-8 buffer. The functions here work on such a buffer: ``data`` holds
the bytes and ``offsets`` the start of each text, with the end of the last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 21
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
WORD_BYTES = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
HASH_INVERSE = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, data, offsets) of parts of about SLICE_BYTES; a longer text is a part of its own."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def map_texts(documents: DataFrame, columns: str, function: Callable[[np.ndarray, np.ndarray], list]) -> DataFrame:
    """doc_id and the columns that ``function(data, offsets)`` returns for every text; a null text counts as empty."""
    narrow = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                found = [x if isinstance(x, pa.Array) else pa.array(x) for x in function(data, offsets)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), *found], names=names)

    schema = f"doc_id {dict(narrow.dtypes)['doc_id']}, {columns}"
    names = ["doc_id", *(x.split()[0] for x in columns.split(", "))]
    return narrow.mapInArrow(run, schema)


def flat_map_texts(documents: DataFrame, columns: str, function: Callable[[np.ndarray, np.ndarray], list]) -> DataFrame:
    """Like ``map_texts``, for any number of rows from each text; ``function`` first returns each row's text."""
    narrow = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_slices(batch.column(1)):
                text, *found = function(data, offsets)
                found = [x if isinstance(x, pa.Array) else pa.array(x) for x in found]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text + first)), *found], names=names)

    schema = f"doc_id {dict(narrow.dtypes)['doc_id']}, {columns}"
    names = ["doc_id", *(x.split()[0] for x in columns.split(", "))]
    return narrow.mapInArrow(run, schema)


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of the values (one for each byte, word or line) that belong to each text."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true bytes within each text: starts, ends, and the offsets of the texts' runs."""
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < inside.size]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without ASCII white space), and the offsets of each text's words."""
    return _spans(~SPACES[data], offsets)


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words without case and punctuation: their hashes, starts, ends, and the offsets of each text's words.

    A word is a run of ASCII letters and digits and of characters outside ASCII.
    """
    data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    starts, ends, word_offsets = _spans(WORD_BYTES[data], offsets)
    return span_hashes(data, starts, ends), starts, ends, word_offsets


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ASCII letters and letters from U+00C0 to U+00FF: starts, ends, the bytes inside, each text's runs."""
    folded = data | 0x20
    wide = np.zeros(data.size, bool)
    wide[:-1] = (data[:-1] == 0xC3) & (data[1:] >= 0x80)
    inside = ((folded >= 97) & (folded <= 122)) | wide
    inside[1:] |= wide[:-1]
    starts, ends, run_offsets = _spans(inside, offsets)
    return starts, ends, inside, run_offsets


def distinct_units(data: np.ndarray, cuts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The distinct strings between neighbouring cuts, and for each place which of them stands there."""
    buffers = [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)]
    units = pa.Array.from_buffers(pa.large_string(), cuts.size - 1, buffers).dictionary_encode()
    return units.dictionary, units.indices.to_numpy()


def unique_units(data: np.ndarray, cuts: np.ndarray) -> tuple[list[str], np.ndarray]:
    """``distinct_units`` as Python strings."""
    units, which = distinct_units(data, cuts)
    return units.to_pylist(), which


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the non-empty lines between line feeds, and the offsets of each text's lines."""
    return _spans(data != 0x0A, offsets)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit values over all their bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _power_tables(base: np.uint64, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Two tables whose products, far[i // 1024] * near[i % 1024], are ``base`` to the power i + 1 modulo 2**64."""
    near = np.multiply.accumulate(np.full(1024, base))
    return near, np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(count // 1024, near[-1])]))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes give equal hashes wherever they stand."""
    near, far = _power_tables(HASH_BASE, data.size + 1)
    sums = np.multiply.outer(far, near).ravel()[:data.size + 1]
    sums[0] = 0
    sums[1:] *= data + np.uint16(1)
    np.cumsum(sums, out=sums)
    near, far = _power_tables(HASH_INVERSE, data.size + 1)
    return mixed((sums[ends] - sums[starts]) * far[(starts + 1) >> 10] * near[(starts + 1) & 1023])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of each run of ``width`` neighbouring word hashes, texts' borders ignored."""
    count = max(0, words.size - width + 1)
    hashes = np.zeros(count, np.uint64)
    for i in range(width):
        hashes = (hashes + words[i:i + count]) * HASH_BASE
    return mixed(hashes)


def owners(offsets: np.ndarray) -> np.ndarray:
    """The text to which each word or line belongs."""
    return np.repeat(np.arange(offsets.size - 1), np.diff(offsets))


def in_repeated_windows(words: np.ndarray, word_offsets: np.ndarray, width: int = 3) -> np.ndarray:
    """Whether each word lies in a window of ``width`` words that its text holds twice or more."""
    covered = np.zeros(words.size, bool)
    if words.size < width:
        return covered
    text = owners(word_offsets)
    whole = np.flatnonzero(text[width - 1:] == text[:text.size - width + 1])
    keys = window_hashes(words, width)[whole] + text[whole].astype(np.uint64) * HASH_BASE
    repeated = whole[pd.Series(mixed(keys)).duplicated(keep=False).to_numpy()]
    for i in range(width):
        covered[repeated + i] = True
    return covered


def repeats_earlier(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each line (or word) equals an earlier one of its text."""
    return pd.Series(mixed(hashes + owners(offsets).astype(np.uint64) * HASH_BASE)).duplicated().to_numpy()
