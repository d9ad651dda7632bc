"""License notices in documents, found by fingerprints and confirmed by alignment.

The notices' runs of three words are winnowed: of each few neighbouring runs
only the one with the smallest hash goes into an inverted index. All runs of a
document are looked up there; hits near one diagonal pick a notice and a place,
where banded local alignment finds how much of the notice is there and from
which word to which.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopfloor.llm.license_notices import CLAUSES, RESERVED, TELLING
from shopfloor.llm.text_arrays import flat_map_texts, plain_words, window_hashes

RUN = 3
WINNOW = 4
BAND = 8
SHORT = 10
COLUMNS = ("license string, notice int, coverage double, matched_words int, first_word bigint, last_word bigint, "
           "start_byte bigint, end_byte bigint")


def winnowed(hashes: np.ndarray, window: int = WINNOW) -> list[int]:
    """Positions of the smallest hash (the last of equal ones) in each ``window`` neighbours."""
    if not hashes.size:
        return []
    width = min(window, hashes.size)
    views = np.lib.stride_tricks.sliding_window_view(hashes, width)[:, ::-1]
    return np.unique(np.arange(len(views)) + width - 1 - views.argmin(axis=1)).tolist()


def align(notice: np.ndarray, words: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """(matching words, first, last word) of the best local alignment within ``band`` of the diagonal ``shift``.

    A match adds two, a replaced, missing or added word takes one. The diagonal puts word i of the notice at word
    i + shift of the document.
    """
    best, above = (0, 0, 0, 0), {}
    for i, word in enumerate(notice):
        row = {}
        for j in range(max(0, i + shift - band), min(len(words), i + shift + band + 1)):
            score, matches, first = above.get(j - 1, (0, 0, j))
            here = (score + 2, matches + 1, first) if words[j] == word else (score - 1, matches, first)
            for score, matches, first in (above.get(j, (0, 0, j)), row.get(j - 1, (0, 0, j))):
                here = max(here, (score - 1, matches, first), key=lambda x: x[0])
            row[j] = here if here[0] > 0 else (0, 0, j + 1)
            if here[0] > best[0]:
                best = (*here, j)
        above = row
    return best[1:]


def word_hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return plain_words(data, np.array([0, data.size]))[0]


def scan_licenses(documents: DataFrame, notices: list[tuple[str, str]], least_coverage: float = 0.8,
                  reservation: str = RESERVED) -> DataFrame:
    """A row for each place where a document (doc_id, text) holds a notice.

    ``coverage`` is the share of the notice's words found in order, at least ``least_coverage``; words and bytes
    are counted from the text's start, the last word included, the end byte not. Case and punctuation do not
    count. Notices of under ten words must be there in full, as one word may name the license; they need three.
    Version numbers and words that tell a license from its siblings must match.
    Notices named ``reservation`` only reserve rights, as the copyright lines of free software do, too; they count
    in texts without any other notice.
    Of overlapping places only the one with most matching words is reported. Null and empty texts have none; repeated rows are reported each.
    """
    names = [name for name, _ in notices]
    texts, needed, telling = [], [], set(word_hashes(TELLING).tolist())
    index = defaultdict(list)
    for number, (_, text) in enumerate(notices):
        texts.append(word_hashes(text))
        versions = " ".join(re.findall(r"\bv?\d+\b", text.lower()))
        needed.append(set(word_hashes(f"{versions} {CLAUSES} {TELLING}").tolist()) & set(texts[-1].tolist()))
        runs = window_hashes(texts[-1], RUN)
        for place in winnowed(runs):
            index[int(runs[place])].append((number, place))
    listed = np.sort(np.array(list(index), np.uint64))

    def places(words: np.ndarray, hits: list[tuple[int, int]]) -> list[tuple]:
        """Confirmed matches in one document; hits are (word, run hash)."""
        diagonals = sorted({(number, word - place) for word, run in hits for number, place in index[run]})
        found, last = [], (-1, 0)
        for number, shift in diagonals:
            band = min(BAND, texts[number].size // 4)
            if number == last[0] and shift - last[1] <= band // 2:
                continue
            last = (number, shift)
            matches, first, end = align(texts[number], words, shift, band)
            if matches < (least_coverage if texts[number].size >= SHORT else 1) * texts[number].size:
                continue
            there = set(words[first:end + 1].tolist())
            if needed[number] <= there and there & telling <= needed[number]:
                found.append((matches, -number, first, end))
        kept = []
        for matches, number, first, end in sorted(found, reverse=True):
            if not any(first <= k[3] and k[2] <= end for k in kept):
                kept.append((matches, -number, first, end))
        granted = [k for k in kept if names[k[1]] != reservation]
        return sorted(granted or kept, key=lambda k: (k[2], k[1]))

    def measure(data: np.ndarray, offsets: np.ndarray) -> list:
        words, starts, ends, word_offsets = plain_words(data, offsets)
        runs = window_hashes(words, RUN)
        at = np.flatnonzero(listed[np.minimum(np.searchsorted(listed, runs), listed.size - 1)] == runs)
        text = np.searchsorted(word_offsets, at, "right") - 1
        rows = []
        for number in np.unique(text).tolist():
            low, high = word_offsets[number], word_offsets[number + 1]
            hits = [(int(w - low), int(runs[w])) for w in at[text == number] if w + RUN <= high]
            for matches, notice, first, last in places(words[low:high], hits):
                rows.append((number, names[notice], notice, matches / texts[notice].size, matches, first, last,
                             starts[low + first] - offsets[number], ends[low + last] - offsets[number]))
        columns = [list(c) for c in zip(*rows, strict=True)] or [[] for _ in range(9)]
        types = [pa.int64(), pa.string(), pa.int32(), pa.float64(), pa.int32(), *[pa.int64()] * 4]
        return [np.array(columns[0], np.int64), *(pa.array(c, t) for c, t in zip(columns[1:], types[1:], strict=True))]

    return flat_map_texts(documents, COLUMNS, measure)
