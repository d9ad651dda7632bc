"""Token counts under a unigram vocabulary, without building the tokens.

The best segmentation of a text maximises the sum of its pieces' scores. An
Aho-Corasick automaton lists all vocabulary pieces ending at each character;
dynamic programming over the ends carries only the best score and its number
of pieces. No piece runs across a space or a line feed, so texts fall into
units there, and each distinct unit is worked out once.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from shopfloor.llm.text_arrays import map_texts, per_text, unique_units

SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0
CACHE = 1 << 19


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """All pieces of a tokenizer model with their scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


def read_text_pieces(model_file: str) -> list[tuple[str, float]]:
    """The pieces that texts are split into: no control, unknown or byte pieces, whose names are ordinary text."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [piece for i, piece in enumerate(read_vocabulary(model_file))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


class PieceCounter:
    """Best score and piece count of units of text.

    Ties go to the path whose last piece is longer, as in tokenizers that extend paths from left to right and
    replace one only by a better one. A character that no piece covers alone may be passed for ten less than the
    lowest score, and counts as one byte piece for each of its bytes.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.known: dict[str, tuple[int, float]] = {}

    def count(self, unit: str) -> tuple[int, float]:
        """(pieces, score) of one unit; a leading space is its space mark."""
        found = self.known.get(unit)
        if found is None:
            if len(self.known) >= CACHE:
                self.known.clear()
            found = self.known[unit] = self.segment(unit.replace(" ", SPACE_MARK))
        return found

    def segment(self, unit: str) -> tuple[int, float]:
        best, counts, at = [0.0], [0], 0
        ending: list[tuple[int, float]] = []
        for end, match in self.pieces.iter(unit):
            while at < end:
                self._close(unit, at, ending, best, counts)
                ending, at = [], at + 1
            ending.append(match)
        while at < len(unit):
            self._close(unit, at, ending, best, counts)
            ending, at = [], at + 1
        return counts[-1], best[-1]

    def _close(self, unit: str, at: int, ending: list, best: list, counts: list) -> None:
        """Appends the best way to end behind character ``at``; ``ending`` has the pieces that end there."""
        top, pieces, longest, single = None, 0, 0, False
        for length, score in ending:
            total = best[at + 1 - length] + score
            if top is None or total > top or (total == top and length > longest):
                top, pieces, longest = total, counts[at + 1 - length] + 1, length
            single = single or length == 1
        if not single and (top is None or best[at] + self.unknown > top):
            top, pieces = best[at] + self.unknown, counts[at] + len(unit[at].encode())
        best.append(top)
        counts.append(pieces)


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_tokens, score) for every row of ``documents`` (doc_id, text).

    The text's spaces are marked and one is put before its first word, as the vocabulary expects. Null and empty
    texts have no tokens. ``model_file`` is read by the driver.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(read_text_pieces(model_file))
    counters: list[PieceCounter] = []

    def measure(data: np.ndarray, offsets: np.ndarray) -> list:
        if not counters:
            counters.append(PieceCounter(vocabulary.value))
        counter = counters[0]
        marks = (data == 0x20) | (data == 0x0A)
        marks[:-2] |= (data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)
        cuts = np.union1d(offsets, np.flatnonzero(marks))
        units, which = unique_units(data, cuts)
        found = [counter.count(x if x[0] in " \n" + SPACE_MARK else " " + x) for x in units]
        places = np.searchsorted(cuts, offsets)
        pieces, scores = (np.array(x, t) for x, t in zip(zip(*found, strict=True), (np.int64, np.float64), strict=True)) if found else (np.zeros(0, np.int64), np.zeros(0))
        first_mark = counter.count(" ")
        bare = np.zeros(offsets.size - 1, bool)
        filled = np.flatnonzero(np.diff(offsets))
        bare[filled] = data[offsets[filled]] == 0x0A
        return [per_text(pieces[which], places) + first_mark[0] * bare, per_text(scores[which], places) + first_mark[1] * bare]

    return map_texts(documents, "n_tokens bigint, score double", measure)
