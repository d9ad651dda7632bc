"""Benchmark passages in documents, found in a latent semantic space and confirmed word by word.

The terms of the benchmark get weights from their document frequency over the
whole corpus. A randomised singular value decomposition of the benchmark's
TF-IDF passages, summed over tasks, gives a space of few dimensions. All
documents are cut into overlapping windows there, and all items into pieces of a
window's length; windows with a high cosine to any piece of an item are
candidates. The longest common subsequence with the whole item's words
then decides, and for weaker matches the item's closing words (its answer) must
be there too, which keeps paraphrases and drops texts on a like subject.
Documents that share a run of eight words with any part of an item are compared
with it, too, so copied passages are found however common their words are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.text_arrays import flat_map_texts, owners, plain_words, text_slices, window_hashes

ITEMS_AT_ONCE = 2000
LEAST_WORDS = 8
ANSWER_WORDS = 5
HALF = 8
WIDTHS = (2 * HALF, 4 * HALF, 8 * HALF)
SLOT_BITS = 20
ITEM_WORD_SLOTS = 4194301
CANDIDATES_AT_ONCE = 1 << 14
RUNS_AT_ONCE = 1 << 20


class Terms:
    """Numbers of the benchmark's words, or runs of words, by ascending hash; a table over the first bits finds them."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self.slots = np.full(1 << SLOT_BITS, -1, np.int32)
        self.slots[hashes >> np.uint64(64 - SLOT_BITS)] = np.arange(hashes.size)

    def __call__(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words that are terms, and their terms."""
        terms = self.slots[words >> np.uint64(64 - SLOT_BITS)]
        same = self.hashes[terms] == words
        other = np.flatnonzero((terms >= 0) & ~same)  # few words; some are terms that share their slot with a later one
        terms[other] = np.minimum(np.searchsorted(self.hashes, words[other]), self.hashes.size - 1)
        same[other] = self.hashes[terms[other]] == words[other]
        at = np.flatnonzero(same)
        return at, terms[at]


@dataclass
class Item:
    name: object
    words: np.ndarray

    @property
    def width(self) -> int:
        """The longest window that the item fills, or the shortest one."""
        return max([w for w in WIDTHS if w <= self.words.size], default=WIDTHS[0])

    @property
    def piece_starts(self) -> list[int]:
        """Where pieces of that width begin that together cover the whole item; the last one ends with it."""
        last = max(0, self.words.size - self.width)
        return [*range(0, last, self.width), last]


class SharedRuns:
    """Finds where texts share a run of LEAST_WORDS words with an item, in any part of it; shorter items are one run."""

    def __init__(self, items: list[Item]):
        listed: dict[int, list[pd.DataFrame]] = {}
        for i, item in enumerate(items):
            width = min(item.words.size, LEAST_WORDS)
            runs = pd.DataFrame({"run": window_hashes(item.words, width), "item": i}).drop_duplicates("run")
            listed.setdefault(width, []).append(runs.assign(start=runs.index))
        self.by_width = {}
        for width, parts in listed.items():
            runs = pd.concat(parts).sort_values("run", kind="stable")
            hashes, first = np.unique(runs["run"].to_numpy(), return_index=True)
            self.by_width[width] = Terms(hashes), np.append(first, len(runs)), runs["item"].to_numpy(), runs["start"].to_numpy()

    def __call__(self, words: np.ndarray, word_offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Arrays of texts, items and the places where the items would begin."""
        for width, (known, offsets, items, starts) in self.by_width.items():
            at, run = known(window_hashes(words, width))
            text = np.searchsorted(word_offsets, at, "right") - 1
            inside = at + width <= word_offsets[text + 1]
            at, run, text = at[inside], run[inside], text[inside]
            ends = np.cumsum(offsets[run + 1] - offsets[run])
            cuts = np.searchsorted(ends, np.arange(0, ends.max(initial=0), RUNS_AT_ONCE), "right")
            for low, high in pairwise([*cuts, at.size]):
                first, count = offsets[run[low:high]], offsets[run[low:high] + 1] - offsets[run[low:high]]
                place = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
                shared = pd.DataFrame({"text": np.repeat(text[low:high], count), "item": items[place],
                                       "begin": np.repeat(at[low:high], count) - starts[place]})
                yield shared.drop_duplicates().to_numpy().T


def document_frequencies(documents: DataFrame, terms: Terms) -> tuple[np.ndarray, int]:
    """In how many documents each term stands, and the number of documents."""

    def count(batches):
        found, total = np.zeros(terms.hashes.size, np.int64), 0
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(0)):
                words, _, _, word_offsets = plain_words(data, offsets)
                at, which = terms(words)
                present = np.zeros((end - first, found.size), bool)
                present[owners(word_offsets)[at], which] = True
                found += present.sum(axis=0)
                total += end - first
        yield pa.RecordBatch.from_arrays([pa.array(np.append(np.arange(found.size), -1)), pa.array(np.append(found, total))],
                                         names=["term", "documents"])

    texts = documents.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sums = texts.mapInArrow(count, "term bigint, documents bigint").groupBy("term").agg(F.sum("documents")).collect()
    counts = np.zeros(terms.hashes.size + 1, np.int64)
    for term, documents_with in sums:
        counts[term] = documents_with
    return counts[:-1], int(counts[-1])


def latent_space(passages: DataFrame, terms: Terms, weights: np.ndarray, dimensions: int, seed: int = 11) -> np.ndarray:
    """Each term's coordinates: the leading right singular vectors of the passages' TF-IDF rows, times its weight.

    With A the rows and R random columns, tasks add up A'AR by term; that product and R give the singular vectors
    in one pass.
    """
    draws = np.random.default_rng(seed).normal(size=(weights.size, dimensions + 16))

    def product(batches):
        total = np.zeros(draws.shape)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                words, _, _, word_offsets = plain_words(data, offsets)
                at, which = terms(words)
                row = owners(word_offsets)[at]
                sketch = np.zeros((offsets.size - 1, draws.shape[1]))
                np.add.at(sketch, row, draws[which] * weights[which, None])
                np.add.at(total, which, sketch[row] * weights[which, None])
        used = np.flatnonzero(total.any(axis=1))
        flat = pa.ListArray.from_arrays(np.arange(used.size + 1, dtype=np.int32) * draws.shape[1], total[used].ravel())
        yield pa.RecordBatch.from_arrays([pa.array(used), flat], names=["term", "sums"])

    sums = (passages.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
            .mapInArrow(product, "term bigint, sums array<double>").groupBy("term")
            .agg(vector_to_array(Summarizer.sum(array_to_vector("sums")))).collect())
    sketch = np.zeros(draws.shape)
    for term, row in sums:
        sketch[term] = row
    values, vectors = np.linalg.eigh((draws.T @ sketch + sketch.T @ draws) / 2)
    solid = values > 1e-9 * max(values.max(), 1e-300)
    left, _, _ = np.linalg.svd(sketch @ (vectors[:, solid] / np.sqrt(values[solid])), full_matrices=False)
    return (left[:, :dimensions] * weights[:, None]).astype(np.float32)


def common_subsequence(words: list[int], masks: dict[int, int], size: int) -> int:
    """Length of the longest common subsequence with a text of ``size`` words, given by each word's places as bits."""
    full = (1 << size) - 1
    rest = full
    for word in words:
        if mask := masks.get(word):
            step = rest & mask
            rest = ((rest + step) | (rest - step)) & full
    return size - rest.bit_count()


def word_masks(words: np.ndarray) -> dict[int, int]:
    masks: dict[int, int] = {}
    for place, word in enumerate(words.tolist()):
        masks[word] = masks.get(word, 0) | 1 << place
    return masks


def _search(documents: DataFrame, items: list[Item], name_type: str, terms: Terms, space: np.ndarray,
            least_cosine: float, least_weight: float, sure: float, likely: float) -> DataFrame:
    by_width = {}
    for width in WIDTHS:
        pieces = [(i, start) for i, item in enumerate(items) if item.width == width and item.words.size >= LEAST_WORDS
                  for start in item.piece_starts]
        vectors = np.zeros((len(pieces), space.shape[1]), np.float32)
        for row, (i, start) in enumerate(pieces):
            vectors[row] = space[terms(items[i].words[start:start + width])[1]].sum(axis=0)
        if pieces:
            lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
            by_width[width] = np.array(pieces), vectors / lengths[:, None], least_weight * lengths
    sizes = np.array([item.words.size for item in items], np.int64)
    widths = np.array([item.width for item in items], np.int64)
    item_words = np.zeros(ITEM_WORD_SLOTS, bool)  # pairs of item and term; those that share a slot only add candidates
    for i, item in enumerate(items):
        item_words[(i * terms.hashes.size + terms(item.words)[1]) % ITEM_WORD_SLOTS] = True
    masks = [word_masks(item.words) for item in items]
    answers = [word_masks(item.words[-ANSWER_WORDS:]) for item in items]
    runs = SharedRuns(items)
    useful = np.abs(space).max(axis=1, initial=0) > 0
    kind = pa.array([item.name for item in items]).type

    def enough_words(at: np.ndarray, which: np.ndarray, low: np.ndarray, high: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Whether the words from ``low`` to ``high`` include so many of the item's that they can match."""
        enough = []
        for part in range(0, low.size, CANDIDATES_AT_ONCE):
            own = slice(part, part + CANDIDATES_AT_ONCE)
            begin, end = np.searchsorted(at, low[own]), np.searchsorted(at, high[own])
            ends = np.cumsum(end - begin)
            place = np.repeat(end - ends, end - begin) + np.arange(ends[-1])
            keys = np.repeat(item[own] * terms.hashes.size, end - begin) + which[place]
            shared = np.concatenate([[0], np.cumsum(item_words[keys % ITEM_WORD_SLOTS])])
            enough.append(shared[ends] - shared[ends - end + begin] >= likely * sizes[item[own]])
        return np.concatenate(enough) if enough else np.zeros(0, bool)

    def candidates(words: np.ndarray, at: np.ndarray, which: np.ndarray):
        """(first word, end word, item, where it would begin, cosine) of windows close to a piece of an item."""
        steering = useful[which]
        block, term = at[steering] // HALF, which[steering]
        once = ~pd.Series(block * useful.size + term).duplicated().to_numpy()  # repeated words add no likeness
        block, term = block[once], term[once]
        sums = np.zeros((-(-words.size // (8 * HALF)) * 8 + 8, space.shape[1]), np.float32)
        heads = np.flatnonzero(np.diff(block, prepend=-1))
        nth = np.arange(block.size) - np.repeat(heads, np.diff(heads, append=block.size))
        for n in range(HALF):
            sums[block[nth == n]] += space[term[nth == n]]
        for width in WIDTHS:
            if width in by_width:
                pieces, vectors, least = by_width[width]
                windows = sums[:-1] + sums[1:]
                lengths = np.maximum(np.linalg.norm(windows, axis=1), 1e-9)
                step = max(1, (1 << 20) // len(pieces))
                for low in range(0, len(windows), step):
                    along, length = windows[low:low + step] @ vectors.T, lengths[low:low + step, None]
                    row, column = np.divmod(np.flatnonzero(along >= np.maximum(least, least_cosine * length)), len(pieces))
                    first, (item, start) = (low + row) * width // 2, pieces[column].T
                    begin = first - start
                    close = enough_words(at, which, begin - width, begin + sizes[item] + width, item)
                    cosine = along[row, column] / length[row, 0]
                    yield from zip(*(x[close].tolist() for x in (first, first + width, item, begin, cosine)), strict=True)
            sums = sums[0::2] + sums[1::2]

    def measure(data: np.ndarray, offsets: np.ndarray) -> list:
        words, _, _, word_offsets = plain_words(data, offsets)
        at, which = terms(words)
        found: dict[tuple[int, int], tuple] = {}

        def compare(text: int, i: int, begin: int, cosine: float | None) -> None:
            size, width, best = items[i].words.size, items[i].width, found.get((text, i), (0,))[0]
            if best == 1:
                return
            span = words[max(begin - width, word_offsets[text]):max(0, min(begin + size + width, word_offsets[text + 1]))].tolist()
            share = common_subsequence(span, masks[i], size) / size
            if share < likely or share <= best:
                return
            tail = min(ANSWER_WORDS, size)
            answered = common_subsequence(span, answers[i], tail) == tail
            if share >= sure or answered:
                found[text, i] = share, answered, cosine

        copied = {}
        for text, item, begin in runs(words, word_offsets):
            low, high = begin - widths[item], begin + sizes[item] + widths[item]
            close = (sizes[item] < LEAST_WORDS) | enough_words(at, which, low, high, item)
            for t, i, b in zip(*(x[close].tolist() for x in (text, item, begin)), strict=True):
                end = b + items[i].words.size
                if word_offsets[t] <= b and end <= word_offsets[t + 1] and np.array_equal(words[b:end], items[i].words):
                    found[t, i] = 1.0, True, 1.0
                elif end - b >= LEAST_WORDS:
                    copied[t, i, b // HALF] = b  # the words around are compared, too, so one of near places will do
        for first, end, i, begin, cosine in candidates(words, at, which):
            low, high = np.searchsorted(word_offsets, [first, min(end, words.size) - 1], "right") - 1
            for text in range(low, high + 1):
                compare(text, i, begin, cosine)
        for (text, i, _), begin in copied.items():
            compare(text, i, begin, None)
        keys = sorted(found)
        shares, answered, cosines = zip(*(found[k] for k in keys), strict=True) if keys else ((), (), ())
        return [np.array([text for text, _ in keys], np.int64), pa.array([items[i].name for _, i in keys], kind),
                pa.array(shares, pa.float64()), pa.array(answered, pa.bool_()), pa.array(cosines, pa.float64())]

    return flat_map_texts(documents, f"item_id {name_type}, matched_share double, answered boolean, cosine double", measure)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, dimensions: int = 128, least_cosine: float = 0.6,
                    least_weight: float = 0.5, sure: float = 0.8, likely: float = 0.6) -> DataFrame:
    """A row for each pair of a document (doc_id, text) and a benchmark item (item_id, text) that it holds.

    ``matched_share`` is the part of the item's words that stand in the document in the same order, near each
    other, wherever in the item they stand. A pair is reported from ``sure`` on, or from ``likely`` on if the item's
    last words are there too (``answered``). Compared are windows with a cosine of ``least_cosine`` to a piece of the
    item that hold ``least_weight`` of its length in that direction, and places that share eight words in a row with
    any part of the item. ``cosine`` is null where only such a run led to the pair, and 1 for items that stand there word
    for word; items of under eight words are found only so. Null items and those without a word are not searched
    for. Case and punctuation do not count.

    The items are taken in blocks of 2,000, so what is broadcast stays bounded; each block reads the documents
    twice.
    """
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", F.col("text").cast("string").alias("text"))
    blocks = -(-max(1, items.count()) // ITEMS_AT_ONCE)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    kind = dict(items.dtypes)["item_id"]
    found = None
    for number in range(blocks):
        own = items.where(block == number)
        words = [(i, np.frombuffer(text.encode(), np.uint8)) for i, text in own.collect()]
        taken = [Item(i, plain_words(data, np.array([0, data.size]))[0]) for i, data in words]
        taken = [item for item in taken if item.words.size]
        long = [item.words for item in taken if item.words.size >= LEAST_WORDS]
        terms = Terms(np.unique(np.concatenate([np.zeros(1, np.uint64), *long])))
        counts, total = document_frequencies(documents, terms) if long else (np.zeros(terms.hashes.size), 0)
        weights = np.log((total + 1) / (counts + 1)) + 1
        space = latent_space(own, terms, weights, dimensions) if long else np.zeros((terms.hashes.size, 1), np.float32)
        part = _search(documents, taken, kind, terms, space, least_cosine, least_weight, sure, likely)
        found = part if found is None else found.unionByName(part)
    return found
