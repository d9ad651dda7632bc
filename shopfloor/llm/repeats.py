"""Removal of byte strings that repeat across documents.

Every string of the least length belongs to the piece of text around its
anchor, the eight bytes in it with the smallest hash. Equal strings have equal
anchors, so sending pieces to buckets by anchor brings all copies of a string
together. In a bucket, the suffixes of pieces with repeats are sorted into an
array with the lengths of common prefixes. A scan with a stack walks the tree of
prefix intervals, and intervals whose members differ in the byte before are the
maximal repeats, each with all its occurrences.

Equal pieces are merged where they are found, first within a task and then
within a bucket, so a passage that many documents share costs one piece a task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.text_arrays import mixed, span_hashes, text_slices

ANCHOR = 8
BUCKET_BYTES = 4 << 20
PART_BYTES = 1 << 20
SPANS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


def anchored_pieces(data: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and anchor hashes of pieces; each string of ``least`` bytes of a text lies in one piece."""
    reach = least - ANCHOR + 1
    padded = np.concatenate([data, np.zeros(least + ANCHOR, np.uint8)])
    grams = np.ndarray(data.size + least, "<u8", padded.tobytes(), strides=(1,))
    hashes = mixed(grams * np.uint64(0x9E3779B97F4A7C15))
    lowest = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(hashes.size, dtype=np.uint64)
    width = 1
    while 2 * width <= reach:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if width < reach:
        lowest = np.minimum(lowest[:width - reach], lowest[reach - width:])
    anchors = (lowest[:data.size] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(data.size) >= least
    change = np.diff(np.where(whole, anchors, -1), prepend=-2) != 0
    edges = np.append(np.flatnonzero(change), data.size)
    kept = whole[edges[:-1]]
    starts, lasts = edges[:-1][kept], edges[1:][kept] - 1
    return starts, lasts + least, hashes[anchors[starts]]


def _gathered(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of the given spans behind each other."""
    shift = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    return data[shift + np.arange(shift.size)]


def _hashes_by_part(data: np.ndarray, places: np.ndarray, sizes: np.ndarray, least: int | None = None) -> np.ndarray:
    """Hashes of all pieces, or of all their strings of ``least`` bytes, with little held at once."""
    found = [np.zeros(0, np.uint64)]
    cuts = np.unique(np.searchsorted(places, np.arange(0, data.size + PART_BYTES, PART_BYTES)))
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        first, end = places[low], places[high - 1] + sizes[high - 1]
        starts = places[low:high] - first
        if least is None:
            found.append(span_hashes(data[first:end], starts, starts + sizes[low:high]))
        else:
            strings = sizes[low:high] - least + 1
            at = np.repeat(starts - np.cumsum(strings) + strings, strings) + np.arange(strings.sum())
            found.append(span_hashes(data[first:end], at, at + least))
    return np.concatenate(found)


def _first_of_equals(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each piece, the smallest document with an equal piece."""
    return pd.Series(docs).groupby(hashes).transform("min").to_numpy()


def _merged(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """Spans as rows, those of a document that touch or overlap joined."""
    order = np.lexsort([starts, docs])
    docs, starts, ends = docs[order], starts[order], ends[order]
    if docs.size:
        reach = pd.Series(ends).groupby(docs).cummax().to_numpy()
        new = np.concatenate([[True], (docs[1:] != docs[:-1]) | (starts[1:] > reach[:-1])])
        heads = np.flatnonzero(new)
        docs, starts, ends = docs[heads], starts[heads], np.maximum.reduceat(ends, heads)
    return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (docs, starts, ends)], schema=SPANS)


def maximal_repeats(suffixes: np.ndarray, sizes: np.ndarray, before: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, int]]:
    """(occurrences, length) of every maximal repeat of at least ``least`` bytes.

    ``suffixes`` is a matrix with a zero-padded suffix in each row, ``sizes`` has their lengths and ``before`` the
    byte before each, or a negative number of its own where there is none.
    """
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{suffixes.shape[1]}").ravel(), kind="stable")
    table, long = suffixes[order], sizes[order]
    same = np.column_stack([table[1:] == table[:-1], np.zeros(len(table) - 1, bool)])
    common = np.append(np.minimum(same.argmin(axis=1), np.minimum(long[1:], long[:-1])), 0)
    left = before[order]
    changes = np.concatenate([[0], np.cumsum(left[1:] != left[:-1])])
    stack: list[tuple[int, int]] = []  # (length, first row) of open intervals, lengths rising
    for row, length in enumerate(common.tolist()):
        first = row
        while stack and stack[-1][0] > length:
            depth, first = stack.pop()
            if changes[row] > changes[first]:
                yield order[first:row + 1], depth
        if length >= least and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def _bucket_spans(pieces: list[tuple], least: int) -> pa.RecordBatch:
    """The repeated spans among a bucket's pieces that also stand in a smaller document."""
    docs, starts, sizes = (np.concatenate(x) for x in list(zip(*pieces, strict=True))[:3])
    data, sizes = np.concatenate([p[3] for p in pieces]), sizes.astype(np.int64)
    places = np.cumsum(sizes) - sizes
    first = _first_of_equals(_hashes_by_part(data, places, sizes), docs)
    later = docs > first
    found = [(docs[later], starts[later], starts[later] + sizes[later])]
    docs, starts, sizes, places = (x[~later] for x in (docs, starts, sizes, places))
    repeated = np.flatnonzero(pd.Series(_hashes_by_part(data, places, sizes, least)).duplicated(keep=False).to_numpy())
    strings = np.cumsum(sizes - least + 1)
    owner = np.searchsorted(strings, repeated, "right")
    shift = repeated - (strings - sizes + least - 1)[owner]
    at = places[owner] + shift
    if at.size:
        widest = 2 * least
        padded = np.concatenate([data, np.zeros(widest, np.uint8)])
        long = sizes[owner] - shift
        suffixes = np.lib.stride_tricks.sliding_window_view(padded, widest)[at] * (np.arange(widest) < long[:, None])
        before = np.where(shift > 0, data[at - 1].astype(np.int64), -1 - np.arange(at.size))
        for rows, length in maximal_repeats(suffixes.astype(np.uint8), long, before, least):
            own = docs[owner[rows]]
            rows = rows[own > own.min()]
            begin = starts[owner[rows]] + shift[rows]
            found.append((docs[owner[rows]], begin, begin + length))
    return _merged(*(np.concatenate(x) for x in zip(*found, strict=True)))


def repeated_spans(documents: DataFrame, least: int = 50) -> DataFrame:
    """(doc_id, start, end): byte spans of strings of ``least`` bytes that also start in a smaller doc_id.

    Together the spans cover exactly the bytes of such strings. Spans of a document may overlap. Rows without
    doc_id neither lose text nor take it from others.
    """
    texts = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, math.ceil(total / BUCKET_BYTES))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                ids = batch.column(0).to_numpy()[row:end]
                starts, ends, anchors = anchored_pieces(data, offsets, least)
                text = np.searchsorted(offsets, starts, "right") - 1
                docs, inner, sizes = ids[text], starts - offsets[text], ends - starts
                later = docs > _first_of_equals(span_hashes(data, starts, ends), docs)
                spans = _merged(docs[later], inner[later], inner[later] + sizes[later])
                where = (anchors % np.uint64(buckets)).astype(np.int64)
                order = np.flatnonzero(~later)
                order = order[np.argsort(where[order], kind="stable")]
                blobs, numbers = [], []
                heads = np.flatnonzero(np.diff(where[order], prepend=-1))
                for low, high in zip(heads.tolist(), np.append(heads[1:], order.size).tolist(), strict=True):
                    own = order[low:high]
                    parts = (np.array([own.size]), np.diff(docs[own], prepend=0), np.diff(inner[own], prepend=0), sizes[own].astype(np.uint8), _gathered(data, starts[own], sizes[own]))
                    blobs.append(squeeze.compress(b"".join(p.tobytes() for p in parts)))
                    numbers.append(int(where[own[0]]))
                if spans.num_rows:
                    blobs.append(squeeze.compress(b"".join(c.to_numpy().tobytes() for c in spans.columns)))
                    numbers.append(-1 - int(ids[0]) % buckets)
                yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(blobs, pa.binary())], names=["bucket", "pieces"])

    def unpack(group: pa.Table) -> pa.Table:
        expand = zstandard.ZstdDecompressor()
        blobs = [expand.decompress(x) for x in group.column("pieces").to_pylist()]
        if group.column("bucket")[0].as_py() < 0:
            parts = [np.frombuffer(x, np.int64).reshape(3, -1) for x in blobs]
            return pa.Table.from_batches([_merged(*np.concatenate(parts, axis=1))])
        pieces = []
        for blob in blobs:
            count = int(np.frombuffer(blob, np.int64, 1)[0])
            pieces.append((np.cumsum(np.frombuffer(blob, np.int64, count, 8)), np.cumsum(np.frombuffer(blob, np.int64, count, 8 + 8 * count)),
                           np.frombuffer(blob, np.uint8, count, 8 + 16 * count), np.frombuffer(blob, np.uint8, -1, 8 + 17 * count)))
        return pa.Table.from_batches([_bucket_spans(pieces, least)])

    return (texts.mapInArrow(pack, "bucket bigint, pieces binary").groupBy("bucket")
            .applyInArrow(unpack, "doc_id bigint, start bigint, end bigint"))


def remove_repeats(documents: DataFrame, least: int = 50) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``documents`` (doc_id, text).

    Every byte that lies in a string of ``least`` (at most 127) bytes which also starts in a document with a smaller
    doc_id is removed; ``kept`` has the remaining bytes and ``n_spans`` counts the runs taken out. Strings are judged
    on the texts as given. A null text counts as empty. Rows that repeat a doc_id should repeat its text: they
    lose the same spans, as far as they reach.
    """
    if not ANCHOR < least <= 127:
        raise ValueError(f"strings of {least} bytes are outside {ANCHOR + 1} to 127")
    spans = (repeated_spans(documents, least).groupBy("doc_id")
             .agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))
    narrow = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    kind = dict(narrow.dtypes)["doc_id"]

    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeezer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            texts = pa.array([squeezer.compress(x.encode()) for x in batch.column(1).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], names=["doc_id", "text"])

    joined = narrow.mapInArrow(squeeze, f"doc_id {kind}, text binary").join(spans, "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for text, starts, ends in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
                text = expand.decompress(text)
                kept, at, runs = [], 0, 0
                for start, end in sorted(zip(starts or (), ends or (), strict=True)):
                    end = min(end, len(text))
                    if end > at:
                        runs += start > at or not runs
                        kept.append(text[at:max(start, at)])
                        at = end
                kept = b"".join([*kept, text[at:]])
                rows.append((len(text), len(text) - len(kept), runs, kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return joined.mapInArrow(cut, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
