"""Harmonic packing of tokenised documents into training sequences.

A sequence of capacity C is filled from one class only: class k holds pieces of
at most C/k tokens and puts exactly k of them into a sequence. A document is
cut so that its pieces nearly fill their class's share, which leaves little
room unused. Tasks pack independently and in one pass, holding only the pieces
of sequences not yet full; at the end those are joined and cut to length.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.text_arrays import SPACES, distinct_units, owners, text_slices, word_spans

# How a text is split before byte-pair encoding.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# UTF-8 lead bytes of white space outside ASCII; texts that hold one of these pairs are encoded in one go.
WIDE_SPACES = ((0xC2, 0x85), (0xC2, 0xA0), (0xE1, 0x9A), (0xE2, 0x80), (0xE2, 0x81), (0xE3, 0x80))
PIECES = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, tokens binary"


def read_added_tokens(tokenizer_file: str) -> dict[str, int]:
    """The ids of the tokens, such as end markers, that a tokenizer's JSON file adds to its byte-pair vocabulary."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


class Encoder:
    """Byte-pair ids of many texts.

    No token runs from a word into the white space behind it, so each distinct word is encoded once, together with
    the white space before it. These words are encoded in one run and told apart by the bytes of their tokens. The
    ends of a text, and texts that hold an added token, are encoded by themselves.
    """

    def __init__(self, ranks: str, added_tokens: dict[str, int] | None = None):
        lines = (line.split() for line in ranks.splitlines() if line)
        tokens = {base64.b64decode(a): int(b) for a, b in lines if int(b) not in (added_tokens or {}).values()}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens=added_tokens or {}, mergeable_ranks=tokens)
        self.token_bytes = np.zeros(max(tokens.values()) + 1, np.int64)
        self.token_bytes[list(tokens.values())] = [len(x) for x in tokens]
        self.added = re.compile("|".join(map(re.escape, added_tokens)).encode()) if added_tokens else None

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts behind each other, and where each text's ids begin."""
        _, ends, word_offsets = word_spans(data, offsets)
        wide = np.zeros(data.size + 1, bool)
        for lead, follow in WIDE_SPACES:
            wide[1:-1] |= (data[:-1] == lead) & (data[1:] == follow)
        if self.added:
            wide[[found.start() for found in self.added.finditer(data.tobytes())]] = True
        whole = np.diff(np.concatenate([[0], np.cumsum(wide)])[offsets]) > 0
        inner = np.ones(ends.size, bool)
        inner[(word_offsets[1:] - 1)[np.diff(word_offsets) > 0]] = False  # the last word takes what follows it
        inner &= ~whole[owners(word_offsets)]
        cuts = np.sort(np.concatenate([offsets, ends[inner]]), kind="stable")
        cuts = cuts[np.diff(cuts, prepend=-1) > 0]
        if cuts.size < 2:
            return np.zeros(0, np.uint32), np.zeros(offsets.size, np.int64)
        units, which = distinct_units(data, cuts)
        alone = np.zeros(len(units), bool)
        alone[which[np.searchsorted(cuts, offsets[:-1][whole])]] = True
        flat, starts, sizes = self.encode_units(units, alone)
        lengths = sizes[which]
        places = np.concatenate([[0], np.cumsum(lengths)])
        return flat[np.repeat(starts[which] - places[:-1], lengths) + np.arange(places[-1])], places[np.searchsorted(cuts, offsets)]

    def encode_units(self, units: pa.Array, alone: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all units in any order, and where each unit's ids begin and how many they are."""
        bounds = np.frombuffer(units.buffers()[1], np.int64)[:len(units) + 1]
        data = np.frombuffer(units.buffers()[2], np.uint8)[:bounds[-1]]
        alone = alone | ~SPACES[data[bounds[:-1]]] | SPACES[data[bounds[1:] - 1]]
        widths = np.diff(bounds)
        ids = self.encoding.encode_to_numpy(data[np.repeat(~alone, widths)].tobytes().decode(), disallowed_special=())
        token_ends = np.cumsum(self.token_bytes[ids])
        unit_ends = np.searchsorted(token_ends, np.cumsum(widths[~alone]), "right")
        own = [self.encode(x) for x in units.filter(pa.array(alone)).to_pylist()]
        sizes = np.zeros(len(units), np.int64)
        sizes[~alone], sizes[alone] = np.diff(unit_ends, prepend=0), [x.size for x in own]
        starts = np.zeros(len(units), np.int64)
        starts[~alone] = unit_ends - sizes[~alone]
        starts[alone] = ids.size + np.cumsum(sizes[alone]) - sizes[alone]
        return np.concatenate([ids, *own]), starts, sizes

    def encode(self, unit: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(unit, allowed_special="all")


def cut_lengths(tokens: int, capacity: int, spare: float = 0.02) -> Iterator[tuple[int, int]]:
    """(length, class) of the pieces of a document: whole sequences, then pieces that fill 1/k of one.

    A rest that would leave over ``spare`` of its sequence unused is cut to the share of the next class.
    """
    while tokens >= capacity:
        yield capacity, 1
        tokens -= capacity
    while tokens:
        share = capacity // tokens
        if share * tokens >= (1 - spare) * capacity:
            yield tokens, share
            return
        piece = capacity // (share + 1)
        yield piece, share + 1
        tokens -= piece


class HarmonicPacker:
    """Fills sequences class by class; every sequence is a list of (document row, start, ids)."""

    def __init__(self, capacity: int):
        self.capacity, self.open = capacity, {}

    def add(self, document: tuple, ids: np.ndarray) -> Iterator[list]:
        start = 0
        for length, share in cut_lengths(ids.size, self.capacity):
            pieces = self.open.setdefault(share, [])
            pieces.append((document, start, ids[start:start + length]))
            start += length
            if len(pieces) == share:
                yield self.open.pop(share)

    def rest(self) -> Iterator[list]:
        """What is left at the end, joined and cut into full sequences, then into powers of two."""
        pieces = [x for share in sorted(self.open) for x in self.open[share]][::-1]
        left = sum(ids.size for _, _, ids in pieces)
        while left:
            room = min(self.capacity, 1 << (left.bit_length() - 1))
            left, sequence = left - room, []
            while room:
                document, start, ids = pieces.pop()
                if ids.size > room:
                    pieces.append((document, start + room, ids[room:]))
                sequence.append((document, start, ids[:room]))
                room -= sequence[-1][2].size
            yield sequence


def pack_documents(documents: DataFrame, ranks_file: str, capacity: int = 1024, end_token: int = 0,
                   added_tokens: dict[str, int] | None = None) -> DataFrame:
    """The pieces of all documents (doc_id, text) in sequences of at most ``capacity`` tokens, a power of two.

    Each document's ids, followed by ``end_token``, are cut into pieces. ``start`` is where a piece begins in its
    document, ``offset`` where it begins in its sequence, ``tokens`` its ids as little-endian unsigned 32-bit
    numbers. A null or empty text is the end token alone. Repeated rows are packed each. ``ranks_file`` is the
    tokenizer's rank file, which the driver reads. ``added_tokens`` get their ids where a text holds them; without
    them, such markers are ordinary text.
    """
    with open(ranks_file, encoding="ascii") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    narrow = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    kind = dict(narrow.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer, rows, size = Encoder(shared.value, added_tokens), HarmonicPacker(capacity), [], 0
        number = TaskContext.get().partitionId() << 36
        id_type = None

        def placed(sequence: list) -> int:
            nonlocal number
            offset = 0
            for (doc_id, total), start, ids in sequence:
                rows.append((doc_id, start, ids.size, total, number, offset, ids.tobytes()))
                offset += ids.size
            number += 1
            return offset

        def flushed() -> pa.RecordBatch:
            columns = [list(c) for c in zip(*rows, strict=True)]
            rows.clear()
            types = [id_type, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        for batch in batches:
            id_type = batch.column(0).type
            for first, end, data, offsets in text_slices(batch.column(1)):
                ids, places = encode(data, offsets)
                doc_ids = batch.column(0).slice(first, end - first).to_pylist()
                for doc_id, a, b in zip(doc_ids, places[:-1].tolist(), places[1:].tolist(), strict=True):
                    own = np.append(ids[a:b], np.uint32(end_token))
                    for sequence in packer.add((doc_id, own.size), own):
                        size += placed(sequence)
                if size > 1 << 20:
                    yield flushed()
                    size = 0
        for sequence in packer.rest():
            placed(sequence)
        if rows:
            yield flushed()

    names = ["doc_id", *(x.split()[0] for x in PIECES.split(", "))]
    return narrow.mapInArrow(run, f"doc_id {kind}, {PIECES}")
