"""SimHash near-duplicates through an index of fingerprint bytes.

Two 64-bit fingerprints that differ in at most four bits agree in at least four
of their eight bytes. Every set of four byte positions holds one of twenty
sets of three positions (a Turan design), so listing each fingerprint under
its bytes at those twenty sets brings every such pair together somewhere.
Within a list, pairs are first held to the guaranteed number of equal bytes and
then to the bit distance. Long lists are first split by a further byte, which
such pairs have in common as well.

Equal fingerprints are merged before the index is built. A list yields a
spanning forest of its links, never all its pairs, so a group of n copies gives
fewer than 20 n links; connected components then join the forests.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.text_arrays import SPACES, map_texts, owners, word_spans
from shopfloor.operators.components import connected_components

MAX_BITS = 4
SHORT_LIST = 512


def ones_by_bit(hashes: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """How many hashes of each text have each of the 64 bits set; a text's hashes run from its head to the next.

    The same bit of all eight bytes is added up at once, in runs of at most 255 hashes, so that no byte overflows.
    """
    runs = -(-np.diff(np.append(heads, hashes.size)) // 255)
    first = np.cumsum(runs) - runs
    starts = np.repeat(heads - 255 * first, runs) + 255 * np.arange(runs.sum())
    ones = np.empty((heads.size, 8, 8), np.int32)
    for bit in range(8):
        sums = np.add.reduceat(hashes >> np.uint64(bit) & np.uint64(0x0101010101010101), starts)
        ones[:, :, bit] = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8), first, axis=0, dtype=np.int32)
    return ones.reshape(-1, 64)


def fingerprints(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and the SimHash ``fingerprint`` (a long) of every text, over its shingles of lower-cased words.

    A text of fewer words is one shingle; one without words has fingerprint zero.
    """

    def measure(data: np.ndarray, offsets: np.ndarray) -> list:
        data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
        starts, ends, word_offsets = word_spans(data, offsets)
        kept = ~SPACES[data]
        kept[ends[ends < data.size]] = True  # one white space after each word, or the next text's first byte
        places = np.cumsum(kept) - kept
        joined = np.where(SPACES[data], np.uint8(32), data)[kept].tobytes()
        starts, ends = places[starts], places[ends - 1] + 1
        counts = np.diff(word_offsets)
        text = owners(word_offsets)
        first = np.flatnonzero(np.arange(starts.size) <= np.maximum(word_offsets[1:] - shingle, word_offsets[:-1])[text])
        last = np.minimum(first + shingle, word_offsets[1:][text[first]]) - 1
        spans = zip(starts[first].tolist(), ends[last].tolist(), strict=True)
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in spans), np.uint64, first.size)
        found = np.zeros(counts.size, np.uint64)
        if first.size:
            filled = np.flatnonzero(counts)
            heads = np.searchsorted(text[first], filled)
            ones = ones_by_bit(hashes, heads)
            total = np.diff(np.append(heads, first.size))
            found[filled] = np.packbits(2 * ones > total[:, None], axis=1, bitorder="little").view(np.uint64).ravel()
        return [found.view(np.int64)]

    return map_texts(documents, "fingerprint bigint", measure)


def index_positions() -> list[tuple[int, ...]]:
    """Twenty sets of three byte positions, of which every set of four positions holds one."""
    groups = [(0, 1, 2), (3, 4, 5), (6, 7)]
    inside = [three for group in groups for three in combinations(group, 3)]
    across = [(*two, one) for i, group in enumerate(groups) for two in combinations(group, 2) for one in groups[(i + 1) % 3]]
    return inside + across


def _signed_mask(positions: tuple[int, ...]) -> int:
    mask = sum(0xFF << (8 * p) for p in positions)
    return mask - (1 << 64) if mask >> 63 else mask


def spanning_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a list which are connected by steps of at most ``max_bits`` bits."""
    left, right, rest, reached = [], [], np.arange(prints.size), []
    while rest.size:
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        at = reached.pop()
        apart = prints[rest] ^ prints[at]
        equal_bytes = (apart.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        near = (equal_bytes >= 8 - max_bits) & (np.bitwise_count(apart) <= max_bits)
        found = rest[near]
        left.append(np.full(found.size, at))
        right.append(found)
        reached.extend(found)
        rest = rest[~near]
    return (np.concatenate(left), np.concatenate(right)) if left else (rest, rest)


def links_in_list(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``spanning_links``, where long lists are split by each byte that varies while such a byte must be equal too.

    Links of different parts may join the same fingerprints again.
    """
    bytes_of = prints.view(np.uint8).reshape(-1, 8)
    varied = np.flatnonzero((bytes_of != bytes_of[:1]).any(axis=0))
    if prints.size <= SHORT_LIST or 8 - varied.size >= 8 - max_bits:
        return spanning_links(prints, max_bits)
    left, right = [], []
    for position in varied:
        order = np.argsort(bytes_of[:, position], kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(bytes_of[order, position])) + 1):
            a, b = links_in_list(prints[part], max_bits)
            left.append(part[a])
            right.append(part[b])
    return np.concatenate(left), np.concatenate(right)


def _linked_lists(max_bits: int):
    """A task function over rows (key, fingerprint, doc) sorted by key: the links within each key's list."""

    def run(batches):
        held = None
        for batch in batches:
            table = np.column_stack([c.to_numpy() for c in batch.columns])
            table = table if held is None else np.concatenate([held, table])
            cut = np.searchsorted(table[:, 0], table[-1, 0]) if len(table) else 0
            held = table[cut:]
            yield links(table[:cut])
        if held is not None:
            yield links(held)

    def links(table):
        found = [np.zeros((0, 2), np.int64)]
        edges = np.append(np.flatnonzero(np.diff(table[:, 0], prepend=table[:1, 0] - 1)), len(table)) if len(table) else []
        sizes = np.diff(edges)
        for i in np.flatnonzero(sizes > 1):
            rows = table[edges[i]:edges[i + 1]]
            a, b = links_in_list(np.ascontiguousarray(rows[:, 1]).view(np.uint64), max_bits)
            found.append(np.column_stack([rows[a, 2], rows[b, 2]]))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(found).T], names=["a", "b"])

    return run


def near_duplicates(documents: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents`` (doc_id, text).

    Fingerprints that differ in at most ``max_bits`` (0 to 4) bits are linked; ``component_id`` is the smallest
    doc_id that links reach, the document's own included. Null and empty texts share fingerprint zero. Rows
    without doc_id get the component of their fingerprint but give it no name. Repeated rows are kept.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the index finds fingerprints at most {MAX_BITS} bits apart, not {max_bits}")
    prints = fingerprints(documents, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc")).where("doc is not null").checkpoint()
    value = F.col("fingerprint")
    keys = F.array(*(F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(_signed_mask(p)).cast("long")))
                     for i, p in enumerate(index_positions())))
    links = (distinct.select(F.explode(keys).alias("key"), "fingerprint", F.col("doc").cast("long"))
             .repartition("key").sortWithinPartitions("key", "fingerprint")
             .mapInArrow(_linked_lists(max_bits), "a bigint, b bigint"))
    linked = links.distinct().checkpoint()
    nodes = linked.select(F.explode(F.array("a", "b")).alias("doc"))
    groups = connected_components(nodes, "doc", linked, "a", "b")
    named = (distinct.join(groups, "doc", "left")
             .select("fingerprint", F.coalesce("component", "doc").alias("component_id")))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
