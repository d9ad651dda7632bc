"""Recurring lines of documents, found as templates in a tree like those for logs.

A line's path in the tree is its number of words and its leading words, with
words that hold a digit replaced by a wildcard. Within a leaf, lines that agree
in most of their other words form one template, whose differing words are its
variable fields. Lines of templates that stand in many documents are dropped;
near-duplicates count as one document there, so copies do not lose their text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.text_arrays import (
    flat_map_texts, line_spans, owners, repeats_earlier, span_hashes, window_hashes, word_spans)
from shopfloor.llm.simhash import near_duplicates

LEADING_WORDS = 3
LINES_AT_ONCE = 1 << 16
DIGITS = np.isin(np.arange(256), list(b"0123456789"))
WILDCARD = np.uint64(1)


def tree_lines(documents: DataFrame, with_words: bool) -> DataFrame:
    """A row for each line with a word: its number in the text, leaf and line hash; with ``with_words``, also two
    bytes for each word and only the first of equal lines of a text."""

    def measure(data: np.ndarray, offsets: np.ndarray) -> list:
        starts, ends, _ = word_spans(data, offsets)
        line_starts, line_ends, line_offsets = line_spans(data, offsets)
        first, last = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
        digits = np.concatenate([[0], np.cumsum(DIGITS[data])])
        words = np.where(digits[ends] > digits[starts], WILDCARD, span_hashes(data, starts, ends))
        text = owners(line_offsets)
        feeds = np.concatenate([[0], np.cumsum(data == 0x0A)])
        numbers = feeds[line_starts] - feeds[offsets[:-1]][text]
        lines = span_hashes(words, first, last) if words.size else np.zeros(first.size, np.uint64)
        sizes = last - first
        leading = np.zeros(first.size, np.uint64)
        for width in range(1, LEADING_WORDS + 1):
            own = (sizes == width) if width < LEADING_WORDS else (sizes >= width)
            heads = words[first[own][:, None] + np.arange(width)].ravel()
            leading[own] = window_hashes(heads, width)[::width]
        leaves = leading + sizes.astype(np.uint64)
        kept = sizes > 0
        if with_words:
            kept[kept] = ~repeats_earlier(lines[kept], np.concatenate([[0], np.cumsum(kept)])[line_offsets])
        columns = [text[kept], numbers[kept], leaves[kept].view(np.int64), lines[kept].view(np.int64)]
        if with_words:
            short = (words >> np.uint64(48)).astype(np.uint16)
            inside = np.repeat(kept, sizes)  # lines hold all words, in order
            places = np.concatenate([[0], np.cumsum(sizes[kept])]).astype(np.int32) * np.int32(2)
            columns.append(pa.Array.from_buffers(pa.binary(), int(kept.sum()), [None, pa.py_buffer(places), pa.py_buffer(short[inside])]))
        return columns

    return flat_map_texts(documents, "number bigint, leaf bigint, line bigint" + ", words binary" * with_words, measure)


def lines_sharing_parts(tail: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines listed by the words of each of ``parts`` neighbouring parts of their words.

    Gives each line's lists (a column for each part), the lines of all lists in turn, and where each list starts.
    """
    places = np.linspace(0, tail.shape[1], parts, endpoint=False).astype(np.int64)
    factors = np.cumprod(np.full(tail.shape[1], 0x9E3779B97F4A7C15, np.uint64))
    blocks = np.split(tail, range(LINES_AT_ONCE, len(tail), LINES_AT_ONCE))
    keys = np.concatenate([np.add.reduceat((block + np.uint64(1)) * factors, places, axis=1) for block in blocks])
    _, lists, sizes = np.unique(keys, return_inverse=True, return_counts=True)
    lines = np.argsort(lists.ravel(), kind="stable") // parts
    return lists.reshape(keys.shape), lines, np.concatenate([[0], np.cumsum(sizes)])


def templates_in_leaf(words: np.ndarray, documents: np.ndarray, least: int, likeness: float) -> np.ndarray:
    """The row that each line's template formed around, or -1 if its lines' documents add up to under ``least``.

    ``words`` has a row for each distinct line, the most frequent first. Each template forms around the most
    frequent line left and takes those that agree in a share ``likeness`` of the words behind the leading ones.

    Lines that may differ in d words agree in one of d + 1 parts at least, so each line is compared only with those
    that share a part with it.
    """
    tail = words[:, LEADING_WORDS:]
    width = tail.shape[1]
    differing = width - math.ceil(likeness * width)
    if differing == width:
        return np.full(len(words), 0 if documents.sum() >= least else -1)
    template = np.where(documents >= least, np.arange(len(words)), -1)
    lists, lines, starts = lines_sharing_parts(tail, differing + 1)
    left = (np.diff(starts)[lists] > 1).any(axis=1)  # all others are like no other line
    for row in np.flatnonzero(left):
        if left[row]:
            near = np.concatenate([lines[starts[i]:starts[i + 1]] for i in lists[row]])
            near = np.unique(near[left[near]])
            alike = near[(tail[near] == tail[row]).sum(axis=1) >= likeness * width]
            template[alike] = row if documents[alike].sum() >= least else -1
            left[alike] = False
    return template


def line_templates(documents: DataFrame, least_documents: int, likeness: float) -> DataFrame:
    """(leaf, line, template) of all distinct lines whose template may stand in ``least_documents`` documents.

    A document counts here for each of its lines, so the templates' distinct documents are still to be counted.
    A template's name is the hash of the line it formed around.
    """
    distinct = (tree_lines(documents, True).groupBy("leaf", "line")
                .agg(F.count("*").alias("documents"), F.first("words").alias("words")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]).combine_chunks() if held is not None else table
            leaves = table.column(0).to_numpy()
            cut = int(np.searchsorted(leaves, leaves[-1])) if leaves.size else 0
            held = table.slice(cut)
            yield chosen(table.slice(0, cut))
        if held is not None:
            yield chosen(held)

    def chosen(table: pa.Table) -> pa.RecordBatch:
        leaves, lines, counts = (table.column(i).to_numpy() for i in range(3))
        template = np.full(leaves.size, -1)
        if leaves.size:
            heads = np.flatnonzero(np.concatenate([[True], leaves[1:] != leaves[:-1]]))
            edges = np.append(heads, leaves.size)
            for i in np.flatnonzero(np.add.reduceat(counts, heads) >= least_documents):
                rows = slice(edges[i], edges[i + 1])
                words = np.frombuffer(b"".join(table.column(3)[edges[i]:edges[i + 1]].to_pylist()), np.uint16)
                own = templates_in_leaf(words.reshape(edges[i + 1] - edges[i], -1), counts[rows], least_documents, likeness)
                template[rows] = np.where(own < 0, -1, own + edges[i])
        found = template >= 0
        columns = [leaves[found], lines[found], lines[template[found]]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["leaf", "line", "template"])

    return (distinct.repartition("leaf").sortWithinPartitions("leaf", F.desc("documents"), "line")
            .select("leaf", "line", "documents", "words").mapInArrow(run, "leaf bigint, line bigint, template bigint"))


def drop_recurring_lines(documents: DataFrame, least_documents: int = 10, likeness: float = 0.6) -> DataFrame:
    """``documents`` (doc_id, text and any further columns) without recurring lines; every row stays.

    A line recurs if its template stands in ``least_documents`` documents, of which near-duplicates count as one.
    ``dropped_lines`` counts the lines taken out and replaces a column of that name. Null texts stay null and empty
    ones empty. Lines are compared by 64-bit hashes; a leaf holds two bytes for each word of its distinct lines in
    one task.
    """
    key = F.xxhash64("doc_id", "text")
    keyed = documents.select(key.alias("doc_id"), "text")
    groups = near_duplicates(keyed).select("doc_id", "component_id").distinct()
    lines = (tree_lines(keyed, False).join(line_templates(keyed, least_documents, likeness), ["leaf", "line"])
             .groupBy("doc_id").agg(F.collect_set(F.struct("template", "number")).alias("lines"))
             .join(groups, "doc_id").select("doc_id", "component_id", F.explode("lines").alias("line"))
             .select("doc_id", "component_id", "line.*").checkpoint())
    recurring = (lines.select("template", "component_id").distinct().groupBy("template").count()
                 .where(F.col("count") >= least_documents))
    gone = (lines.join(recurring, "template", "left_semi")
            .groupBy(F.col("doc_id").alias("__key")).agg(F.collect_set("number").alias("__gone")))
    joined = documents.withColumn("__key", key).join(gone, "__key", "left")
    rest = F.expr("array_join(filter(split(text, '\\n'), (line, i) -> not array_contains(__gone, cast(i as bigint))), '\\n')")
    dropped = F.col("__gone").isNotNull()
    return (joined.withColumn("dropped_lines", F.when(dropped, F.size("__gone")).otherwise(0))
            .withColumn("text", F.when(dropped, rest).otherwise(F.col("text")))
            .select(*(c for c in documents.columns if c != "dropped_lines"), "dropped_lines"))
