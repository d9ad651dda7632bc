"""Reading one large CSV file with many tasks, although quoted fields run over several lines.

Spark deals a text file to tasks in blocks of lines, but a line may lie inside a quoted field, where it only looks like
a record. Quotes decide: they come in pairs, so a line starts a record if the number of quotes before it in the file
is even. One pass counts the quotes of every block; a running total over the blocks, a few numbers each, then tells
every task how its block begins. A second pass joins lines to records, and those that run over the end of a block are
put together from their parts. Spark's own parser takes the records apart.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.sources.files import null_markers

# Workers need only numpy and pyarrow to join lines.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CSV_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n"}


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[str, int], pa.Array, np.ndarray]]:
    """For each block in a batch of (path, block, value): its key, its lines, and whether their quotes are odd."""
    blocks = batch.column(1).to_numpy()
    paths = batch.column(0).dictionary_encode()
    new = np.flatnonzero(np.diff(blocks, prepend=-1) | np.diff(paths.indices.to_numpy(), prepend=-1))
    odd = pc.count_substring(batch.column(2), '"').to_numpy(zero_copy_only=False) % 2
    for start, end in zip(new, np.append(new[1:], len(batch))):
        yield (batch.column(0)[start].as_py(), int(blocks[start])), batch.column(2).slice(start, end - start), odd[start:end]


def _count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(path, block, odd, starts_even, starts_odd): whether a block has an odd number of quotes, and whether a record
    starts in it after an even or odd number of quotes before the block."""
    found: dict[tuple[str, int], list[int]] = {}
    for batch in batches:
        for key, _, odd in _runs(batch):
            state = found.setdefault(key, [0, 0, 0])
            before = (state[0] + np.cumsum(odd) - odd) % 2
            state[1] |= int((before == 0).any())
            state[2] |= int((before == 1).any())
            state[0] = int(state[0] + odd.sum()) % 2
    if found:
        columns = [[path for path, _ in found], [block for _, block in found], *zip(*found.values(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(list(x)) for x in columns],
                                         names=["path", "block", "odd", "starts_even", "starts_odd"])


def _joined_lines(begins: dict):
    """A task function from lines to records; ``begins`` has each block's quote parity and the block that owns its
    first lines, if these go on with an earlier record."""

    def run(batches):
        open_key, lines, owner, is_first = None, [], None, False

        def row(part: int | None) -> tuple:
            return (open_key[0], owner, part, is_first, "\n".join(lines))

        for batch in batches:
            rows = []
            for key, values, odd in _runs(batch):
                if key != open_key:
                    if lines:
                        rows.append(row(open_key[1]))
                    parity, owner = begins[key]
                    open_key, lines, is_first = key, [], False
                before = (parity + np.cumsum(odd) - odd) % 2
                parity = int(parity + odd.sum()) % 2
                texts = values.to_pylist()
                starts = np.flatnonzero(before == 0).tolist()
                lines += texts[:starts[0] if starts else len(texts)]
                for start, end in zip(starts, [*starts[1:], len(texts)]):
                    if lines:  # what goes on from the block before may be one part of several
                        rows.append(row(None if owner == key[1] else key[1]))
                    is_first = key[1] == 0 and owner is None
                    owner, lines = key[1], texts[start:end]
            if rows:
                columns = [pa.array(list(x), t) for x, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["path", "owner", "part", "is_header", "record"])
        if lines:
            columns = [pa.array([x], t) for x, t in zip(row(open_key[1]), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["path", "owner", "part", "is_header", "record"])

    types = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.string()]
    return run


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(record): the text of every record but the headers, from one CSV file or a folder of them, of any size.

    Fields that hold quotes or line breaks are quoted, and quotes inside are doubled. Empty lines between records are
    left out. How Spark cuts the files (``spark.sql.files.maxPartitionBytes``) makes no difference.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), "value")
    counted = lines.mapInArrow(_count_quotes, "path string, block bigint, odd bigint, starts_even bigint, starts_odd bigint")
    begins, parity, owner, last = {}, 0, None, None
    for file, block, odd, *starts in counted.orderBy("path", "block").collect():  # a row for each block
        if file != last:
            parity, owner, last = 0, None, file
        begins[file, block] = (parity, owner)
        owner = block if starts[parity] else owner
        parity ^= odd
    records = lines.mapInArrow(_joined_lines(begins), "path string, owner bigint, part bigint, is_header boolean, record string")
    parts = F.array_sort(F.collect_list(F.struct("part", "record", "is_header")))
    across = records.where("part is not null").groupBy("path", "owner").agg(parts.alias("parts")).select(
        F.array_join(F.transform("parts", lambda x: x.record), "\n").alias("record"),
        F.exists("parts", lambda x: x.is_header).alias("is_header"))
    whole = records.where("part is null").select("record", "is_header").unionByName(across)
    return whole.where(~F.col("is_header") & (F.rtrim(F.col("record"), F.lit("\r")) != "")).select("record")


def read_large_csv(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    """A headed CSV export whose unnamed first column is the row label ``index``, followed by text ``columns``.

    Texts stay as they are, but missing-value markers and empty fields become null.
    """
    schema = ", ".join(f"`{name}` string" for name in ("index", *columns))
    # A carriage return behind the last field belongs to the line's end.
    record = F.regexp_replace("record", "\r$", "")
    parsed = read_csv_records(spark, path).select(F.inline(F.array(F.from_csv(record, schema, CSV_OPTIONS))))
    return parsed.select(F.col("index").cast("long"), *[null_markers(F.col(name)).alias(name) for name in columns])
