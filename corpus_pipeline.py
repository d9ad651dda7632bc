"""From raw documents to packed training sequences, in five stages.

Each stage gets the documents that the stage before it kept, and all but the
last return them with the same columns. ``run`` writes every stage's result as
Parquet in the shared work folder, so a lost executor costs at most one stage.

Rows are told apart by doc_id; rows without one are never dropped. Columns
besides doc_id and text are passed through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import benchmark_leaks, line_templates, packing, quality, simhash
from shopfloor.llm.jobs import tokenizer_file
from shopfloor.session import ensure_checkpoint_dir, fresh_dir
from shopfloor.sources.tables import read_table


def _without(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    return documents.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)


def keep_good_quality(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that the quality classifier, learnt from the labelled ones, rejects."""
    ensure_checkpoint_dir(spark)
    scores = quality.score_quality(documents, read_table(spark, source_dir, "labels"))
    return _without(documents, scores.where("predicted = 0"))


def drop_boilerplate(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Takes lines that recur across documents out of the texts; every document stays."""
    return line_templates.drop_recurring_lines(documents).select(documents.columns)


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keeps the document with the smallest doc_id; repeated rows go, too."""
    ensure_checkpoint_dir(spark)
    groups = simhash.near_duplicates(documents, shingle=4, max_bits=4)
    kept = _without(documents, groups.where("component_id != doc_id")).withColumn("__text", F.xxhash64("text"))
    return kept.dropDuplicates(["doc_id", "__text"]).select(documents.columns)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return _without(documents, benchmark_leaks.benchmark_leaks(documents, read_table(spark, source_dir, "benchmark")))


def pack(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Tokenises the documents and packs them into sequences of 1,024 tokens."""
    return packing.pack_documents(documents, tokenizer_file("byte_bpe_50k.tiktoken"),
                                  added_tokens=packing.read_added_tokens(tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The packed sequences of the table ``documents`` in ``source_dir``."""
    ensure_checkpoint_dir(spark)
    documents = read_table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        folder = fresh_dir(spark, f"corpus-stage-{number}")
        stage(spark, documents, source_dir).write.parquet(folder)
        documents = spark.read.parquet(folder)
    return documents
