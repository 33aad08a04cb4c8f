"""Cleaning a text corpus for training and turning it into tokens.

Toxic documents, near-duplicates and documents that hold benchmark items are
left out, then the rest is encoded.  Every stage works on all that the stage
before it kept; its result is written to shared storage and read again, so a
lost executor costs no earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.byte_bpe import token_digests
from slotwise.llm.common import read_table
from slotwise.llm.decontamination import find_contamination
from slotwise.llm.near_duplicates import near_duplicate_groups
from slotwise.llm.toxicity import score_toxicity, train_toxicity, training_rows
from slotwise.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by a model learned from the labelled ones."""
    labelled = training_rows(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    scored = score_toxicity(docs, train_toxicity(labelled), out="_toxicity")
    return scored.where(F.col("_toxicity") < 0.5).drop("_toxicity")


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents, stored with a number of their own (``_row``): ids may be null or repeated."""
    folder = new_run_dir(spark, "numbered_documents")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: one with the smallest id, or any if none has an id."""
    rows = _numbered(spark, docs)
    groups = near_duplicate_groups(rows, id_col="_row").join(rows.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("_first")
    kept = groups.groupBy("component_id").agg(first).select("_first._row")
    return rows.join(kept, "_row", "left_semi").drop("_row")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    rows = _numbered(spark, docs)
    found = find_contamination(rows, read_table(spark, tables_dir, "benchmark"), id_col="_row")
    return rows.join(found.select("_row").distinct(), "_row", "left_anti").drop("_row")


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token counts and digests of the documents that remain."""
    return token_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
