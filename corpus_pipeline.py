"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps, with the columns of ``documents``; the last returns where each piece of
them lies in the packed sequences.  ``run`` writes each stage's result as Parquet
and hands what was written to the next, so a failed run loses one stage at most.
Empty tables, null texts and repeated rows pass through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import jobs
from postlens.llm.contamination import contaminated
from postlens.llm.packing import pack_documents
from postlens.llm.quality import good_documents
from postlens.llm.secrets import find_secrets, without_spans
from postlens.llm.simhash import near_duplicates
from postlens.session import new_work_dir


def _stored(found: DataFrame, folder: str) -> DataFrame:
    """``found`` as a written table, whose size Spark knows when it plans a join."""
    found.write.parquet(folder)
    return found.sparkSession.read.parquet(folder)


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def _keyed(docs: DataFrame, folder: str) -> DataFrame:
    """Each row of ``docs`` as ``row``, and as ``key`` where it is stored, as ids may be null or repeated.

    The key is a hash of the file's path and the place in it; documents that aren't read
    from files are stored in ``folder`` first.
    """
    stored = docs if docs.inputFiles() else _stored(docs, f"{folder}/rows")
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("line"))
    return stored.select(F.struct("*").alias("row"), place.alias("key"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id; null ids come last."""
    folder = new_work_dir(spark, "near-duplicates")
    rows = _keyed(docs, folder)
    named = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("id"), "key")
    groups = near_duplicates(rows.select(named.alias("key"), "row.text"), folder, words=3, max_bits=2, id_col="key")
    copies = groups.where("doc_id.key <> component_id.key").select("doc_id.key")
    return rows.join(_stored(copies, f"{folder}/copies"), "key", "left_anti").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    folder = new_work_dir(spark, "contamination")
    rows = _keyed(docs, folder)
    leaks = contaminated(rows.select("key", "row.text"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"), folder, id_col="key")
    leaks = _stored(leaks.select(F.col("doc_id").alias("key")).distinct(), f"{folder}/leaks")
    return rows.join(leaks, "key", "left_anti").select("row.*")


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with ``[secret]`` in place of every secret and ``n_chars`` to match."""
    folder = new_work_dir(spark, "secret-ledger")
    rows = _keyed(docs, folder)
    found = find_secrets(rows.select("key", "row.text"), folder, id_col="key").where(F.size("spans") > 0).select(F.col("doc_id").alias("key"), "spans")
    joined = rows.join(_stored(found, f"{folder}/spans"), "key", "left")
    clean = without_spans(F.col("row.text"), F.col("spans"), "[secret]")
    changed = {"text": clean, "n_chars": F.length(clean).cast(docs.schema["n_chars"].dataType)}
    columns = [F.when(F.col("spans").isNotNull(), changed[c]).otherwise(F.col(f"row.{c}")).alias(c) if c in changed else F.col(f"row.`{c}`") for c in docs.columns]
    return joined.select(columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    pieces = pack_documents(docs, jobs.tokenizer_json("byte_bpe_50k.json"), new_work_dir(spark, "packing"), jobs.END_ID)
    return pieces.drop("ids")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret removal", remove_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored ``documents``."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = _stored(stage(spark, docs, tables_dir), f"{folder}/stage-{i}")
    return docs
