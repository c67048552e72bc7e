"""Ready-to-run jobs over the stored tables ``documents``, ``pages``, ``labels`` and ``benchmark``.

Each takes ``(spark, tables_dir)`` and returns one row per document, page or
piece with short digests of what its operator produced.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.contamination import contaminated
from postlens.llm.html_text import extract_text
from postlens.llm.language import detect_language
from postlens.llm.neighbours import nearest_neighbours
from postlens.llm.packing import pack_documents
from postlens.llm.quality import quality_scores
from postlens.llm.secrets import RULES, find_secrets
from postlens.llm.simhash import near_duplicates
from postlens.llm.sketches import edited_fingerprints
from postlens.llm.token_counts import token_counts
from postlens.llm.token_files import read_token_files, write_token_files
from postlens.session import new_work_dir

#: Closes every document in token files and packed sequences.
END_ID = 1


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    return token_counts(documents(spark, tables_dir), tokenizer_json("byte_bpe_50k.json"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and digest each document's ids."""
    folder = new_work_dir(spark, "token-files")
    write_token_files(documents(spark, tables_dir), tokenizer_json("word_bpe_49k.json"), folder, END_ID)
    stored = read_token_files(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    folder = new_work_dir(spark, "packing")
    pieces = pack_documents(documents(spark, tables_dir), tokenizer_json("byte_bpe_50k.json"), folder, END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near copies."""
    found = near_duplicates(documents(spark, tables_dir), new_work_dir(spark, "near-duplicates"), words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_fingerprint_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint beside that of an edited version and of the next document."""
    return edited_fingerprints(documents(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones; the rest are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = detect_language(documents(spark, tables_dir), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document: how many of each basic kind, a digest of those, and where all lie."""
    found = find_secrets(documents(spark, tables_dir), new_work_dir(spark, "secret-ledger"))
    basic = [rule.kind for rule in RULES[:3]]
    of = lambda kinds: F.filter("spans", lambda span: span["kind"].isin(kinds))
    joined = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
    counts = [F.size(of([kind])).cast("bigint").alias(f"n_{kind}") for kind in basic]
    return found.select("doc_id", *counts, F.sha2(joined(of(basic)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labelled ones; the rest are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    found = quality_scores(documents(spark, tables_dir), labels, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how well it matches."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return contaminated(documents(spark, tables_dir), benchmark, new_work_dir(spark, "contamination"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), new_work_dir(spark, "neighbours"))
