"""Named corpus queries: functions of ``(spark, folder)`` over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm import (
    fill_in_middle,
    main_text,
    packing,
    repeated_passages,
    repeated_strings,
    shingle_join,
    source_mixing,
    target_resampling,
    token_files,
    toxicity,
    vector_search,
)
from orchard.session import run_folder
from orchard.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token files, read them back and check each document.

    Per document: ids of all documents before it, its number of ids and their CRC-32.
    """
    run = run_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), f"{run}/ids", _tokenizer(), end_id=2)
    token_files.read_token_files(spark, f"{run}/ids").select(
        "doc_id", "shard", "place", "n_ids", F.crc32("ids").alias("ids_crc32")
    ).write.parquet(f"{run}/documents")
    found = spark.read.parquet(f"{run}/documents")
    return found.join(token_files.shard_starts(found), "shard").select(
        "doc_id", (F.col("shard_start") + F.col("place")).alias("start"), F.col("n_ids").alias("n_tokens"), "ids_crc32"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 ids; one row per piece."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), _tokenizer(), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 rows with the highest inner product for every hundredth vector, components scaled by 1024."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", vector_search.integer_vectors(F.col("embedding"), 1024).alias("vector")
    )
    return vector_search.top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors, 10)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """A training order of all documents in which small sources come up to four times as often."""
    mixed = source_mixing.mix_sources(read_table(spark, folder, "documents"), max_repeats=4)
    return mixed.select("doc_id", "source", "repeat", "position", "words")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a classifier that saw no label of the held-out fifth."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(documents, labels.where(~held_out))
    return toxicity.score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of 0.9 or more over 3-word shingles, by component."""
    return shingle_join.near_duplicates(read_table(spark, folder, "documents"), words=3, percent=90)


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps when every 13 words that a document with a smaller id has are removed."""
    kept = repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, with digests of the output and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(read_table(spark, folder, "documents"))
    restored = fill_in_middle.original_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the tenth drawn by it."""
    return target_resampling.resample_to_target(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def unrepeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps when every 400 bytes that occur again anywhere are removed."""
    kept = repeated_strings.remove_repeated_strings(read_table(spark, folder, "documents"), window=400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
