"""Corpus queries with production settings. Each takes a Spark session and a warehouse directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, equal_null, lit

from earshot.llm.collisions import group_similar_vectors
from earshot.llm.interpolation import score_texts
from earshot.llm.languages import LanguageModel
from earshot.llm.minhash import group_near_duplicates
from earshot.llm.mixing import assign_cyclic_weights, mix_sources
from earshot.llm.odd_sketches import SketchConfig
from earshot.llm.packing import pack_documents
from earshot.llm.shards import plan_shards
from earshot.llm.token_counts import count_tokens, resolve_tokenizer_path
from earshot.llm.words import word_count
from earshot.sources.storage import join_path, scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 16
CONTEXT_TOKENS = 1_024


def read_corpus_table(
    spark: SparkSession, warehouse_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read `<warehouse_dir>/<table_name>.parquet`."""
    return spark.read.parquet(join_path(warehouse_dir, f"{table_name}.parquet"))


def _is_held_out(num_folds: int) -> Column:
    return equal_null(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds, lit(1)
    )


def language_model_scores(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on 80% of the documents."""
    scores, _ = score_texts(
        read_corpus_table(spark, warehouse_dir), learn_from=~_is_held_out(5)
    )
    metric_cols = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    ]
    return scores.select("doc_id", (~col("learned")).alias("held_out"), *metric_cols)


def document_languages(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Predict each document's primary language and language proportions, training on two thirds of the labels."""
    docs = read_corpus_table(spark, warehouse_dir)
    predictions = LanguageModel.fit(docs.filter(~_is_held_out(3))).identify(docs)
    return predictions.select(
        "doc_id",
        _is_held_out(3).alias("held_out"),
        "lang_pred",
        "score",
        "languages",
        "shares",
    )


def source_mix(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mixture, with at most three epochs per source."""
    docs = read_corpus_table(spark, warehouse_dir)
    return mix_sources(
        docs.withColumn("size", word_count()),
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
    ).usage()


def near_duplicate_documents(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Cluster documents with Jaccard similarity >= 0.8 on four-word shingles, and pick one to keep per cluster."""
    return group_near_duplicates(
        read_corpus_table(spark, warehouse_dir), SketchConfig(shingle_words=4)
    )


def shard_manifest(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size; `slot` is the position within the shard."""
    manifest, slot_map = plan_shards(
        read_corpus_table(spark, warehouse_dir),
        scratch_path(spark, "slot-maps"),
        SHARDS,
    )
    return manifest.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def packed_sequences(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each document's placements in packed training sequences of 512 to 8,192 words."""
    return pack_documents(
        read_corpus_table(spark, warehouse_dir).withColumn("size", word_count())
    )


def document_token_counts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(
        read_corpus_table(spark, warehouse_dir),
        resolve_tokenizer_path("byte_bpe_50k.json"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_embeddings(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Cluster embeddings linked by cosine similarity >= 0.9, and pick one to keep per cluster."""
    return group_similar_vectors(read_corpus_table(spark, warehouse_dir, "embeddings"))
