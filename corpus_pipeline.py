"""Turn raw documents into packed training sequences: language ID, near-deduplication, source mixing, packing.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the
last return rows of `docs` with every column unchanged, including extra columns. The one exception is
a null `doc_id`: it is the join key for stage results, so it is replaced by a hash of the row's text and
source. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col, inline, struct, xxhash64

from earshot.llm.languages import LanguageModel
from earshot.llm.minhash import group_near_duplicates
from earshot.llm.mixing import assign_cyclic_weights, mix_sources
from earshot.llm.packing import pack_documents
from earshot.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from earshot.llm.staging import stage
from earshot.llm.words import word_count

# Minimum fraction of a document's words that must be in known languages, summed over all of them.
MIN_KNOWN_SHARE = 0.5


def _fill_missing_doc_ids(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", coalesce("doc_id", xxhash64("text", "source")))


def _content_hash() -> Column:
    return xxhash64("text", "lang", "source").alias("hash")


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return `doc_id, row` for the lowest-hash row per id, nested in a struct to avoid column name collisions."""
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("hash"))
    nested_df = docs.select("doc_id", _content_hash(), struct("*").alias("row"))
    return (
        nested_df.withColumn("place", row_number)
        .filter("place = 1")
        .select("doc_id", "row")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is mostly outside the languages learned from `lang`.

    A null label does not exclude a row, and if there are no labels, only texts without letters are dropped.
    Each row is classified map-side by its own text, regardless of its id, so no text is shuffled.
    """
    docs = _fill_missing_doc_ids(docs)
    model = LanguageModel.fit(docs)
    is_known = (
        col("known_share") >= MIN_KNOWN_SHARE if model.languages else col("n_words") > 0
    )
    nested_df = docs.select("text", struct("*").alias("row"))
    return model.identify(nested_df, carry="row").filter(is_known).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id from each group of documents sharing 80% of their five-word shingles.

    Texts that are null or have no words are never treated as near-duplicates and are kept.
    """
    docs = _fill_missing_doc_ids(docs)
    duplicate_ids_df = stage(
        group_near_duplicates(docs).filter("NOT kept").select("doc_id").distinct(),
        "copies",
    )
    return (
        _deduplicate_by_id(docs)
        .join(duplicate_ids_df, "doc_id", "left_anti")
        .select("row.*")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source, including null, reaches its target share of the word count.

    Documents are never truncated: each appears once per epoch that uses at least half of it, so up to
    three times, with its original id. Texts without words are dropped, and input rows are deduplicated by id.
    """
    docs = _fill_missing_doc_ids(docs)
    sizes_df = docs.select(
        "doc_id", _content_hash(), "source", word_count().alias("size")
    )
    deduped_df = sizes_df.groupBy("doc_id").agg(
        F.min(struct("hash", "source", "size")).alias("first")
    )
    mix = mix_sources(
        deduped_df.select("doc_id", "first.*"),
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
    )
    repeat_count = F.round(col("taken") / col("size")).cast("int").alias("uses")
    sampled_df = _deduplicate_by_id(docs).join(
        stage(mix.usage().filter("taken > 0").select("doc_id", repeat_count), "uses"),
        "doc_id",
    )
    return sampled_df.select(inline(array_repeat("row", "uses")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the words of every row, including repeated documents, into training sequences. See `pack_documents`."""
    return pack_documents(
        _fill_missing_doc_ids(docs).select("doc_id", word_count().alias("size"))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("mix_sources", mix_to_weights),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a warehouse's `documents` table, writing each result as Parquet and reading it back."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs
