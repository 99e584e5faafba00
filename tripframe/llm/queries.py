"""Predefined queries over the corpus tables in a data directory, and their shared settings.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, quality), `pages` (page_id,
url, html), `embeddings` (vec_id, embedding, label) and `conversations` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
    zeroifnull,
)

from tripframe.llm.alignment import align_tokenizers
from tripframe.llm.chats import format_chats
from tripframe.llm.embedding_duplicates import find_embedding_duplicates
from tripframe.llm.infilling import Infilling, fill_in_middle, restore_text
from tripframe.llm.inner_products import quantise, top_inner_products
from tripframe.llm.jaccard_join import SimilaritySettings, jaccard_components
from tripframe.llm.language_model import fit_language_model, score_texts
from tripframe.llm.mixing import round_robin_weights, plan_mix
from tripframe.llm.packing import assign_chunks_to_sequences
from tripframe.llm.quality import fit_quality_model, score_quality
from tripframe.llm.sanitising import sanitise
from tripframe.llm.site_templates import extract_main_text
from tripframe.llm.spans import IDENTIFIER_KINDS
from tripframe.llm.token_counts import count_tokens
from tripframe.llm.token_links import TokenizerPair
from tripframe.llm.tokenizing import (
    chunk_documents,
    read_tokenizer_bytes,
    read_tokenizer_json,
)
from tripframe.sources.tables import read_table

MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
# Each model holds out one of the five folds for evaluation.
QUALITY_FOLD, LANGUAGE_MODEL_FOLD = 0, 1


def in_fold(fold: int) -> Column:
    """Return whether the CRC-32 of the `doc_id` string modulo 5 is `fold` (false for a null id)."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(fold)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality model's training labels, excluding the held-out fold."""
    return read_table(spark, data_dir, "labels").where(~in_fold(QUALITY_FOLD))


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in a packed sequence and its token id checksum."""
    chunks = chunk_documents(documents, read_tokenizer_json(TOKENIZER, tokenizer_dir))
    return assign_chunks_to_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template and other boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and connected component in the similarity graph.

    An edge connects two vectors with the same label and a cosine similarity of at least 0.98.
    """
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for every 100th vector.

    Vectors are quantised in steps of 1/1024 before scoring.
    """
    quantised = quantise(col("embedding"), 1024).alias("embedding")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", quantised)
    return top_inner_products(vectors.where(col("vec_id") % 100 == 0), vectors)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix.

    Sources are weighted 1, 2, 3 in round-robin order and repeated for at most 3 epochs.
    """
    mix_plan = plan_mix(
        read_table(spark, data_dir, "documents"), round_robin_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (col("size") * col("repeats")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "repeats"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII identifier counts by kind and all spans to be masked.

    Spans are formatted as kind:start:end. `base_sha256` is a digest of the identifier spans only.
    """

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    kind_names = [kind.name for kind in IDENTIFIER_KINDS]
    return sanitise(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *[
            size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in kind_names
        ],
        sha2(format_spans(filter_spans(*kind_names)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed sequences of at most 2048 tokens."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity (>= 90%) of 3-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return jaccard_components(documents, SimilaritySettings(width=3, percent=90))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained without the held-out fold."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_language_model(documents.where(~in_fold(LANGUAGE_MODEL_FOLD)))
    return score_texts(documents, model).select(
        "doc_id",
        in_fold(LANGUAGE_MODEL_FOLD).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training, dropping duplicates and prefixes of other conversations.

    Conversations over 65,536 turns, too long for any model's context window, are split into parts.
    """
    return format_chats(read_table(spark, data_dir, "conversations"), part_turns=2**16)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out fold."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality_model(documents, training_labels(spark, data_dir))
    return score_quality(documents, model).select(
        "doc_id",
        in_fold(QUALITY_FOLD).alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and score how typical the links are.

    `groups_sha256` is a digest of the aligned token ids, or "" for a document without tokens.
    """

    def hash_groups(groups: Column) -> Column:
        return when(groups != "", sha2(groups, 256)).otherwise("")

    tokenizers = TokenizerPair(
        read_tokenizer_json(BYTE_TOKENIZER, tokenizer_dir),
        read_tokenizer_bytes(PIECE_TOKENIZER, tokenizer_dir),
    )
    documents = read_table(spark, data_dir, "documents")
    aligned = align_tokenizers(documents, tokenizers, store_groups=hash_groups)
    return aligned.documents.withColumnRenamed("groups", "groups_sha256")


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line-level fill-in-the-middle splits with digests of the output and restored text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return fill_in_middle(documents, Infilling(seed=7)).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_text(col("output"), col("form")), 256).alias("restored_sha256"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count each document's bytes and byte-level tokens, flagging token counts above `limit`."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(
        documents, read_tokenizer_json(BYTE_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )
