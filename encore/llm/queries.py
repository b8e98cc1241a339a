"""The operators applied to the standard tables, each over all rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import (
    audit, byte_pairs, credentials, embeddings, exact, language, masked_lm, packing, pages, pieces, simhash, toxicity,
)
from encore.sources.tables import read_table

TOXIC_FROM = 0.3  # score from which a text counts as toxic
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from all learning, to measure with."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training
    sequences, with a checksum of its ids."""
    docs = read_table(spark, sf_dir, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file(WORD_TOKENIZER))
    marked = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.placed(marked, packing.group_count(docs)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Learned from the labelled documents that are not held out."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.fit_toxicity(read_table(spark, sf_dir, "documents"), labels)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document."""
    score = toxicity.toxicity(F.col("text"), toxicity_model(spark, sf_dir))
    return (read_table(spark, sf_dir, "documents")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in three bits at most."""
    groups = simhash.simhash_groups(read_table(spark, sf_dir, "documents"), bits=3, shingle=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def equal_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with the same text, and which one of each stays."""
    return exact.exact_groups(read_table(spark, sf_dir, "documents"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials found in every document, by kind and place."""
    found = read_table(spark, sf_dir, "documents").select(
        "doc_id", credentials.secret_spans(F.col("text")).alias("found"))
    kind = lambda span: F.substring_index(span, ":", 1)
    count = lambda name: F.size(F.filter("found", lambda s: kind(s) == name)).cast("long")
    base = F.array_join(F.filter("found", lambda s: kind(s) != "random"), ",")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(base, 256).alias("base_sha256"),
                        F.array_join("found", ",").alias("spans"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    text = pages.main_text(F.col("html"), pages.fit_pages())
    return (read_table(spark, sf_dir, "pages").select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well a language model of the corpus predicts each document."""
    return masked_lm.pseudo_likelihood(read_table(spark, sf_dir, "documents"))


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, and which one of
    each is kept."""
    return embeddings.vector_groups(read_table(spark, sf_dir, "embeddings"), 0.95)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from those not held out."""
    docs = read_table(spark, sf_dir, "documents")
    found = language.language(F.col("text"), language.fit_language(docs.where(~held_out(F.col("doc_id")))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text decoded from them."""
    model = pieces.read_model(tokenizer_file(PIECE_MODEL))
    return pieces.encoded_and_decoded(read_table(spark, sf_dir, "documents"), model).select(
        "doc_id", F.size("ids").alias("n_ids"), "ids", "text")


def document_byte_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, and the bytes they decode to, as
    checksums."""
    tokens = byte_pairs.read_ranks(tokenizer_file(BYTE_RANKS))
    return byte_pairs.encoded_bytes(read_table(spark, sf_dir, "documents"), tokens).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five filters remove from each language's documents, in every
    order: four text rules, and E for copies of a document with a smaller id."""
    docs = read_table(spark, sf_dir, "documents")
    facts = audit.with_repeated(docs.select("doc_id", "text", F.col("lang").alias("part"), *[
        fails.alias(name) for name, fails in audit.text_filters(F.col("text")).items()]), "E")
    labels = (read_table(spark, sf_dir, "labels").groupBy("doc_id")
              .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    return audit.filter_audit(facts.join(labels, "doc_id", "left"), list("ABCDE"))
