"""The operators of this package applied to whole tables, each result reduced to digests that are easy to compare.

Every function takes (spark, tables_dir), where tables_dir holds documents,
labels, pages and embeddings as Parquet.
Vocabulary files are found in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import (
    bpe,
    filter_audit,
    hard_negatives,
    jaccard_join,
    language_id,
    order_minhash,
    packing,
    quality_model,
    quality_rules,
    secret_scan,
    token_store,
    toxicity,
    url_filter,
)
from paylens.llm.tables import read_table
from paylens.llm.token_ids import tokenizer_file
from paylens.session import scratch_folder

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
GOOD = 0.3
TOXIC = 0.5
URL_RULES = (
    url_filter.UrlRule("allow", "org", "/"),
    url_filter.UrlRule("block", "example.org", "/es/"),
    url_filter.UrlRule("block", "example.org", "/en/1"),
    url_filter.UrlRule("allow", "com", "/fr/"),
    url_filter.UrlRule("block", "com", "/de/"),
)


def fold(folds: int) -> Column:
    """Number of the fold that a document belongs to, from the CRC-32 of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements of every document, and whether the basic and the full set of rules keep it."""
    entries = quality_rules.ledger(read_table(spark, tables_dir, "documents"))
    return entries.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.passes(quality_rules.POLICIES["base-1"])).alias("base_failed"),
        quality_rules.passes(quality_rules.POLICIES["prose-1"]).alias("kept"),
        "failed",
    )


def bpe_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and hash of the token ids of every document, and the hash of the text decoded from them."""
    vocabulary = tokenizer_file(WORD_VOCABULARY)
    encoded = bpe.encode(read_table(spark, tables_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all secrets in every document, with counts and a hash of those of known shape."""
    known = F.filter("secrets", lambda s: s["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secret_scan.scan(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(secret_scan.span_text(known), 256).alias("base_sha256"),
        secret_scan.span_text(F.col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.fit(docs.where(fold(4) != 2))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return url_filter.judge(read_table(spark, tables_dir, "pages"), url_filter.rule_table(spark, URL_RULES))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by equal or nearly equal texts."""
    return jaccard_join.join(read_table(spark, tables_dir, "documents"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training windows."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file(WORD_VOCABULARY))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_model.fit(docs, read_table(spark, tables_dir, "labels").where(fold(5) != 0))
    return quality_model.score(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document before and after an edit, and how alike they are."""
    compared = order_minhash.compare_with_edits(read_table(spark, tables_dir, "documents"))
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents as read back from a token store that is written first."""
    path = scratch_folder(spark, "token-store")
    token_store.write_store(read_table(spark, tables_dir, "documents"), path, tokenizer_file(BYTE_VOCABULARY))
    return token_store.read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels").where(fold(5) != 0))
    return toxicity.score(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, with the labels of every seventh one moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    table = read_table(spark, tables_dir, "embeddings").withColumn("label", moved)
    found = hard_negatives.mine(table, F.col("vec_id") % 100 == 0)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five document filters removes at each step of every order, by source."""
    return filter_audit.audit(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
