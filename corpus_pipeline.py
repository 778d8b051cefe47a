"""From raw documents to packed training windows, in five stages.

Each stage takes what the one before kept, written to shared storage and read
back, and its decisions take effect: documents without a known language, bad
documents and near copies go, secrets are blanked out, and the rest is packed.
All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import jaccard_join, language_id, packing, quality_model, secret_scan
from paylens.llm.components import stored
from paylens.llm.queries import GOOD, WORD_VOCABULARY
from paylens.llm.tables import read_table
from paylens.llm.token_ids import tokenizer_file


def unused(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` bears it."""
    while name in docs.columns:
        name += "_"
    return name


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text is in a known language, and note that language in ``lang``."""
    model = language_id.fit(read_table(spark, sf_dir, "documents"))
    lang, sure = unused(docs, "lang_found"), unused(docs, "lang_score")
    found = language_id.identify(docs, model, lang, sure).where(F.col(lang) != language_id.UNKNOWN)
    return found.withColumn("lang", F.col(lang)).select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality model finds good."""
    model = quality_model.fit(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    good = unused(docs, "quality_score")
    return quality_model.score(docs, model, good).where(F.col(good) >= GOOD).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document, by doc_id, of each group of near copies.

    Near copies share 80 % of their five-word n-grams. Rows are told apart by id
    and text, so that an id borne by two texts loses only the copy; rows equal
    in both count as one. Rows without an id come after all others.
    """
    row = F.xxhash64("doc_id", "text").alias("row")
    groups = jaccard_join.join(docs.select(row.alias("doc_id"), "text"), share=80, words=5)
    members = groups.select(F.col("doc_id").alias("row"), "component_id").distinct().join(docs.select("doc_id", row).distinct(), "row")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = members.groupBy("component_id").agg(F.min(order).alias("first")).select("first.row")
    whole = docs.select(row, F.struct(*docs.columns).alias("document"))
    return whole.join(first, "row", "left_semi").dropDuplicates(["row"]).select("document.*")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blank out passwords, keys and tokens; every document stays."""
    clean = secret_scan.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def training_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in windows of 4096."""
    return packing.pack(docs, tokenizer_file(WORD_VOCABULARY))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_copies", one_of_each),
    ("secrets", without_secrets),
    ("packing", training_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
