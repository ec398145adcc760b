"""Corpus jobs over the tables below a root folder, each a function of (spark, root).

They read ``documents``, ``benchmark``, ``labels``, ``pages`` and ``embeddings``,
apply one operator with its production settings to the whole table, and return
one row for each of its rows, with digests in place of long texts and lists.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import decontamination, lexical_search, main_text, near_duplicates, repeated_bytes, repeated_passages, similar_vectors, source_mix, token_files, toxicity, url_rules, warc
from touchline.session import run_dir
from touchline.sources.tables import read_table

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

# The tokenizer's file below the folder of tokenizers, its vocabulary and end id.
TOKENIZER, VOCABULARY, END_ID = "word_bpe_49k.json", 49_408, 1


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def run_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Share of each document that repeats windows of benchmark items."""
    # Twenty times the hits against all words: the share in whole numbers.
    found = decontamination.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def run_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and describe each from what was written."""
    path = run_dir(spark, "tokens")
    token_files.write_tokens(read_table(spark, root, "documents"), path, tokenizer_file(), VOCABULARY, END_ID, words_apart=True)
    return token_files.read_index(spark, path)


def run_url_rules(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by the rules for its host and path."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_rules.judge(read_table(spark, root, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict", "url")


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of the sources by weight takes from each document."""
    return source_mix.mix(read_table(spark, root, "documents"))


def learned_toxicity(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Model from the labelled documents outside the fifth that is held out."""
    taught = labels.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("_labelled"), "toxic")
    # Labels grow with the corpus, so they are never broadcast.
    return toxicity.fit(documents.select("doc_id", "text").join(taught.hint("merge"), F.col("doc_id") == F.col("_labelled")))


def held_out(doc_id):
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    documents = read_table(spark, root, "documents")
    model = learned_toxicity(documents, read_table(spark, root, "labels"))
    scored = toxicity.score(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_warc(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, equal payloads once, and list the records read back."""
    path = run_dir(spark, "warc")
    warc.write_archives(read_table(spark, root, "pages"), path, "2026-01-01T00:00:00Z")
    return warc.read_archives(spark, path, payloads=False).drop("payload")


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document also has."""
    cut = repeated_passages.remove_repeats(read_table(spark, root, "documents"), digest=True)
    return cut.withColumnRenamed("kept", "kept_sha256")


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group documents of similarity 0.75 or more and keep the first of each group."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def run_similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Link embeddings of cosine 0.95 or more and keep the first of each group."""
    return similar_vectors.similar_vectors(read_table(spark, root, "embeddings"))


def run_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Cut strings of 50 bytes or more that an earlier document also has."""
    cut = repeated_bytes.remove_repeated_bytes(read_table(spark, root, "documents"), digest=True)
    return cut.withColumnRenamed("kept", "kept_sha256")


def run_lexical_search(spark: SparkSession, root: str) -> DataFrame:
    """Rank all documents for every benchmark item and return the best 20 of each."""
    return lexical_search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def run_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, without the furniture of its site."""
    texts = main_text.main_texts(read_table(spark, root, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
