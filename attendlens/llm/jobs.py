"""The operators of this package as jobs over a folder of tables.

Each job takes the session and the folder that holds ``documents.parquet`` (doc_id, text, lang,
source), ``pages.parquet`` (page_id, url, html), ``benchmark.parquet`` (item_id, text) and
``labels.parquet`` (doc_id, quality, toxic), and runs over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attendlens.llm import decontaminate, language, mixing, neardup, quality, repeats, simhash, surrogates, tokenfiles, urlrules, webpages
from attendlens.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
SURROGATE_KEY = "attendlens"
#: Listed URL rules: host and start of the path, and what to do.
URL_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base counts, perplexity and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return quality.fit_quality(docs).transform(docs).select("doc_id", *quality.COUNTS, "kept", "log_perplexity")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with another one."""
    return repeats.repeated_passages(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each benchmark passage that a document holds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = decontaminate.mark_contaminated(docs, read_table(spark, tables_dir, "benchmark"))
    return marked.select("doc_id", F.inline("contamination"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    extracted = webpages.extract_text(pages, webpages.fit_weights(pages))
    return extracted.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents that language models are tested on, not trained on."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = model.transform(docs.select("doc_id", "text"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "lang_spans")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document to token files and read them back for a digest of each document."""
    return tokenfiles.document_digests(tokenfiles.write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_file()))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to crawl every page, by the listed rules and by rules mined from the labels of
    pages: low quality or toxic ones are unwanted."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    labels = read_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted"))
    mined = urlrules.mine_rules(pages.join(labels, "page_id"))
    return urlrules.judge_urls(pages, URL_RULES, mined).select("page_id", "host", "path", "rule", "verdict")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return neardup.near_duplicate_classes(read_table(spark, tables_dir, "documents")).select("doc_id", "class_id")


def surrogate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal data replaced by surrogates."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, SURROGATE_KEY)


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the component that links of close ones put it in."""
    return simhash.simhash_components(read_table(spark, tables_dir, "documents"))
