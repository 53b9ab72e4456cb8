"""From raw documents to token files, in five stages.

Each stage takes the documents that the one before kept, as a table with the columns of
``documents``, and returns what goes on.  ``run`` writes every stage's result before the next
one starts, so a stage that fails can start again from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attendlens.llm import decontaminate, jobs, language, mixing, neardup, tokenfiles
from attendlens.sources.outputs import new_run_root, write_table
from attendlens.sources.tables import read_table

#: Least share of letters in spans of a document's main language.
MIN_LANGUAGE_SHARE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or without a main language."""
    model = language.fit_languages(docs.where(~jobs.held_out(F.col("doc_id"))))
    found = model.transform(docs).where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SHARE))
    return found.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return neardup.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    marked = decontaminate.mark_contaminated(docs, read_table(spark, tables_dir, "benchmark"))
    return marked.where(F.size("contamination") == 0).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source meets its target."""
    return mixing.mixed_rows(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token files and return the place and digest of each document in them."""
    return tokenfiles.document_digests(tokenfiles.write_token_files(docs, jobs.tokenizer_file()))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_targets),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over ``documents`` in ``tables_dir`` and return the last one's result."""
    root = new_run_root(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, start=1):
        docs = spark.read.parquet(write_table(stage(spark, docs, tables_dir), root, f"stage-{number}"))
    return docs
