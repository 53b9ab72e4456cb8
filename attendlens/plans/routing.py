"""Suggesting teams for letters that none has been given to yet, learned from past assignments."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attendlens.functions.text import letter_key, strip_spaces, team_key
from attendlens.schema import LETTER, NO, SENDER, SUMMARY, TEAM
from attendlens.sources.outputs import new_run_root, replace_table
from attendlens.sources.tables import read_sheet

SUGGESTIONS = 3
HOLD_OUT_EVERY = 5
#: Size of the hashed vocabulary; the model has this many numbers for each team.
FEATURES = 1 << 14
#: How much a letter's own words count beside how often teams get letters at all.  What suits the
#: data is measured on letters that the first fit leaves out.
TRUSTS = (0.0, 0.1, 0.3, 1.0)


def letters(sheet: DataFrame) -> DataFrame:
    """One row per letter: its smallest serial number, its teams and the words that describe it."""
    team = team_key(F.col(TEAM))
    rows = sheet.select(
        letter_key(F.col(LETTER)).alias("letter"), NO, F.when(~team.isin("", "-"), team).alias("team"), SENDER, "hal", SUMMARY, "tim_kerja_terkait"
    ).where("letter is not null")
    found = rows.groupBy("letter").agg(
        F.min(NO).alias(NO), F.collect_set("team").alias("teams"), *[F.min(c).alias(c) for c in (SENDER, "hal", SUMMARY, "tim_kerja_terkait")]
    )

    def marked(mark: str, parts: Column) -> Column:
        return F.transform(F.coalesce(parts, F.array().cast("array<string>")), lambda part: F.concat(F.lit(mark), part))

    described = F.concat(
        marked("from ", F.array(F.coalesce(strip_spaces(F.col(SENDER)), F.lit("")))),
        marked("about ", F.split(F.lower(F.col("hal")), r"\W+")),
        marked("says ", F.split(F.lower(F.col(SUMMARY)), r"\W+")),
        marked("for ", F.split(F.lower(F.col("tim_kerja_terkait")), r"\s*,\s*")),
    )
    held_out = F.coalesce((F.size("teams") > 0) & (F.col(NO) % HOLD_OUT_EVERY == 0), F.lit(False))
    return found.select("letter", NO, "teams", described.alias("words"), held_out.alias("held_out"))


def _fit(training: DataFrame):
    pairs = training.select("words", F.explode("teams").alias("team"))
    return Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True),
            StringIndexer(inputCol="team", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep"),
            NaiveBayes(),
        ]
    ).fit(pairs)


def _ranked(model, trust: float) -> Column:
    """The likeliest teams, best first, as an array of (score, team), for rows of ``_scored``."""
    names = F.array(*map(F.lit, model.stages[1].labels))
    usual = F.array(*[F.lit(float(p)) for p in model.stages[2].pi.toArray()[: len(model.stages[1].labels)]])
    # Among equal scores the first team in alphabetical order comes first.
    scores = F.zip_with(F.slice("evidence", 1, F.size(names)), usual, lambda found, base: base + trust * (found - base))
    places = F.transform(scores, lambda score, k: F.struct(score.alias("score"), (-k).alias("place")))
    best = F.slice(F.sort_array(places, asc=False), 1, SUGGESTIONS)
    return F.transform(best, lambda b: F.struct(b["score"].alias("score"), F.element_at(names, 1 - b["place"]).alias("team")))


def _scored(model, rows: DataFrame) -> DataFrame:
    found = model.stages[2].transform(model.stages[0].transform(rows))
    return found.select(*rows.columns, vector_to_array("rawPrediction").alias("evidence"))


def letter_routing_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to three teams for each letter without one, and for held-out letters to measure by.

    A naive Bayes model learns from sender, subject, summary and related teams.  Letters whose
    smallest serial number is divisible by 5 are held out and never trained on.
    """
    # Written once, since fitting reads the letters several times.
    found = replace_table(spark, letters(read_sheet(spark, tables_dir)), new_run_root(spark, "letter_routing_suggestions"), "letters")
    training = found.where("not held_out and size(teams) > 0")
    asked = found.where("held_out or size(teams) = 0")
    schema = "letter string, held_out boolean, rank int, team string, score double"
    if training.isEmpty():
        return spark.createDataFrame([], schema)

    trust = 0.0
    fold = F.coalesce(F.col(NO) % HOLD_OUT_EVERY == 1, F.lit(False))
    fitted, tried = training.where(~fold), training.where(fold)
    if not fitted.isEmpty():
        trial = _fit(fitted)
        hit = [F.count_if(F.arrays_overlap(F.transform(_ranked(trial, t), lambda s: s["team"]), "teams")) for t in TRUSTS]
        hits = _scored(trial, tried).agg(*hit).first()
        trust = TRUSTS[hits.index(max(hits))]
    model = _fit(training)
    suggested = _scored(model, asked).select("letter", "held_out", F.posexplode(_ranked(model, trust)).alias("place", "s"))
    return suggested.select("letter", "held_out", (F.col("place") + 1).alias("rank"), "s.team", "s.score")
