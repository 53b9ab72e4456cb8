"""Resolving recipient spellings into people.

A recipient cell may hold one name or several joined by ``;``, with academic titles
(``Drs.``, ``dr.``, ``Ir.`` before the name; ``, M.Si.``, ``, S.Kom.`` after it), odd case and
padding.  Each name is reduced to a key: titles removed, white space squashed, lower case.
A shortened key is the person whose full name it fits, if both have used the same e-mail address and
no other name there fits (``budi s.`` and ``budi santoso``).  People who merely share an office mailbox
stay apart.  These links form a graph and its connected components are the people.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attendlens.functions.text import blank_to_null, squash_spaces, strip_spaces
from attendlens.operators.graph import star_components
from attendlens.operators.numbering import number_rows

# Titles written before a name; other short words with a full stop are initials.
LEADING_TITLE = r"^(?i:(?:dr|drg|drs|dra|ir|prof|h|hj)\.\s*)+"
# Degrees written after a name follow its first comma (", M.Si.", ", S.Kom., M.M.").
TRAILING_DEGREES = r",.*$"


def name_key(name: Column) -> Column:
    """Lower-case name without titles or degrees; NULL when nothing is left."""
    bare = F.regexp_replace(F.regexp_replace(strip_spaces(name), TRAILING_DEGREES, ""), LEADING_TITLE, "")
    return blank_to_null(F.lower(squash_spaces(bare)))


def name_mentions(rows: DataFrame, recipient: str, email: str) -> DataFrame:
    """One row per (recipient cell, name in it) with its key and the row's e-mail address.

    The e-mail only describes a cell holding a single name.
    """
    parts = F.split(F.coalesce(F.col(recipient), F.lit("")), ";")
    exploded = rows.select(
        F.col(recipient).alias("recipient"),
        F.size(parts).alias("__names"),
        F.explode(parts).alias("name"),
        blank_to_null(F.lower(strip_spaces(F.col(email)))).alias("__email"),
    )
    return exploded.select(
        "recipient",
        strip_spaces(F.col("name")).alias("name"),
        name_key(F.col("name")).alias("name_key"),
        F.when((F.col("__names") == 1) & (F.col("__email") != "-"), F.col("__email")).alias("email"),
    ).where(F.col("name_key").isNotNull())


def _full_names(mentions: DataFrame) -> DataFrame:
    """(name_key, full_key): shortened keys and the one full name of their address that they fit."""
    words = F.split("name_key", " ")
    is_short = F.exists(words, lambda word: word.rlike(r"^.$|\.$"))
    initials = F.regexp_replace("name_key", r"(\S)\S*", "$1").alias("initials")
    used = mentions.where(F.col("email").isNotNull()).select("email", initials, "name_key", words.alias("words"), is_short.alias("short")).distinct()
    full = used.where("not short").select("email", "initials", F.col("name_key").alias("full_key"), F.col("words").alias("full_words"))
    stands_for = F.forall(F.zip_with("full_words", "words", lambda whole, part: F.startswith(whole, F.rtrim(part, F.lit(".")))), lambda fits: fits)
    fitting = used.where("short").join(full, ["email", "initials"]).where(stands_for)
    return fitting.groupBy("email", "name_key").agg(F.min("full_key").alias("full_key"), F.max("full_key").alias("other")).where("full_key = other").select("name_key", "full_key")


def resolve(mentions: DataFrame) -> DataFrame:
    """Map every name key to a person: the smallest key among those that name the same one."""
    keys = mentions.select("name_key").distinct()
    ids = number_rows(keys, [F.col("name_key").asc()], id_col="node")
    shortened = _full_names(mentions).join(ids.select("name_key", F.col("node").alias("u")), "name_key")
    edges = shortened.join(ids.select(F.col("name_key").alias("full_key"), F.col("node").alias("v")), "full_key").select("u", "v")
    components = star_components(edges)
    resolved = ids.join(components, "node", "left").withColumn("component", F.coalesce(F.col("component"), F.col("node")))
    names = ids.select(F.col("node").alias("component"), F.col("name_key").alias("person_key"))
    return resolved.join(names, "component").select("name_key", "person_key")
