"""Names that are nearly spelled alike, found through the texts that are left when characters are taken out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without(text: str, place: str) -> Column:
    """The text without the character at a place (from 1); place 0 takes none."""
    return F.when(F.col(place) == 0, F.col(text)).otherwise(
        F.concat(F.substring(text, F.lit(1), F.col(place) - 1), F.substring(text, F.col(place) + 1, F.length(text))))


def _starts_run(text: str, place: str) -> Column:
    """Taking any character out of a run of equal ones leaves the same text, so only the first one's place is used."""
    return (F.col(place) <= 1) | (F.substring(text, F.col(place), F.lit(1)) != F.substring(text, F.col(place) - 1, F.lit(1)))


def _shortened(names: DataFrame, column: str) -> DataFrame:
    """A hash of each text that a name becomes without up to two of its characters, beside the name.

    The places are exploded one after the other, so a row never holds more than one name's list of places.
    """
    first = names.select(column, F.explode(F.sequence(F.lit(0), F.length(column))).alias("_first")).where(_starts_run(column, "_first"))
    first = first.withColumn("_once", _without(column, "_first"))
    later = F.when((F.col("_first") > 0) & (F.length("_once") >= F.col("_first")), F.sequence("_first", F.length("_once"))).otherwise(F.array().cast("array<int>"))
    second = first.select(column, "_once", F.explode(F.concat(F.array(F.lit(0)), later)).alias("_second")).where(_starts_run("_once", "_second"))
    return second.select(column, F.xxhash64(_without("_once", "_second")).alias("_key"))


def names_within_two_edits(names: DataFrame, candidates: DataFrame) -> DataFrame:
    """name, candidate and edits (1 or 2) for all pairs that up to two insertions, deletions or replacements turn into each other.

    `names` has distinct values of `name`, `candidates` of `candidate`. Two such texts become equal when each loses at most
    two characters, so they meet under that shorter text. Names that only share a genus or a common beginning don't meet.
    Candidates whose length is more than two away from that of every name are left out before that.
    """
    lengths = names.select(F.explode(F.sequence(F.length("name") - 2, F.length("name") + 2)).alias("_length")).distinct()
    near = candidates.join(lengths, F.length("candidate") == F.col("_length"), "left_semi")
    # Each name gives hundreds of texts, which Spark's estimate of a table's size leaves out. So short lists of names are
    # spread over many tasks, and the hint keeps Spark from broadcasting all texts.
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names, near = names.repartition(tasks), near.repartition(tasks)
    met = _shortened(names, "name").join(_shortened(near, "candidate").hint("merge"), "_key")
    edits = F.levenshtein("name", "candidate", 2)  # -1 beyond two
    return met.select("name", "candidate", edits.alias("edits")).where("edits > 0").distinct()
