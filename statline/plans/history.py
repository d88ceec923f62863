"""Every version the clean box scores have had, with its period of validity.

A later line of a game replaces the clean row of a player only if its export
index is smaller, so each key has one version per new smallest index.  With
the periods stored, the clean table of any past moment can be read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statline.functions import parse_minutes
from statline.operators import without_ids
from statline.plans.cleaning import BOX_SCORE_KEY, CLEAN_BOX_SCORES_CTE, clean_lines
from statline.schemas import CLEAN_BOX_SCORE_COLUMNS


def clean_box_score_history(raw: DataFrame) -> DataFrame:
    """One clean row per version of a (player_name, game_id), with row_id, valid_from and valid_to.

    valid_from is when the line landed, valid_to when the next version did;
    it is NULL for the current one.  Lines of a key that land at the same
    moment count together.  Versions are found on keys and indexes alone,
    and whole lines are never shuffled: the row_ids of lines that were never
    a version, and the ends of past versions, are sent to the tasks that read
    the lines.  Both are few, as only repeated lines have them.
    """
    played = raw.filter(parse_minutes("min") > 0)
    landed = played.groupBy(*BOX_SCORE_KEY, "loaded_at").agg(F.min("row_id").alias("row_id"))
    order = Window.partitionBy(*BOX_SCORE_KEY).orderBy("loaded_at")
    earlier = F.min("row_id").over(order.rowsBetween(Window.unboundedPreceding, -1))
    versions = landed.withColumn("_earlier", earlier).filter(F.col("_earlier").isNull() | (F.col("row_id") < F.col("_earlier")))
    periods = versions.select("row_id", F.lead("loaded_at").over(order).alias("valid_to"))
    others = played.select("row_id").join(periods.select("row_id"), "row_id", "left_anti")
    lines = clean_lines(without_ids(played, others), "loaded_at").withColumnRenamed("loaded_at", "valid_from")
    ended = F.broadcast(periods.filter("valid_to IS NOT NULL"))
    return lines.join(ended, "row_id", "left").select(*CLEAN_BOX_SCORE_COLUMNS, "row_id", "valid_from", "valid_to")


def clean_box_scores_as_of(history: DataFrame, moment: Column | str) -> DataFrame:
    """The clean box scores as they were at a moment (a timestamp without time zone, or its text)."""
    at = F.lit(moment).cast("timestamp_ntz")
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.filter(valid).select(*CLEAN_BOX_SCORE_COLUMNS)


# The same rule over all lines of a key: a version has the smallest index of all that landed up to its moment.
CLEAN_BOX_SCORE_HISTORY_SQL = f"""
WITH {CLEAN_BOX_SCORES_CTE.replace("SELECT row_id, season, game_id", "SELECT row_id, loaded_at, season, game_id")
      .replace("QUALIFY row_number() OVER (PARTITION BY player_name, game_id ORDER BY row_id) = 1",
               "QUALIFY row_id = min(row_id) OVER (PARTITION BY player_name, game_id ORDER BY loaded_at)")
      .replace("* EXCLUDE (row_id),", "*,")}
SELECT * EXCLUDE (row_id, loaded_at), row_id, loaded_at AS valid_from,
  lead(loaded_at) OVER (PARTITION BY player_name, game_id ORDER BY loaded_at) AS valid_to
FROM clean_box"""
