"""Tell players of one name apart by year of birth, and give every row its player.

Only the season statistics list ages.  A player is a normalised name with a
year of birth; rows without an age go to the one player of their name who
was with that team in that season, else in that season, else at all.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.functions import normalize_name
from statline.functions.sql_text import d_norm

#: Table -> its columns of name, season, team and age.
SOURCES = {
    "box_scores": ("player_name", "season", "team", None),
    "season_stats": ("player", "season", "tm", "age"),
    "salaries": ("player_name", "season_start_year", None, None),
}


def _named_rows(raw: DataFrame, name: str, season: str, team: str | None, age: str | None) -> DataFrame:
    born = F.col(season) - F.col(age) if age else F.lit(None)
    return raw.select(
        "row_id", normalize_name(name).alias("normalized_name"), F.col(season).alias("season"),
        (F.col(team) if team else F.lit(None)).cast("string").alias("team"), born.cast("int").alias("born"),
    )


def player_rows(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """For each raw table: (row_id, normalized_name, birth_year, player_key) of all its rows.

    The key is NULL where no player, or more than one, fits.  It holds the
    name and the year of birth, so it stays the same as tables grow.
    Players are looked up once for each name, season and team, not by row.
    """
    rows = {table: _named_rows(tables[table], *columns) for table, columns in SOURCES.items()}
    own = rows["season_stats"].filter("born IS NOT NULL AND normalized_name IS NOT NULL").select("normalized_name", "season", "team", "born").distinct()
    places, key = None, ["normalized_name", "season", "team"]
    for df in rows.values():
        part = df.filter("born IS NULL AND normalized_name IS NOT NULL").select(*key).distinct()
        places = part if places is None else places.unionByName(part)
    found = places.distinct()
    # Of the players that fit, the first and the last born tell whether it is one.
    for i, by in enumerate((key, key[:2], key[:1])):
        fits = own.groupBy(*by).agg(F.min("born").alias(f"first{i}"), F.max("born").alias(f"last{i}"))
        found = found.join(fits, by, "left")
    first, last = (F.coalesce(*[F.col(f"{side}{i}") for i in range(3)]) for side in ("first", "last"))
    found = found.select(*[F.col(c).alias(f"_{c}") for c in key], F.when(first == last, first).alias("_found"))
    out = {}
    for table, df in rows.items():
        same = F.col("born").isNull()
        for c in key:
            same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
        born = F.coalesce("born", "_found").alias("birth_year")
        out[table] = df.join(found, same, "left").select("row_id", "normalized_name", F.when(F.col("normalized_name").isNotNull(), born).alias("birth_year"))
        player = F.when(F.col("birth_year").isNotNull(), F.concat_ws("#", "normalized_name", F.col("birth_year").cast("string")))
        out[table] = out[table].withColumn("player_key", player)
    return out


def player_identities(rows: Mapping[str, DataFrame]) -> DataFrame:
    """One row per player with the rows of each table that are theirs, and one per name for nobody's rows."""
    named = None
    for table, df in rows.items():
        part = df.filter("normalized_name IS NOT NULL").groupBy("normalized_name", "birth_year", "player_key").agg(F.count(F.lit(1)).alias("n"))
        part = part.withColumn("source", F.lit(table))
        named = part if named is None else named.unionByName(part)
    count = lambda table: F.coalesce(F.sum(F.when(F.col("source") == table, F.col("n"))), F.lit(0)).cast("long")
    return named.groupBy("normalized_name", "birth_year", "player_key").agg(
        count("box_scores").alias("box_score_lines"), count("season_stats").alias("season_stats_rows"), count("salaries").alias("salary_rows")
    )


# Each row with a list of the players that fit, most closely first.
PLAYER_IDENTITIES_SQL = f"""
WITH lines AS (
  SELECT 1 AS source, {d_norm('player_name')} AS name, season, team, NULL AS born FROM box_scores WHERE player_name IS NOT NULL
  UNION ALL SELECT 2, {d_norm('player')}, season, tm, season - age FROM season_stats WHERE player IS NOT NULL
  UNION ALL SELECT 3, {d_norm('player_name')}, season_start_year, NULL, NULL FROM salaries WHERE player_name IS NOT NULL),
own AS (SELECT DISTINCT name, season, team, born FROM lines WHERE born IS NOT NULL),
spots AS (
  SELECT s.name, s.season, s.team, list(DISTINCT o.born) FILTER (o.season = s.season AND o.team = s.team) AS with_team,
    list(DISTINCT o.born) FILTER (o.season = s.season) AS in_season, list(DISTINCT o.born) AS ever
  FROM (SELECT DISTINCT name, season, team FROM lines WHERE born IS NULL) s JOIN own o USING (name) GROUP BY ALL),
fitting AS (SELECT name, season, team, coalesce(with_team, in_season, ever) AS fit FROM spots),
given AS (
  SELECT l.source, l.name, coalesce(l.born, CASE WHEN len(f.fit) = 1 THEN f.fit[1] END) AS born
  FROM lines l LEFT JOIN fitting f
    ON l.born IS NULL AND f.name = l.name AND f.season IS NOT DISTINCT FROM l.season AND f.team IS NOT DISTINCT FROM l.team)
SELECT name AS normalized_name, born AS birth_year, name || '#' || born AS player_key, count(*) FILTER (source = 1) AS box_score_lines,
  count(*) FILTER (source = 2) AS season_stats_rows, count(*) FILTER (source = 3) AS salary_rows
FROM given GROUP BY ALL"""
