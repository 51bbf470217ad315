"""Team-season feature table and two-sided matchup tables.

Per-team lookups (ratings and averages, rankings, seed, quadrant counts) are
merged once into a single team dimension keyed by (Season, TeamID), so a
matchup table needs four joins instead of ten: the dimension for each side and
the conference records for each direction. Every lookup is unique per key, so
the joins never add or drop matchup rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.schemas import RANK_SYSTEMS, RATING_FEATURES

# Columns the feature table exposes to matchups, in output order.
TEAM_FEATURE_COLUMNS = [
    "last3defensive_efficiency", "rank_avg", "OE", "DE", "clust", "col", "t3_week_rank_avg",
    "ratingschedule_strength_by_other", "overallfree_throw_rate", "Score", "avg_win", "avg_win_by",
    "good_wins", "bad_loss", "wins", "losses", "ConfAbbrev",
]
SIDE_COLUMNS = TEAM_FEATURE_COLUMNS + list(RANK_SYSTEMS) + ["Seed", "quad_wins", "quad_loss"]
CONF_COLUMNS = ["conf_wins_against_A", "conf_wins_against_B", "conf_loss_against_A", "conf_loss_against_B"]


def team_features(ratings: DataFrame, averages: DataFrame, quality: DataFrame, conferences: DataFrame) -> DataFrame:
    """One row per rated (Season, TeamID): ratings, season averages, quality wins, conference.

    ``ratings`` and ``conferences`` are the cleaned, unique-per-key tables; teams with
    no ratings row get no feature row.
    """
    return (ratings
            .join(averages, ["Season", "TeamID"], "left")
            .join(quality, ["Season", "TeamID"], "left")
            .join(conferences.select("Season", "TeamID", "ConfAbbrev"), ["Season", "TeamID"], "left"))


def team_feature_table(features: DataFrame) -> DataFrame:
    """The feature table's published columns: keys, the matchup columns, then the rest."""
    lead = ["Season", "TeamID"] + TEAM_FEATURE_COLUMNS
    rest = [c for c in features.columns if c not in lead]
    return features.select(*lead, *rest)


def team_dimension(features: DataFrame, rankings: DataFrame, seeds: DataFrame, quadrants: DataFrame,
                   feature_columns=None) -> DataFrame:
    """Merge the per-team lookups into one row per (Season, TeamID) seen in any of them.

    Each input is unique per key and owns its columns, so a union followed by one
    grouped ``max`` per column is a full outer join of all four in a single
    partially aggregated shuffle.
    """
    feature_columns = list(feature_columns or TEAM_FEATURE_COLUMNS)
    parts = [
        features.select("Season", "TeamID", *feature_columns),
        rankings.select("Season", "TeamID", *RANK_SYSTEMS),
        seeds.select("Season", "TeamID", "Seed"),
        quadrants.select("Season", "TeamID", "quad_wins", "quad_loss"),
    ]
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)
    cols = feature_columns + list(RANK_SYSTEMS) + ["Seed", "quad_wins", "quad_loss"]
    return merged.groupBy("Season", "TeamID").agg(*[F.max(c).alias(c) for c in cols])


def attach_sides(pairs: DataFrame, dimension: DataFrame, conf_records: DataFrame, side_columns=None) -> DataFrame:
    """Attach the team dimension to both participants and the conference flags.

    ``pairs`` has Season, ATeamID and BTeamID. Side columns get ``_A`` or ``_B``.
    ``conf_wins_against_B``/``conf_loss_against_B`` are the records of A's conference
    against B's; the ``_A`` pair is the reverse. They are 0 when absent or when a
    conference is unknown; every other lookup stays null when absent.
    """
    side_columns = list(side_columns or SIDE_COLUMNS)

    def side(tag: str) -> DataFrame:
        return dimension.select("Season", F.col("TeamID").alias(f"{tag}TeamID"),
                                *[F.col(c).alias(f"{c}_{tag}") for c in side_columns])

    conf_b = conf_records.select("Season", F.col("conf").alias("ConfAbbrev_A"), F.col("opp_conf").alias("ConfAbbrev_B"),
                                 F.col("conf_wins").alias("conf_wins_against_B"),
                                 F.col("conf_loss").alias("conf_loss_against_B"))
    conf_a = conf_records.select("Season", F.col("conf").alias("ConfAbbrev_B"), F.col("opp_conf").alias("ConfAbbrev_A"),
                                 F.col("conf_wins").alias("conf_wins_against_A"),
                                 F.col("conf_loss").alias("conf_loss_against_A"))
    out = (pairs
           .join(side("A"), ["Season", "ATeamID"], "left")
           .join(side("B"), ["Season", "BTeamID"], "left")
           .join(conf_b, ["Season", "ConfAbbrev_A", "ConfAbbrev_B"], "left")
           .join(conf_a, ["Season", "ConfAbbrev_A", "ConfAbbrev_B"], "left"))
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in CONF_COLUMNS})


def matchup_columns(side_columns=None) -> list[str]:
    side_columns = list(side_columns or SIDE_COLUMNS)
    return ([f"{c}_A" for c in side_columns] + [f"{c}_B" for c in side_columns]
            + ["conf_wins_against_A", "conf_wins_against_B", "conf_loss_against_A", "conf_loss_against_B"])


def matchup_features(labelled: DataFrame, dimension: DataFrame, conf_records: DataFrame,
                     side_columns=None) -> DataFrame:
    """Labelled matchups with both teams' features, one row per (game_id, ATeamID)."""
    out = attach_sides(labelled, dimension, conf_records, side_columns)
    return out.select("game_id", "Season", "ATeamID", "BTeamID", "win", "win_by", *matchup_columns(side_columns))


def parse_matchup_ids(matchup_ids: DataFrame) -> DataFrame:
    """Split ``Season_A_B`` ids into Season, ATeamID, BTeamID; ``Pred`` is dropped.

    An id without exactly three integer parts gives null for all three.
    """
    ok = F.col("ID").rlike(r"^-?[0-9]+_-?[0-9]+_-?[0-9]+$")
    parts = F.split(F.col("ID"), "_")

    def part(i: int):
        return F.when(ok, F.get(parts, i).try_cast("long"))

    parsed = matchup_ids.select("ID", part(0).alias("Season"), part(1).alias("ATeamID"), part(2).alias("BTeamID"))
    valid = F.col("Season").isNotNull() & F.col("ATeamID").isNotNull() & F.col("BTeamID").isNotNull()
    return parsed.select("ID", *[F.when(valid, F.col(c)).alias(c) for c in ("Season", "ATeamID", "BTeamID")])


def scoring_matchups(matchup_ids: DataFrame, dimension: DataFrame, conf_records: DataFrame,
                     side_columns=None) -> DataFrame:
    """Matchups to be scored, parsed and with the same two-sided features."""
    pairs = parse_matchup_ids(matchup_ids)
    out = attach_sides(pairs, dimension, conf_records, side_columns)
    return out.select("ID", "Season", "ATeamID", "BTeamID", *matchup_columns(side_columns))


ALL_TEAM_COLUMNS = TEAM_FEATURE_COLUMNS + [c for c in RATING_FEATURES if c not in TEAM_FEATURE_COLUMNS]
