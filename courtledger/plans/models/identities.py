"""Entity resolution for player ids that belong to the same person.

A re-registered player stops appearing under one id and starts under another. An id is therefore
linked to an earlier id with the same name if their careers barely overlap and their stats are
similar enough. Name matching ignores case, accents, spaces and punctuation. Within a team, it also
allows a one-letter edit or a transposition.

Siblings are not matched because their first names differ by more than that. Namesakes are not
matched because they appear in the same game, overlap for a long time, or differ in team and stats.
The more ids share a name, the weaker it is as evidence. Ids whose name is too common for any stats
to produce a match are pruned before pairing, which avoids quadratic growth on common names.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.text import bare_name
from courtledger.operators.graphs import connected_components
from courtledger.operators.joins import (
    broadcast_if_small,
    shuffled,
    prepare_for_skew_join,
)
from courtledger.operators.records import get_latest_games, get_latest_records
from courtledger.operators.skew import repartition_groups
from courtledger.plans.models.usual_output import (
    VarianceComponents,
    estimate_variance_components,
    level_sums,
)
from courtledger.plans.players.directory import (
    SPELLING_KEYS,
    select_canonical_names,
    get_player_lines,
)
from courtledger.sources.archive import read_tables
from courtledger.workspace import (
    checkpoint,
    get_lineage_truncator,
    measured,
    scratch_scope,
    scratch_table,
)

# Prior log odds that an id continues an earlier one, before comparing stats. The three cases are:
# same team and same full name, same team and a name with one typo, and any other pair with the
# same name.
SAME_TEAM_LOG_ODDS = 4.0
NAME_TYPO_LOG_ODDS = -1.0
OTHER_TEAM_LOG_ODDS = -3.5
LOG_ODDS_PER_YEAR_ABSENT = -2.0
LOG_ODDS_PER_OVERLAP_DAY = -2.0
# Each of n namesakes could be followed by any other, which makes about n squared possible pairs.
LOG_ODDS_PER_LOG_NAMESAKES = -2.0

# Variance of the drift in a person's true level between two registrations.
_DRIFT = 0.005
# Shorter names that differ by one letter, such as Eva and Ava, are usually not typos.
_MIN_FUZZY_NAME_LENGTH = 5
# Prefix length for fuzzy blocking keys. Names one typo apart share a block regardless of length.
_BLOCKING_KEY_LENGTH = 24
_PAIR_KEYS = ["player_id", "previous_id"]


def resolve_identities(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per player id, with a ``person_id`` shared by all of that person's ids.

    ``person_id`` is the lowest linked id. For an id that continues another, ``previous_player_id``
    is its predecessor and ``link_probability`` is the probability that they are the same person.
    """
    with scratch_scope() as retain:
        player_lines = scratch_table(get_player_lines(lines).drop("stat_id"))
        careers = retain(_summarise_careers(games, player_lines))
        links = retain(
            _resolve_match_conflicts(
                _exclude_cooccurring_pairs(
                    checkpoint(_find_likely_matches(careers)), player_lines
                )
            )
        )
    symmetric_edges = (
        "stack(2, player_id, previous_id, previous_id, player_id) AS (node, neighbour)"
    )
    components = connected_components(links.selectExpr(symmetric_edges), [])
    min_ids = components.groupBy("component").agg(F.min("node").alias("person_id"))
    persons = components.join(min_ids, "component").selectExpr(
        "node AS player_id", "person_id"
    )
    enriched = careers.join(persons, "player_id", "left").join(
        links, "player_id", "left"
    )
    return enriched.selectExpr(
        "player_id",
        "nvl(person_id, player_id) AS person_id",
        "first_name",
        "last_name",
        "first_date",
        "last_date",
        "previous_id AS previous_player_id",
        "1 / (1 + exp(-odds)) AS link_probability",
    )


def player_identity_resolution(spark: SparkSession, archive: str) -> DataFrame:
    """Map every player id to a person id."""
    return resolve_identities(*read_tables(spark, archive, "games", "stat_lines"))


def _summarise_careers(games: DataFrame, player_lines: DataFrame) -> DataFrame:
    """Return each id's canonical name, game dates, first and last team, and metric aggregates.

    Names are counted before shuffling. The remaining columns are much smaller than the career
    aggregates, so they are repartitioned by player first and aggregated once.
    """
    dates = prepare_for_skew_join(
        get_latest_games(games).select("game_id", "game_date")
    )
    dated_lines = shuffled(player_lines.drop("first_name", "last_name")).join(
        dates, "game_id", "left"
    )
    has_date_and_team = F.col("game_date").isNotNull() & F.col("team_id").isNotNull()
    appearance = F.when(has_date_and_team, F.struct("game_date", "team_id"))
    agg_exprs = (
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
        F.collect_set("game_date").alias("days"),
        F.min(appearance)["team_id"].alias("first_team_id"),
        F.max(appearance)["team_id"].alias("last_team_id"),
        *level_sums(),
    )
    by_player = repartition_groups(
        dated_lines.drop("game_id"), ["player_id"], sized_by=player_lines
    )
    activity = by_player.apply(lambda df, _: df.groupBy("player_id").agg(*agg_exprs))
    names = select_canonical_names(player_lines.withColumn("lines", F.lit(1))).select(
        *SPELLING_KEYS
    )
    normalised_names = {
        "bare_first": bare_name("first_name"),
        "bare_last": bare_name("last_name"),
    }
    return shuffled(names.withColumns(normalised_names)).join(activity, "player_id")


def _assign_blocks(careers: DataFrame, team_col: str) -> DataFrame:
    """Explode each career into one row per blocking key (``block``), with that block's ``prior``.

    Two names one typo apart become equal after deleting at most one letter from each.
    """

    def make_block(prior: float, *key_parts: Column | str) -> Column:
        return F.struct(
            F.xxhash64(*key_parts).alias("block"), F.lit(prior).alias("prior")
        )

    def make_fuzzy_blocks(fuzzy_col: str, exact_col: str) -> Column:
        prefix = f"left({fuzzy_col}, {_BLOCKING_KEY_LENGTH})"
        deletion = f"left({prefix}, at) || substr({prefix}, at + 2)"
        variants = F.expr(
            f"array_distinct(transform(sequence(0, length({prefix})), at -> {deletion}))"
        )
        return F.transform(
            variants,
            lambda x: make_block(
                NAME_TYPO_LOG_ODDS, team_col, F.lit(fuzzy_col), x, exact_col
            ),
        )

    first, last = "bare_first", "bare_last"
    name_blocks = F.array(make_block(OTHER_TEAM_LOG_ODDS, first, last))
    team_blocks = [F.array(make_block(SAME_TEAM_LOG_ODDS, team_col, first, last))]
    team_blocks += [make_fuzzy_blocks(first, last), make_fuzzy_blocks(last, first)]
    has_team_and_name = (
        F.col(team_col).isNotNull() & (F.col(first) != "") & (F.col(last) != "")
    )
    blocks = F.when(has_team_and_name, F.concat(name_blocks, *team_blocks)).otherwise(
        name_blocks
    )
    eligible_careers = careers.filter(
        "first_date IS NOT NULL AND bare_first || bare_last <> ''"
    )
    return eligible_careers.select("*", F.inline(blocks))


def _generate_candidate_pairs(
    careers: DataFrame, variances: dict[str, VarianceComponents]
) -> DataFrame:
    """Pair ids within each block, pruning those whose ``name_odds`` are too low to ever match."""
    group_keys = ["block", "prior", "year"]
    career_ends = _assign_blocks(careers, "last_team_id").withColumn(
        "year", F.year("last_date")
    )
    with_counts = shuffled(career_ends).join(
        prepare_for_skew_join(career_ends.groupBy(*group_keys).count()), group_keys
    )
    namesakes = F.greatest(F.col("count") - 1, F.lit(1))
    name_odds = F.col("prior") + LOG_ODDS_PER_LOG_NAMESAKES * F.ln(namesakes)
    max_metric_odds = sum(
        _log_likelihood_ratio(
            F.lit(0.0),
            F.try_divide(F.lit(variance.within), f"{metric}_lines"),
            variance,
        )
        for metric, variance in variances.items()
    )
    earlier = with_counts.filter(name_odds + max_metric_odds > 0).select(
        "block",
        "prior",
        F.col("player_id").alias("previous_id"),
        name_odds.alias("name_odds"),
    )
    later = _assign_blocks(careers, "first_team_id").select(
        "block", "prior", "player_id"
    )
    return (
        shuffled(later)
        .join(earlier, ["block", "prior"])
        .filter("player_id <> previous_id")
    )


def _find_likely_matches(careers: DataFrame) -> DataFrame:
    """Score candidate pairs and return those with positive log odds (``odds``) of a match."""
    variances = estimate_variance_components(careers)
    career = F.struct(*careers.columns)
    later = careers.select("player_id", career.alias("later"))
    earlier = careers.select(
        F.col("player_id").alias("previous_id"), career.alias("earlier")
    )
    candidates = _generate_candidate_pairs(careers, variances).groupBy(
        *_PAIR_KEYS, "prior"
    )
    pairs = candidates.agg(F.max("name_odds").alias("name_odds"))
    pairs = pairs.join(shuffled(later), "player_id").join(
        shuffled(earlier), "previous_id"
    )

    def sort_key(side: str) -> Column:
        return F.struct(
            *(f"{side}.{name}" for name in ("first_date", "last_date", "player_id"))
        )

    years_absent = F.floor(
        F.months_between("later.first_date", "earlier.last_date") / 12
    )
    log_odds = (
        F.col("name_odds")
        + LOG_ODDS_PER_YEAR_ABSENT * F.greatest(years_absent, F.lit(0))
        + LOG_ODDS_PER_OVERLAP_DAY * _days_of_overlap()
        + sum(
            _metric_log_odds(metric, variance) for metric, variance in variances.items()
        )
    )
    names_match = (
        (F.col("prior") != NAME_TYPO_LOG_ODDS)
        | _is_one_edit_apart("bare_first")
        | _is_one_edit_apart("bare_last")
    )
    valid_pairs = pairs.filter((sort_key("earlier") < sort_key("later")) & names_match)
    return (
        valid_pairs.groupBy(*_PAIR_KEYS)
        .agg(F.max(log_odds).alias("odds"))
        .filter("odds > 0")
    )


def _is_one_edit_apart(name_col: str) -> Column:
    """Check whether the names in ``name_col`` differ by one letter or an adjacent transposition."""
    earlier = F.col(f"earlier.{name_col}")
    later = F.col(f"later.{name_col}")
    edits = F.levenshtein(earlier, later, 2)
    same_letters = F.array_sort(F.split(earlier, "")) == F.array_sort(
        F.split(later, "")
    )
    return (F.length(earlier) >= _MIN_FUZZY_NAME_LENGTH) & (
        (edits == 1) | ((edits == 2) & same_letters)
    )


def _days_of_overlap() -> Column:
    """Count the earlier id's game days on or after the later id's first game.

    If the later id ends last, cap this at its game days on or before the earlier id's last game.
    """
    earlier_overlap = "size(filter(earlier.days, day -> day >= later.first_date))"
    later_overlap = "size(filter(later.days, day -> day <= earlier.last_date))"
    return F.expr(
        f"least({earlier_overlap}, if(later.last_date > earlier.last_date, {later_overlap}, NULL))"
    )


def _metric_log_odds(metric: str, variance: VarianceComponents) -> Column:
    """Return a metric's contribution to the log odds, based on the two ids' mean levels."""

    def per_line(side: str, value: Column) -> Column:
        return F.try_divide(value, F.col(f"{side}.{metric}_lines"))

    means = [
        per_line(side, F.col(f"{side}.{metric}_total")) for side in ("earlier", "later")
    ]
    sampling_var = sum(
        per_line(side, F.lit(variance.within)) for side in ("earlier", "later")
    )
    return _log_likelihood_ratio(means[0] - means[1], sampling_var, variance)


def _log_likelihood_ratio(
    mean_diff: Column, sampling_var: Column, variance: VarianceComponents
) -> Column:
    """Return the log-likelihood ratio of a match versus a non-match.

    It is highest when ``mean_diff`` is zero and the sampling variance is low.
    """
    match_var = _DRIFT + sampling_var
    non_match_var = match_var + 2 * variance.between
    ratio = F.ln(non_match_var / match_var) - mean_diff**2 * (
        1 / match_var - 1 / non_match_var
    )
    return F.coalesce(ratio / 2, F.lit(0.0))


def _exclude_cooccurring_pairs(pairs: DataFrame, player_lines: DataFrame) -> DataFrame:
    """Drop pairs whose ids both have a stat line in the same game."""
    paired_ids = pairs.select(
        F.explode(F.array(*_PAIR_KEYS)).alias("player_id")
    ).distinct()
    all_appearances = shuffled(player_lines.select("player_id", "game_id"))
    appearances = all_appearances.join(
        broadcast_if_small(paired_ids), "player_id", "left_semi"
    )
    appearances = shuffled(scratch_table(appearances))
    previous = appearances.withColumnRenamed("player_id", "previous_id")
    cooccurring = pairs.join(appearances, "player_id").join(
        previous, ["previous_id", "game_id"], "left_semi"
    )
    return pairs.join(cooccurring, _PAIR_KEYS, "left_anti")


def _resolve_match_conflicts(pairs: DataFrame) -> DataFrame:
    """Select the most likely predecessor for each id.

    Two ids may share a predecessor only if they are a likely match themselves. Otherwise the
    lower-scoring link is rejected and that id falls back to its next candidate.
    """
    candidates = pairs = checkpoint(pairs.withColumn("draw", F.xxhash64(*_PAIR_KEYS)))
    compatible = pairs.selectExpr(
        "stack(2, player_id, previous_id, previous_id, player_id) AS (player_id, rival_id)"
    )
    for iteration in count():
        best_matches = get_latest_records(candidates, "player_id", by=("odds", "draw"))
        best_successors = get_latest_records(
            best_matches, "previous_id", by=("odds", "draw")
        )
        competing_ids = best_successors.selectExpr(
            "previous_id", "player_id AS rival_id"
        )
        conflicts = best_matches.join(competing_ids, "previous_id").filter(
            "player_id <> rival_id"
        )
        rejected = conflicts.join(compatible, compatible.columns, "left_anti")
        rejected, stats = measured(checkpoint, rejected, pairs=F.count("*"))
        if not stats["pairs"]:
            return best_matches.drop("draw")
        candidates = get_lineage_truncator(iteration)(
            candidates.join(rejected, _PAIR_KEYS, "left_anti")
        )
