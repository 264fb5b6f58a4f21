"""What a dashboard user selects, and the three game relations built from it.

- base (`eligible`): clean games without all-star exhibition sides, and
  without offseason months when the offseason is excluded;
- `selected`: base restricted to the year range and the value lists;
- `scoped`: what the monthly overlays and the month profile average. In the
  default mode it is base, ignoring the year range and value lists, as the
  dashboard does; with the offseason excluded, or with scope='selected', it
  is the selection.

Selections become one conjunctive predicate on the games scan; unset lists add
no predicate, so Catalyst can push what is left to the file scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.calendar import OFFSEASON_MONTHS

# The two all-star exhibition sides of the game feed; their games are never
# part of attendance trends (they appear in option lists only).
ALL_STAR_TEAMS = ("Team Aurora", "Team Borealis")

# Game types of the standard selection used by the detail and trend results.
STANDARD_GAME_TYPES = ("Regular Season", "Playoffs")


@dataclass(frozen=True)
class Selection:
    """Filter settings of one dashboard view.

    `years` is an inclusive (first, last) range, None for all years. Value
    lists are None for "every value"; an empty list matches nothing; None
    inside a list matches NULL cells.
    """

    years: tuple[int, int] | None = None
    game_types: Sequence[str | None] | None = None
    home_teams: Sequence[str | None] | None = None
    away_teams: Sequence[str | None] | None = None
    cities: Sequence[str | None] | None = None
    states: Sequence[str | None] | None = None
    arenas: Sequence[str | None] | None = None
    include_offseason: bool = True
    offseason_months: tuple[int, ...] = OFFSEASON_MONTHS
    excluded_teams: tuple[str, ...] = ALL_STAR_TEAMS
    scope: str = "default"

    def in_season(self) -> Selection:
        """The same selection with the offseason months removed."""
        return replace(self, include_offseason=False)

    def scoped_to_selection(self) -> Selection:
        """The same selection, applied to the overlays and month profile too."""
        return replace(self, scope="selected")


# The selection used by the detail, headline and trend results: 2008-2018,
# regular season and playoffs.
STANDARD_SELECTION = Selection(years=(2008, 2018), game_types=STANDARD_GAME_TYPES)


def value_filter(col: Column, values: Sequence[str | None] | None) -> Column | None:
    """Membership predicate; None means no filter, and None inside the list matches NULL."""
    if values is None:
        return None
    present = [v for v in values if v is not None]
    pred = col.isin(*present) if present else F.lit(False)
    return pred | col.isNull() if len(present) != len(values) else pred


def not_excluded(col: Column, teams: Sequence[str]) -> Column:
    """True unless the team is in `teams`; a NULL team is not excluded."""
    return ~F.coalesce(col.isin(*teams), F.lit(False)) if teams else F.lit(True)


def offseason(d: Column, months: Sequence[int] = OFFSEASON_MONTHS) -> Column:
    return F.month(d).isin(*months)


def eligible_predicate(sel: Selection = Selection()) -> Column:
    pred = not_excluded(F.col("home_team"), sel.excluded_teams) & not_excluded(F.col("away_team"), sel.excluded_teams)
    if not sel.include_offseason:
        pred = pred & ~offseason(F.col("game_date"), sel.offseason_months)
    return pred


def eligible(games: DataFrame, sel: Selection = Selection()) -> DataFrame:
    """Clean games without excluded teams on either side (and without the offseason if excluded)."""
    return games.where(eligible_predicate(sel))


def _and(preds: list[Column | None]) -> Column | None:
    out = None
    for pr in preds:
        if pr is not None:
            out = pr if out is None else out & pr
    return out


def selector_conditions(sel: Selection) -> dict[str, Column | None]:
    """The condition of every selector by column name; None where the selection leaves it open."""
    return {
        "year": F.col("year").between(*sel.years) if sel.years is not None else None,
        "game_type": value_filter(F.col("game_type"), sel.game_types),
        "home_team": value_filter(F.col("home_team"), sel.home_teams),
        "away_team": value_filter(F.col("away_team"), sel.away_teams),
        "city": value_filter(F.col("city"), sel.cities),
        "state": value_filter(F.col("state"), sel.states),
        "arena": value_filter(F.col("arena"), sel.arenas),
    }


def selection_predicate(sel: Selection) -> Column | None:
    return _and(list(selector_conditions(sel).values()))


def selected(games: DataFrame, sel: Selection) -> DataFrame:
    """Eligible games inside the selection's year range and value lists."""
    base = eligible(games, sel)
    pred = selection_predicate(sel)
    return base if pred is None else base.where(pred)


def scoped_predicate(sel: Selection) -> Column:
    """The condition `scoped` applies to clean games."""
    if sel.include_offseason and sel.scope == "default":
        return eligible_predicate(sel)
    return _and([eligible_predicate(sel), selection_predicate(sel)])


def scoped(games: DataFrame, sel: Selection) -> DataFrame:
    """Games behind the monthly overlays and the month profile.

    Default mode (offseason included, scope 'default'): base, with no year or
    value filter. Otherwise: the selection.
    """
    if sel.include_offseason and sel.scope == "default":
        return eligible(games, sel)
    return selected(games, sel)


def year_bounds(games: DataFrame, sel: Selection) -> tuple[Column, Column]:
    """Year range that clips the outside signals.

    The selection's own range when set; otherwise the first and last year of
    all clean games (before team exclusion), as scalar subqueries that Spark
    evaluates once and merges into one scan.
    """
    if sel.years is not None:
        return F.lit(sel.years[0]), F.lit(sel.years[1])
    return games.agg(F.min("year")).scalar(), games.agg(F.max("year")).scalar()


# --- option domains -----------------------------------------------------------

DIMENSIONS = ("home_team", "away_team", "city", "state", "arena")


def year_domain(games: DataFrame) -> DataFrame:
    """Distinct years of clean games with the overall first and last year (the year slider)."""
    years = games.groupBy("year").agg(F.lit(1).alias("_one"))
    # One row per year: the window spans the calendar, not the games.
    everything = Window.partitionBy()
    return years.select("year", F.min("year").over(everything).alias("min_year"),
                        F.max("year").over(everything).alias("max_year"))


def game_type_domain(games: DataFrame) -> DataFrame:
    """Each game type as written (NULL included) with the first date it appears."""
    return games.groupBy("game_type").agg(F.min("game_date").alias("first_date"))


def dimension_domains(games: DataFrame) -> DataFrame:
    """Distinct non-NULL values of the five team and venue dimensions, in one scan."""
    stacked = games.select(*DIMENSIONS).unpivot([], list(DIMENSIONS), "dimension", "value")
    return stacked.where(F.col("value").isNotNull()).groupBy("dimension", "value").agg(F.lit(1).alias("_one")) \
        .select("dimension", "value")


def selection_options(games: DataFrame, sel: Selection) -> DataFrame:
    """For every value of every selector, the games it would lead to while all other selectors stay as they are.

    One pass: each game is marked with the selectors it fails, and counts for a
    selector if it fails none but that one. Values without such games have 0. The
    values are those of `year_domain`, `game_type_domain` and `dimension_domains`.
    """
    conditions = selector_conditions(sel)
    failed = F.filter(F.array(*[F.when(~F.coalesce(met, F.lit(False)), F.lit(name)) for name, met in conditions.items() if met is not None]
                              or [F.lit(None).cast("string")]), lambda x: x.isNotNull())
    marked = games.select(*[F.col(c).cast("string").alias(c) for c in conditions], eligible_predicate(sel).alias("_eligible"), failed.alias("_failed"))
    stacked = marked.unpivot(["_eligible", "_failed"], list(conditions), "selector", "value")
    counts = F.col("_eligible") & (F.size(F.array_remove("_failed", F.col("selector"))) == 0)
    return stacked.where(F.col("value").isNotNull() | (F.col("selector") == "game_type")) \
        .groupBy("selector", "value").agg(F.count(F.when(counts, F.lit(1))).alias("games"))
