"""Column expressions that derive season length and episode release dates from release metadata."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchthrough.functions.text import is_blank, try_parse_long
from watchthrough.params import Params
from watchthrough.schema import PREMIERE

WEEKLY = "Weekly"
BINGE = "Binge"

_FIRST_UNIX_DAY, _LAST_UNIX_DAY = (
    (day - date(1970, 1, 1)).days for day in (date.min, date.max)
)


def parse_episode_number() -> Column:
    """Parse the episode number as a long, so '1' and '01' identify the same episode."""
    return try_parse_long("episode_number")


def initial_drop() -> Column:
    """Return the number of episodes released at launch."""
    return try_parse_long("episodes_initial_drop")


def intended_total() -> Column:
    """Return the number of episodes planned for the season."""
    return try_parse_long("episodes_intended_total")


def is_series() -> Column:
    """Check whether more than one episode is planned."""
    return intended_total() > 1


def is_movie() -> Column:
    """Check whether the intended total is 0 or blank, which is how the catalogue identifies a movie."""
    return (intended_total() == 0) | is_blank("episodes_intended_total")


def is_title_in(titles: Sequence[str]) -> Column:
    """Check whether the season's title is in ``titles``. Never returns null."""
    return F.col("season_display_title").isin(list(titles)).eqNullSafe(True)


def is_split_binge() -> Column:
    """Check whether the season is a binge release whose initial drop differs from its intended total."""
    return (F.col("release_model") == BINGE) & (initial_drop() != intended_total())


def adjusted_total(params: Params) -> Column:
    """Return the number of episodes required to complete the season.

    Each part of a split binge release is a separate launch, so it is capped at its initial drop unless
    its title is exempt. A season with a null title cannot be checked for exemption and keeps its total.
    """
    is_capped = (
        is_split_binge()
        & F.col("season_display_title").isNotNull()
        & ~is_title_in(params.no_binge_cap_titles)
    )
    return F.when(is_capped, initial_drop()).otherwise(intended_total())


def release_date(params: Params) -> Column:
    """Return the episode's effective release date.

    Titles in ``params.air_date_titles`` use the air date, and non-weekly releases use the premiere date.
    A weekly (or unlabelled) episode with no air date uses its date in the weekly schedule. Otherwise the
    available date is used, falling back to the air date if it is null or precedes the premiere.
    """
    premiere_date = F.col(PREMIERE)
    air_date = F.col("episode_air_dt")
    available_date = F.col("episode_available_dt")
    return (
        F.when(is_title_in(params.air_date_titles), air_date)
        .when(F.col("release_model") != WEEKLY, premiere_date)
        .when(air_date.isNull(), _weekly_release_date())
        .when(available_date.isNull() | (available_date < premiere_date), air_date)
        .otherwise(available_date)
    )


def _weekly_release_date() -> Column:
    """Infer the release date assuming one episode a week after the initial drop. Out-of-range dates become null."""
    week_offset = F.try_subtract(parse_episode_number(), initial_drop())
    unix_day = F.try_add(F.unix_date(PREMIERE), F.try_multiply(week_offset, F.lit(7)))
    return F.when(
        unix_day.between(_FIRST_UNIX_DAY, _LAST_UNIX_DAY),
        F.date_from_unix_date(unix_day.try_cast("int")),
    )
