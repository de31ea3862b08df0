"""Configuration parameters for a pipeline run."""

from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone

_INTEGER_RANGES = {
    "lookback_days": range(0, 36_501),
    "min_threshold_mins": range(0, 1_441),
    "finish_pct_threshold": range(0, 101),
}


def _today() -> date:
    return datetime.now(timezone.utc).date()


@dataclass(frozen=True)
class Params:
    """Run configuration: lookback range, engagement and finish thresholds, and per-title overrides.

    Attributes:
        run_date: Date of the run, today (UTC) by default. It only sets the cutoff; later
            premieres and windows are still included.
        lookback_days: Include seasons that premiered at most this many days before the run date.
        min_threshold_mins: Minimum minutes watched for a viewer to count as engaged with an episode.
        finish_pct_threshold: Minimum percentage of the runtime watched for an episode to count as finished.
        title_platform: Platform used to derive episode titles and ranks. Counts always
            cover every platform.
        no_binge_cap_titles: Split binge releases that are measured against their intended total
            instead of their initial drop.
        air_date_titles: Seasons that always use the air date as the episode release date.
    """

    run_date: date = field(default_factory=_today)
    lookback_days: int = 105
    min_threshold_mins: int = 2
    finish_pct_threshold: int = 75
    title_platform: str = "PRIMARY_PLATFORM_GROUP"
    no_binge_cap_titles: tuple[str, ...] = ()
    air_date_titles: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if type(self.run_date) is not date:
            raise TypeError(f"run_date must be a date, got {self.run_date!r}")
        if not isinstance(self.title_platform, str):
            raise TypeError(f"title_platform must be text, got {self.title_platform!r}")
        for name, valid_range in _INTEGER_RANGES.items():
            value = getattr(self, name)
            if type(value) is not int:
                raise TypeError(f"{name} must be a whole number, got {value!r}")
            if value not in valid_range:
                raise ValueError(
                    f"{name} must lie between {valid_range[0]} and {valid_range[-1]}, got {value}"
                )
        for name in ("no_binge_cap_titles", "air_date_titles"):
            titles = getattr(self, name)
            if not isinstance(titles, (tuple, list, set)) or not all(
                isinstance(title, str) for title in titles
            ):
                raise TypeError(
                    f"{name} must be a collection of titles, got {titles!r}"
                )
            object.__setattr__(self, name, tuple(sorted(set(titles))))

    @property
    def cutoff(self) -> date:
        """The earliest premiere date included in the run."""
        return self.run_date - timedelta(days=self.lookback_days)
