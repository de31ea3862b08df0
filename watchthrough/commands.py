"""CLI command definitions: the input tables each command reads and the job it runs."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from watchthrough import schema
from watchthrough.jobs import refresh, source_tables
from watchthrough.models import propensity
from watchthrough.operators.report import REPORT_POSITION, ordered_report
from watchthrough.params import Params
from watchthrough.sources.csv_files import write_ordered_csv
from watchthrough.sources.parquet import write_once
from watchthrough.sources.store import StoredTable
from watchthrough.sources.tables import read_table, stream_table
from watchthrough.streaming.audiences import (
    keep_hourly_audience,
    keep_next_episode,
    keep_survivorship,
)
from watchthrough.streaming.ingest import ingest_plays
from watchthrough.streaming.milestones import keep_episode_milestones
from watchthrough.streaming.rollup import keep_rollup
from watchthrough.streaming.sessions import keep_binge_sessions


class InputSpec(NamedTuple):
    """Schema and description of an input table."""

    columns: StructType
    description: str


INPUTS = {
    "source": InputSpec(schema.ENGAGEMENT, "engagement snapshots"),
    "logged": InputSpec(
        schema.ENGAGEMENT, "snapshots that build-snapshots made from plays"
    ),
    "changes": InputSpec(
        schema.CHANGES, "upserts and deletes that the source doesn't hold yet"
    ),
    "lines": InputSpec(schema.EXPORT_LINES, "delivered JSON lines"),
    "plays": InputSpec(schema.PLAYS, "player reports"),
    "episodes": InputSpec(schema.EPISODES, "catalogue of episodes"),
    "seasons": InputSpec(schema.SEASONS, "catalogue of seasons"),
    "subscription_events": InputSpec(schema.SUBSCRIPTION_EVENTS, "billing log"),
}

# Maps each streaming job on plays to a factory that takes the run parameters.
PLAY_STREAMS = {
    "ingest": lambda _: ingest_plays,
    "hourly-audience": lambda _: keep_hourly_audience,
    "binge-sessions": lambda _: keep_binge_sessions,
    "next-episode": lambda _: keep_next_episode,
    "survivorship": lambda params: partial(keep_survivorship, params=params),
    "milestones": lambda params: partial(keep_episode_milestones, params=params),
}


@dataclass(frozen=True)
class CommandContext:
    """Spark session, CLI options and run parameters for a command invocation."""

    spark: SparkSession
    options: Namespace
    params: Params

    @property
    def target(self) -> str:
        return self.options.target

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, getattr(self.options, name), INPUTS[name].columns)

    def stream(self, name: str) -> DataFrame:
        return stream_table(
            self.spark, getattr(self.options, name), INPUTS[name].columns
        )

    def stored_table(self) -> StoredTable:
        return StoredTable(self.spark, self.options.table)


class Command(NamedTuple):
    """A command handler and its CLI arguments. The docstring of ``action`` is used as the help text."""

    action: Callable[[CommandContext], None]
    inputs: tuple[str, ...] = ()
    arguments: tuple[str, ...] = ("--target",)
    takes_params: bool = True


def _run_rollup(run: CommandContext) -> None:
    """Compute the completion rollup and make it the whole target."""
    refresh.rebuild_rollup(run.read("source"), run.target, run.params)


def _refresh(run: CommandContext) -> None:
    """Replace the lookback range of a stored rollup and keep older premieres."""
    refresh.refresh_rollup(run.read("source"), run.target, run.params)


def _publish(run: CommandContext) -> None:
    """Refresh the rollup from a catalog table, and publish it as a view that any SQL user can read."""
    opts = run.options
    refresh.publish_rollup(
        run.spark,
        opts.source_table,
        opts.target_view,
        run.params,
        opts.rates,
        opts.location,
    )


def _backfill(run: CommandContext) -> None:
    """Do a backlog of refreshes in date order, skipping finished ones."""
    refresh.catch_up(run.read("source"), run.target, run.options.due, run.params)


def _apply_changes(run: CommandContext) -> None:
    """Recompute the titles of a stored rollup that corrections touch."""
    refresh.apply_changes(
        run.read("source"), run.read("changes"), run.target, run.params
    )


def _export_report(run: CommandContext) -> None:
    """Export a stored rollup's funnel to a new folder of CSV files in reading order."""
    write_ordered_csv(
        ordered_report(run.stored_table().read()), run.target, REPORT_POSITION
    )


def _load_exports(run: CommandContext) -> None:
    """Add delivered JSON lines to TARGET/engagement, or to TARGET/quarantine."""
    source_tables.load_exports(run.read("lines"), run.target)


def _validate(run: CommandContext) -> None:
    """Split the source into TARGET/clean and TARGET/quarantine."""
    source_tables.validate(run.read("source"), run.target)


def _dedupe(run: CommandContext) -> None:
    """Store one source row per viewer, window and episode."""
    source_tables.store_deduped(run.read("source"), run.target)


def _merge_changes(run: CommandContext) -> None:
    """Store the source with its late upserts and deletes applied."""
    source_tables.store_merged(run.read("source"), run.read("changes"), run.target)


def _partition(run: CommandContext) -> None:
    """Store the source by premiere date, so that refreshes open no older file."""
    source_tables.store_by_premiere(run.read("source"), run.target)


def _build_snapshots(run: CommandContext) -> None:
    """Build engagement snapshots from plays for the windows that ended before the run date."""
    tables = (
        run.read(name)
        for name in ("plays", "episodes", "seasons", "subscription_events")
    )
    source_tables.build_snapshots(*tables, run.target, run.params.run_date)


def _reconcile(run: CommandContext) -> None:
    """Compare delivered with logged snapshots, into TARGET/disagreements and TARGET/summary."""
    summary = source_tables.reconcile_feeds(
        run.read("source"), run.read("logged"), f"{run.target}/disagreements"
    )
    write_once(summary, f"{run.target}/summary")


def _stream_rollup(run: CommandContext) -> None:
    """Keep TARGET/rollup current as files arrive in the source folder."""
    keep_rollup(run.stream("source"), run.target, run.params, run.options.every).wait()


def _stream_plays(run: CommandContext) -> None:
    """Keep a job's tables inside TARGET current as files arrive in the plays folder."""
    start_stream = PLAY_STREAMS[run.options.job](run.params)
    start_stream(
        run.stream("plays"), run.read("episodes"), run.target, every=run.options.every
    ).wait()


def _train_propensity(run: CommandContext) -> None:
    """Fit the completion model on premieres before the cutoff and save it to a new folder."""
    propensity.fit_propensity(
        propensity.propensity_examples(run.read("source"), run.params)
    ).save(run.target)


def _score_propensity(run: CommandContext) -> None:
    """Store the completion probability of each first-week starter of a premiere from the cutoff on."""
    examples = propensity.propensity_examples(run.read("source"), run.params)
    write_once(
        propensity.score_propensity(examples, PipelineModel.load(run.options.model)),
        run.target,
    )


def _run_query(run: CommandContext) -> None:
    """Write the result of a ready-made query to a new folder of plain Parquet."""
    # Import locally to avoid a circular import: one of the queries invokes the CLI.
    from watchthrough.plans.catalog import run_query

    run_query(run.options.name, run.spark, run.options.data, run.params).write.parquet(
        run.target
    )


def _export(run: CommandContext) -> None:
    """Copy a stored table's current rows to a new folder of plain Parquet."""
    run.stored_table().read().write.parquet(run.target)


COMMANDS = {
    "rollup": Command(_run_rollup, ("source",)),
    "refresh": Command(_refresh, ("source",)),
    "publish": Command(
        _publish, arguments=("--source-table", "--target-view", "--rates", "--location")
    ),
    "catch-up": Command(_backfill, ("source",), ("--target", "--due")),
    "apply-changes": Command(_apply_changes, ("source", "changes")),
    "report": Command(
        _export_report, arguments=("--table", "--target"), takes_params=False
    ),
    "load-exports": Command(_load_exports, ("lines",), takes_params=False),
    "validate": Command(_validate, ("source",), takes_params=False),
    "dedupe": Command(_dedupe, ("source",), takes_params=False),
    "merge-changes": Command(_merge_changes, ("source", "changes"), takes_params=False),
    "partition": Command(_partition, ("source",), takes_params=False),
    "build-snapshots": Command(
        _build_snapshots, ("plays", "episodes", "seasons", "subscription_events")
    ),
    "reconcile": Command(_reconcile, ("source", "logged"), takes_params=False),
    "stream-rollup": Command(_stream_rollup, ("source",), ("--target", "--every")),
    "stream-plays": Command(
        _stream_plays, ("plays", "episodes"), ("job", "--target", "--every")
    ),
    "train-propensity": Command(_train_propensity, ("source",)),
    "score-propensity": Command(
        _score_propensity, ("source",), ("--model", "--target")
    ),
    "query": Command(_run_query, arguments=("name", "--data", "--target")),
    "export": Command(_export, arguments=("--table", "--target"), takes_params=False),
}
