"""Registry of named jobs: functions that take ``(spark, folder)`` and return a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hoopmart.models import shooting_styles, shot_making, team_strength, win_probability
from hoopmart.plans import (
    backfill,
    corrections,
    extracts,
    ingest,
    publish,
    questions,
    replays,
    revisions,
    rosters,
    star_load,
    work_lists,
)
from hoopmart.quality import arrivals, consistency, constraints, stored
from hoopmart.reports import (
    dashboard,
    estimates,
    form,
    game_flow,
    games,
    scorers,
    shot_maps,
    zones,
)
from hoopmart.streaming import loads, monitors, star_stream

_MODULES = (
    backfill,
    star_load,
    replays,
    rosters,
    corrections,
    revisions,
    work_lists,
    ingest,
    extracts,
    publish,
    questions,
    constraints,
    consistency,
    arrivals,
    stored,
    scorers,
    form,
    games,
    game_flow,
    zones,
    shot_maps,
    dashboard,
    estimates,
    team_strength,
    shooting_styles,
    shot_making,
    win_probability,
    loads,
    monitors,
    star_stream,
)


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    has_job_params = list(signature.parameters)[:2] == ["spark", "folder"]
    return has_job_params and signature.return_annotation is DataFrame


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in inspect.getmembers(module, _is_job)
}

STREAMS = {
    stream.name: stream
    for stream in (
        star_stream.StarStream,
        loads.NewGamesStream,
        loads.BoxScoresStream,
        loads.ScoreTimelineStream,
        loads.Shots,
        monitors.LiveScoreboard,
        monitors.LandingWindows,
        monitors.GameReadiness,
    )
}
