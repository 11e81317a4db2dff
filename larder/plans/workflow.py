"""Orchestrate the four pipeline stages, from the export to the result table."""

import logging

from larder.errors import ConfigError
from larder.plans.ingest import ingest, is_ingested
from larder.plans.prepare import is_prepared, prepare
from larder.plans.publish import is_published, publish
from larder.plans.train import is_trained, train, train_as_before
from larder.plans.warehouse import Warehouse

log = logging.getLogger(__name__)

# Stage name -> (run function, resume function, up-to-date check).
STAGES = {
    "ingest": (ingest, ingest, is_ingested),
    "prepare": (prepare, prepare, is_prepared),
    "train": (train, train_as_before, is_trained),
    "publish": (publish, publish, is_published),
}


def run_stages(
    warehouse: Warehouse,
    first: str = "ingest",
    last: str = "publish",
    resume: bool = False,
) -> dict[str, int]:
    """Run the stages from `first` to `last` and return the row counts that they report.

    With `resume`, a stage is skipped if its committed output was built from its current input
    and settings. Running a stage changes the next stage's input, so that stage also runs.
    """
    stage_names = list(STAGES)
    selected_stages = stage_names[
        stage_names.index(first) : stage_names.index(last) + 1
    ]
    if not selected_stages:
        raise ConfigError(f"the stage {first} comes after {last}")
    counts: dict[str, int] = {}
    for stage in selected_stages:
        run_fn, resume_fn, is_up_to_date = STAGES[stage]
        if not resume:
            counts |= run_fn(warehouse)
        elif is_up_to_date(warehouse):
            log.info("%s is up to date", stage)
        else:
            counts |= resume_fn(warehouse)
    return counts
