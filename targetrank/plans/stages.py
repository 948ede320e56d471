"""Run multi-stage pipelines that can resume after an interruption."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from targetrank.sinks import versions
from targetrank.store import Store

log = logging.getLogger(__name__)


def run_stages(
    store: Store, pipeline: str, stages: Sequence[Callable[[Store], None]]
) -> Store:
    """Run the stages in order, skipping any already completed by an interrupted previous run.

    Each stage receives a shared store under ``chains/<pipeline>`` for intermediate results, and that
    store is returned. An interrupted stage is rerun, so stages must be idempotent.
    """
    spark = store.spark
    run_store = Store(
        spark,
        None,
        versions.incomplete_or_next_version_path(
            spark, f"{store.output}/chains/{pipeline}"
        ),
    )
    for stage in stages:
        checkpoint_path = f"{run_store.output}/stages/{stage.__name__}"
        if versions.is_complete(spark, checkpoint_path):
            log.info("stage %s has finished before", stage.__name__)
        else:
            stage(run_store)
            versions.mark_complete(spark, checkpoint_path)
    versions.mark_complete(spark, run_store.output)
    return run_store
