"""Intermediate tables for corpus-scale steps, and helpers for column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode_outer, from_json, lit, transform

from pannier import runtime

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class MeasuredTable(runtime.MeasuredFrame):
    """A measured table that is broadcast only if it fits ``autoBroadcastJoinThreshold``."""

    @property
    def fits_broadcast(self) -> bool:
        conf = self.frame.sparkSession._jsparkSession.sessionState().conf()
        return self.size <= conf.autoBroadcastJoinThreshold()


class Workspace(runtime.Workspace):
    """Enables shuffle file cleanup for each stored step, so files do not accumulate on disk."""

    def store(self, frame: DataFrame, **metrics: Column) -> MeasuredTable:
        conf = frame.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            return MeasuredTable(**vars(super().store(frame, **metrics)))
        finally:
            conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """A new folder inside ``spark.checkpoint.dir``, removed with its tables on leaving."""
    with runtime.workspace(spark) as base_workspace:
        yield Workspace(base_workspace.folder)


def checkpoint_and_measure(frame: DataFrame, **metrics: Column) -> MeasuredTable:
    """Checkpoint and measure a result that must outlive its workspace."""
    return MeasuredTable(**vars(runtime.measure(frame, **metrics)))


def constant(value: Any, sql_type: str) -> Column:
    """Encode a JSON-serializable value as a single literal, regardless of its element count."""
    return from_json(lit(json.dumps(value)), sql_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda x: body(x))[0]


def once(value: Column) -> Column:
    """Wrap a ``select`` expression so predicate pushdown cannot inline and re-evaluate it."""
    return explode_outer(array(value))
