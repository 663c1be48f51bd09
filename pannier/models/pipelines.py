"""Shared base class and constants for models built on Spark ML pipelines."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import SparkSession

from pannier.sources.storage import replacing

# Spark ML requires an iteration limit. This one is never reached, so fits run to convergence.
UNLIMITED_ITERATIONS = 2**31 - 1


@dataclass(frozen=True)
class StagedModel:
    """A model backed by a fitted Spark ML pipeline."""

    stages: PipelineModel

    @classmethod
    def constant(cls, column_expr: str) -> Self:
        """Create a fallback model that appends one SQL expression, for data with nothing to fit."""
        return cls(
            PipelineModel(
                [SQLTransformer(statement=f"SELECT *, {column_expr} FROM __THIS__")]
            )
        )

    def save(self, folder: str) -> None:
        """Save the model, overwriting any existing model."""
        with replacing(
            SparkSession.active(), folder, own=("metadata", "stages")
        ) as staging_dir:
            self.stages.save(staging_dir)

    @classmethod
    def load(cls, folder: str) -> Self:
        """Load a saved model."""
        return cls(PipelineModel.load(folder))
