"""A folder of saved models, one of which is in use.

Models are only ever added. Which one is in use is the last row of a small table
to which every change appends a row, so a run that fails on the way leaves the
model in use as it was, and any earlier model can be brought back. One job at a
time may change a store.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from keelson.session import path_exists
from keelson.sources.models import LinearModel


class ModelStore:
    """The models under ``path``; a new store is made by its first ``add``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def add(self, name: str, model: LinearModel) -> None:
        """Save ``model`` beside the others without using it. A ``name`` that exists fails."""
        model.save(self.spark, f"{self.path}/models/{name}")

    def load(self, name: str) -> LinearModel:
        return LinearModel.load(self.spark, f"{self.path}/models/{name}")

    def history(self) -> list[str]:
        """The names of the models put in use, the present one last."""
        if not path_exists(self.spark, f"{self.path}/uses"):
            return []
        uses = self.spark.read.schema("position int, name string").parquet(f"{self.path}/uses")
        return [r["name"] for r in uses.orderBy("position").collect()]

    def in_use(self) -> str | None:
        """The name of the model in use, or None."""
        return (self.history() or [None])[-1]

    def use(self, name: str) -> None:
        """Put a saved model in use; loading it first makes sure that it can be read."""
        self.load(name)
        row = [(len(self.history()), name)]
        self.spark.createDataFrame(row, "position int, name string").coalesce(1).write.mode("append").parquet(f"{self.path}/uses")

    def restore(self) -> str:
        """Go back to the model that was in use before the present one, and return its name."""
        present = self.in_use()
        earlier = [n for n in self.history() if n != present]
        if not earlier:
            raise LookupError(f"{self.path} holds no earlier model")
        self.use(earlier[-1])
        return earlier[-1]
