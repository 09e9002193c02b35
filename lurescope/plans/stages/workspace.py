"""Working directory for the intermediate outputs shared between training stages."""

from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from lurescope.cluster import new_scratch_path
from lurescope.errors import MissingInput
from lurescope.sources import store

Inputs = Mapping[str, str | None]


@dataclass(frozen=True)
class Workspace:
    """One versioned output directory per stage. Each version records its inputs as metadata."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Workspace":
        return cls(spark, root or new_scratch_path(spark, "workspace"))

    def publish(self, stage: str, inputs: Inputs) -> AbstractContextManager[str]:
        return store.new_version(self.spark, f"{self.root}/{stage}", inputs=inputs)

    def finished(self, stage: str, inputs: Inputs) -> str | None:
        """Return the stage's latest version path if it was built from `inputs`, otherwise None."""
        version = store.find_latest_version(self.spark, f"{self.root}/{stage}")
        return (
            version
            if version
            and store.read_version_metadata(self.spark, version)["inputs"] == inputs
            else None
        )

    def require(self, *stages: str) -> dict[str, str]:
        """Return each stage's latest version path, or raise an error listing all missing stages."""
        versions = {
            stage: store.find_latest_version(self.spark, f"{self.root}/{stage}")
            for stage in stages
        }
        missing = [stage for stage, version in versions.items() if version is None]
        if missing:
            raise MissingInput(
                f"Missing in {self.root}: {', '.join(missing)}. Run these stages first."
            )
        return versions
