"""Versioned artifact store: models, scalers, label tables, statistics and datasets.

Layout: `<root>/<name>/v000001/...`. A save writes a whole new version folder and marks it complete last;
the latest version is the highest complete one, so readers never see a half-written one and
an existing version is never overwritten.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession

from cairn.session import job_dir
from cairn.sources import shared_files


class ArtifactStore:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @classmethod
    def for_session(cls, spark: SparkSession, base: str) -> "ArtifactStore":
        """The store of what was fitted on the tables under `base`; other folders have their own."""
        return cls(job_dir(spark, "artifacts", base=base))

    def _dir(self, name: str) -> str:
        return os.path.join(self.root, name)

    def versions(self, name: str) -> list[int]:
        return sorted(int(x[1:]) for x in shared_files.names(self._dir(name)) if x.startswith("v") and x[1:].isdigit())

    def latest(self, name: str) -> int | None:
        complete = [v for v in self.versions(name) if shared_files.exists(os.path.join(self._dir(name), f"v{v:06d}", "_COMPLETE"))]
        return max(complete, default=None)

    def path(self, name: str, version: int | None = None) -> str:
        v = self.latest(name) if version is None else version
        if v is None:
            raise FileNotFoundError(f"no saved version of {name}")
        return os.path.join(self._dir(name), f"v{v:06d}")

    def save(self, name: str, models: dict | None = None, params: dict | None = None,
             tables: dict[str, DataFrame] | None = None, version: int | None = None) -> int:
        """Write a new version holding MLlib models, JSON parameters and Parquet tables.

        `version` pins the number (e.g. a stream batch id) so a replay finds it present and skips.
        """
        existing = self.versions(name)
        v = version if version is not None else (max(existing) + 1 if existing else 1)
        target = os.path.join(self._dir(name), f"v{v:06d}")
        if v in existing and shared_files.exists(os.path.join(target, "_COMPLETE")):
            return v
        for key, model in (models or {}).items():
            model.write().overwrite().save(os.path.join(target, "models", key))
        for key, df in (tables or {}).items():
            df.write.mode("overwrite").parquet(os.path.join(target, "tables", key))
        shared_files.write_text(os.path.join(target, "params.json"), json.dumps(params or {}, sort_keys=True))
        shared_files.write_text(os.path.join(target, "_COMPLETE"), "ok")
        return v

    def load_params(self, name: str, version: int | None = None) -> dict:
        return json.loads(shared_files.read_text(os.path.join(self.path(name, version), "params.json")))

    def load_model(self, name: str, key: str, loader, version: int | None = None):
        return loader.load(os.path.join(self.path(name, version), "models", key))

    def load_table(self, spark: SparkSession, name: str, key: str, version: int | None = None) -> DataFrame:
        return spark.read.parquet(os.path.join(self.path(name, version), "tables", key))
