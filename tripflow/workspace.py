"""Where a lakehouse keeps its layers.

Inputs are read from a folder of Parquet tables (``<name>.parquet``). Silver,
Gold, quarantine, metrics and models are written under the shared folder the
cluster names in ``spark.checkpoint.dir``; every application gets its own
subfolder, so runs never overwrite each other's tables. To share layers and
models between applications, name a fixed folder in
``spark.tripflow.lakehouse.dir``: what one application has completed there, the
next one reads.

An append-only log beside the layers says which of them are complete. A layer
counts as current only while no layer it was made from has been rewritten since.
"""

from __future__ import annotations

import hashlib
import threading
import time
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SHARED_ROOT = "spark.tripflow.lakehouse.dir"
LOG_SCHEMA = "layer string, complete boolean, at bigint, version string"
# The layers that each layer is made from.
MADE_FROM = {"silver": [], "gold": ["silver"], "models": ["silver", "gold"]}


def work_root(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``, also made the RDD checkpoint folder if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage that every executor can reach"
        )
    root = root.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{root}/rdd")
    return root


@dataclass
class Lakehouse:
    """Paths of one lakehouse: raw inputs in ``inputs``, every layer under ``root``."""

    spark: SparkSession
    inputs: str
    root: str
    shared: bool = False
    log: dict = field(default_factory=dict)
    loaded: dict = field(default_factory=dict)
    lock: threading.RLock = field(default_factory=threading.RLock)

    def input(self, name: str) -> str:
        return f"{self.inputs.rstrip('/')}/{name}.parquet"

    @property
    def silver_path(self) -> str:
        return f"{self.root}/silver/trips"

    def gold_path(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    @property
    def metrics_path(self) -> str:
        return f"{self.root}/metrics/cleaning"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine/rejected_trips"

    @property
    def request_quarantine_path(self) -> str:
        return f"{self.root}/quarantine/quote_requests"

    def model_path(self, part: str, version: str | None = None) -> str:
        """One part of a model set: a label's model, ``holdout`` (the rows it was evaluated on) or ``metrics``.

        Without a version, the set that was completed last.
        """
        return f"{self.root}/models/{version or self.version('models')}/{part}"

    @property
    def _log_path(self) -> str:
        return f"{self.root}/log"

    def record(self, layer: str, complete: bool, version: str = "") -> None:
        """Log that a rewrite of a layer begins, or that the layer is complete."""
        at = time.time_ns()
        row = self.spark.createDataFrame([(layer, complete, at, version)], LOG_SCHEMA)
        row.coalesce(1).write.mode("append").json(self._log_path)
        self.log[layer] = (at, complete, version)

    def _latest(self) -> dict:
        if self.shared:
            try:
                rows = self.spark.read.schema(LOG_SCHEMA).json(self._log_path).collect()
            except AnalysisException:  # nothing has been written here yet
                rows = []
            self.log = {r["layer"]: (r["at"], r["complete"], r["version"]) for r in sorted(rows, key=lambda r: r["at"])}
        return self.log

    def is_current(self, layer: str) -> bool:
        """True if the layer is complete and nothing it was made from has been rewritten since."""
        log = self._latest()
        at, complete, _ = log.get(layer, (0, False, ""))
        return complete and all(log.get(source, (at,))[0] < at for source in MADE_FROM[layer])

    def version(self, layer: str) -> str:
        return self.log.get(layer, (0, False, ""))[2]


_LAKES: dict[tuple[str, str], Lakehouse] = {}
_LAKES_LOCK = threading.Lock()


def lakehouse(spark: SparkSession, inputs: str) -> Lakehouse:
    """The session's lakehouse over the input folder ``inputs``, created on first use."""
    key = (spark.sparkContext.applicationId, inputs.rstrip("/"))
    with _LAKES_LOCK:
        lake = _LAKES.get(key)
        if lake is None:
            tag = hashlib.sha1(key[1].encode()).hexdigest()[:10]
            fixed = spark.conf.get(SHARED_ROOT, None)
            root = f"{fixed.rstrip('/')}/{tag}" if fixed else f"{work_root(spark)}/tripflow/{key[0]}/{tag}"
            lake = Lakehouse(spark=spark, inputs=key[1], root=root, shared=bool(fixed))
            _LAKES[key] = lake
        return lake
