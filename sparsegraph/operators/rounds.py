"""What iterative graph operators keep between rounds: arcs laid out once, and states stored as changes.

Arcs are partitioned by source before the first round and stay so, in memory or on the
executors' disks. A round then moves only what it sends. States are stored as the
vertices that each round changes, so a round writes as much as it changes, and a lost
executor costs a rerun of the last round at most.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsegraph.operators.skew import hot_keys
from sparsegraph.session import checkpoint_dir, drop_scratch, last_saved_round, store_state

#: After so many rounds, the changes so far are merged into the table of all vertices.
MERGED = 8
#: So many rounds run as one job where each reads the state before it only once.
TOGETHER = 6


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass
class PlacedArcs:
    """Arcs partitioned by ``key``, one of their ends; those of ``hubs`` are spread over all partitions."""

    arcs: DataFrame
    hubs: list
    hub_arcs: DataFrame | None
    key: str
    stored: DataFrame

    @classmethod
    def place(cls, arcs: DataFrame, key: str = "src", hub_rows: int = 100_000) -> PlacedArcs:
        """Lay out ``arcs``. Vertices with ``hub_rows`` arcs or more are hubs, the 1000 largest at most."""
        stored, n = store_state(arcs), _partitions(arcs.sparkSession)
        hubs = [r[0] for r in hot_keys(stored, key, hub_rows).collect()]
        is_hub = F.col(key).isin(hubs)
        few = stored.where(~is_hub) if hubs else stored
        hub_arcs = stored.where(is_hub).repartition(n).persist() if hubs else None
        return cls(few.repartition(n, key).persist(), hubs, hub_arcs, key, stored)

    def meet(self, vertices: DataFrame) -> DataFrame:
        """Inner join of the arcs with ``vertices``, one row per vertex, on ``key``."""
        met = self.arcs.join(vertices, self.key)
        if self.hubs:
            few = F.broadcast(vertices.where(F.col(self.key).isin(self.hubs)))
            met = met.unionByName(self.hub_arcs.join(few, self.key))
        return met

    def rounds_together(self, left: int) -> int:
        """How many of the rounds ``left`` to run as one job: one where hubs, which are looked up apart, make each read the state twice."""
        return 1 if self.hubs else min(TOGETHER, left)

    def release(self) -> None:
        """Free the arcs once no round needs them any more."""
        for rows in (self.arcs, self.hub_arcs):
            if rows is not None:
                rows.unpersist()
        drop_scratch(self.stored)


@dataclass
class VertexStates:
    """The state of every vertex over the rounds of an iteration, each stored in ``folder/round=k``.

    Round 0 has all vertices; later ones have those they changed. The newest row of a vertex counts.
    """

    spark: SparkSession
    folder: str
    schema: str
    done: int
    merged: int = -1
    _all: DataFrame | None = field(default=None, repr=False)

    @classmethod
    def start(cls, first: DataFrame, stage: str | None = None, most: int | None = None) -> VertexStates:
        """Store ``first`` as round 0, or go on after the last complete round (up to ``most``) in ``stage``."""
        spark = first.sparkSession
        folder = (stage or f"{checkpoint_dir(spark)}/rounds-{uuid.uuid4().hex}").rstrip("/")
        done, found = last_saved_round(spark, folder, most) if stage else (0, None)
        if found is None:
            first.write.mode("overwrite").parquet(f"{folder}/round=0")
        return cls(spark, folder, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in first.schema), done)

    def changed(self, k: int | None = None) -> DataFrame:
        """The vertices that round ``k``, by default the last one, changed."""
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/round={self.done if k is None else k}")

    def _newest(self, first: int, last: int) -> DataFrame:
        paths = [f"{self.folder}/round={k}" for k in range(first, last + 1)]
        rows = self.spark.read.schema(f"{self.schema}, round int").option("basePath", self.folder).parquet(*paths)
        if first == last:
            return rows
        values = [c for c in rows.columns if c != "id"]
        return rows.groupBy("id").agg(F.max_by(F.struct(*values), "round").alias("newest")).select("id", "newest.*")

    def at(self, k: int | None = None) -> DataFrame:
        """All vertices as they are after round ``k``, by default the last one."""
        return self._newest(0, self.done if k is None else k).drop("round")

    def current(self) -> DataFrame:
        """All vertices, partitioned by ``id``, with the last ``round`` that changed them. For use within the next round."""
        if self._all is None or self.done - self.merged >= MERGED:
            self.release()
            self._all = self._newest(0, self.done).repartition(_partitions(self.spark), "id").persist()
            self.merged = self.done
        if self.merged == self.done:
            return self._all
        newer = self._newest(self.merged + 1, self.done)
        values = [c for c in newer.columns if c != "id"]
        newer = newer.select("id", F.struct(*values).alias("newer")).hint("shuffle_hash")
        merged = self._all.join(newer, "id", "left").select("id", F.coalesce("newer", F.struct(*values)).alias("newest"))
        return merged.select("id", "newest.*")

    def add(self, changes: DataFrame) -> None:
        """Store ``changes`` as the next round."""
        changes.write.mode("overwrite").parquet(f"{self.folder}/round={self.done + 1}")
        self.done += 1

    def release(self) -> None:
        """Free the table that ``current`` keeps."""
        if self._all is not None:
            self._all.unpersist()
            self._all = None
