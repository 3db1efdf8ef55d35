"""Results of running aggregates: a current table and the changes since.

Every micro-batch stores the keys that it changed.  The results only move one
way (counts grow, a first month moves back), so the answer for a key is the
greatest or the least of all its stored values, and it does no harm if a value is
stored twice.  That makes folding safe at any point: the current table is written
whole, in a place of its own, before anything that went into it is emptied.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

#: Batches after which a running stream folds its changes.
FOLD_AFTER = 50
#: Places for the current table.  More than one holds rows only after a stop between writing and emptying.
PLACES = 8


class Changes:
    """``best`` picks the value that counts from all values of a key."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], best: Column):
        self.spark, self.path, self.schema, self.keys, self.best = spark, path, schema, keys, best
        self.checkpoint = f"{path}/_checkpoint"
        self.columns = spark.createDataFrame([], schema).columns
        self.changes = f"{path}/changes"

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch; one that is repeated replaces itself."""
        batch.write.mode("overwrite").parquet(f"{self.changes}/batch_id={batch_id}")
        if (batch_id + 1) % FOLD_AFTER == 0:
            self.fold()

    def _stored(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(*paths)

    def _merged(self, rows: DataFrame) -> DataFrame:
        value = next(c for c in self.columns if c not in self.keys)
        return rows.groupBy(*self.keys).agg(self.best.alias(value)).select(self.columns)

    def read(self) -> DataFrame:
        """The results so far, folded or not."""
        return self._merged(self._stored(self.path))

    def _places(self) -> dict[str, bool]:
        """Places of the current table, and whether each holds rows."""
        found = {}
        for number in range(PLACES):
            place = f"{self.path}/current/place={number}"
            try:
                found[place] = not self._stored(place).isEmpty()
            except AnalysisException:  # never written
                found[place] = False
        return found

    def current(self) -> DataFrame:
        """The current table: the results as of the last fold."""
        return self._merged(self._stored(f"{self.path}/current"))

    def fold(self) -> None:
        """Write all results into the current table and empty the changes.  Call it
        while the stream is stopped; a running stream does so by itself."""
        places = self._places()
        free = next(place for place, used in places.items() if not used)
        folded = [self.changes, *(place for place, used in places.items() if used)]
        self._merged(self._stored(*folded)).write.mode("overwrite").parquet(free)
        nothing = self.spark.createDataFrame([], self.schema).coalesce(1)
        for path in folded:
            nothing.write.mode("overwrite").parquet(path)
