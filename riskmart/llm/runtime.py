"""What the corpus operators share: stored intermediate tables and memos kept
by Python workers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from riskmart.sources.store import new_run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps start from the files, so a lost executor costs one task and
    never the steps before the write.
    """
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Longer keys are not remembered.  They are rarely words, and text without spaces would fill a worker's memory.
LONGEST_KEY = 64


class Memo(dict):
    """Results of ``make(key)``, computed once per key while they are kept.

    Running text repeats its words, so a worker that remembers them does the
    costly part once per distinct word.  After ``limit`` new entries the older
    ones go, except those asked for since.  With the limit on a key's length,
    that bounds a worker's memory whatever the corpus holds.
    """

    def __init__(self, make: Callable, limit: int = 400_000):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, key):
        if len(key) > LONGEST_KEY:
            return self.make(key)
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        self.keep(key, value)
        return value

    def keep(self, key, value) -> None:
        """Remember a result that was made elsewhere."""
        if len(key) <= LONGEST_KEY:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[key] = value

    def forget(self) -> None:
        self.clear()
        self.older = {}


_last: list[object] = []


def _memos(owner) -> list[Memo]:
    return [value for value in vars(owner).values() if isinstance(value, Memo)]


def alone(owner, remembered: int | None = None):
    """``owner``, after the memos of the operator that used this worker before
    are emptied.  Spark keeps workers between stages, so memos would add up.
    ``remembered`` replaces the limit of each of the owner's memos."""
    if _last and _last[0] is not owner:
        for memo in _memos(_last[0]):
            memo.forget()
    _last[:] = [owner]
    if remembered:
        for memo in _memos(owner):
            memo.limit = remembered
    return owner
