"""Load audit log that tracks a typed table's complete partitions and failed inputs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewake.operators.rows import first_per_key
from ratewake.schemas import BOOLEAN, TIMESTAMP, LONG, STRING, build_schema
from ratewake.sources.folders import FolderTable, exclude_partitions


class LoadLog:
    """Track each input's load outcome and each partition write for a typed table.

    A marker is logged before and after each write. A partition is complete if it has files and
    its latest write, if any, has both markers. Tables populated by external tools or copied
    without their log are therefore not reloaded.
    """

    def __init__(self, table: FolderTable, path: str) -> None:
        key_schema = build_schema(**dict.fromkeys(table.keys, STRING))
        entry_schema = build_schema(
            key_schema, input_id=LONG, status=STRING, n_rows=LONG, logged_at=TIMESTAMP
        )
        marker_schema = build_schema(key_schema, run=LONG, finished=BOOLEAN)
        self.table = table
        self.entries = FolderTable(table.spark, path, entry_schema, ("year",))
        self.marks = FolderTable(
            table.spark, f"{path}_writes", marker_schema, ("year",), rebalance=False
        )
        self._keys = list(table.keys)

    @contextmanager
    def writing(self, partitions: DataFrame) -> Iterator[None]:
        """Mark a snapshot of ``partitions`` as started, then as finished if the block succeeds."""
        run_id = self.marks.read().agg(F.zeroifnull(F.max("run")) + 1).first()[0]
        markers = partitions.withColumn("run", F.lit(run_id).cast(LONG))
        self.marks.append(markers.withColumn("finished", F.lit(False)))
        yield
        self.marks.append(markers.withColumn("finished", F.lit(True)))

    def record(self, outcomes: DataFrame, id_col: str) -> None:
        """Log new or changed outcomes, identifying each input by ``id_col``."""
        audit_cols = {"input_id": F.col(id_col), "logged_at": F.current_timestamp()}
        join_keys = [*self._keys, "input_id", "status", "n_rows"]
        self.entries.append(
            outcomes.withColumns(audit_cols).join(
                self.outcomes(), join_keys, "left_anti"
            )
        )

    def outcomes(self) -> DataFrame:
        """Return the latest log entry for each input."""
        return first_per_key(
            self.entries.read(), [*self._keys, "input_id"], [F.desc("logged_at")]
        )

    def failures(self) -> DataFrame:
        """Return the log entries of inputs rejected on their latest load attempt."""
        return self.outcomes().filter(~F.col("status").isin("loaded", "empty"))

    def finished_folders(self) -> DataFrame:
        """Return the stored partitions, excluding those whose latest write did not complete."""
        latest = (
            self.marks.read()
            .groupBy(*self._keys)
            .agg(F.max(F.struct("run", "finished")))
        )
        incomplete = latest.toDF(*self._keys, "mark").filter(~F.col("mark.finished"))
        return (
            self.table.sizes()
            .select(*self._keys)
            .join(incomplete, self._keys, "left_anti")
        )

    def pending(self, inputs: DataFrame) -> DataFrame:
        """Return the inputs whose typed partition is missing or incomplete at call time."""
        if not self.table.exists():
            return inputs
        return exclude_partitions(inputs, self.finished_folders())
