"""A streaming result table with one row per key, stored as a changelog of micro-batches."""

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from askledger.operators.dedup import keep_last
from askledger.operators.joins import union_by_name
from askledger.sources.outputs import Outputs
from askledger.sources.tables import Layout
from askledger.streaming.runtime import format_batch_tag

_COMPACTED_REVISION = -1


class KeyedTable:
    """A merge-on-read table: changes are appended by batch ID and reads keep the latest per key."""

    def __init__(
        self, outputs: Outputs, name: str, layout: Layout, keys: Sequence[str]
    ):
        schema = (
            StructType([*layout.schema])
            .add("revision", "long")
            .add("removed", "boolean")
        )
        self.stored = outputs.table(name, replace(layout, schema=schema))
        self.columns = layout.schema.names
        self.keys = keys

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch's changes have been committed."""
        return self.stored.has_write(format_batch_tag(batch_id))

    def record(
        self, batch_id: int, upserts_df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Idempotently append a micro-batch's upserts, plus tombstones for its `removed` rows."""
        if not self.has_batch(batch_id):
            changes_df = _with_change_metadata(upserts_df, batch_id, removed=False)
            if removed is not None:
                changes_df = union_by_name(
                    changes_df, _with_change_metadata(removed, batch_id, removed=True)
                )
            self.stored.append(changes_df, format_batch_tag(batch_id))

    def read(
        self, predicate: Column | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys.

        `predicate` is pushed down to the file scan, so it must remain true as a row is updated.
        """
        versions_df = self.stored.read(partitions)
        latest_df = keep_last(
            versions_df if predicate is None else versions_df.filter(predicate),
            self.keys,
            ["revision"],
        )
        return latest_df.filter(~F.col("removed")).select(*self.columns)

    def compacted(self) -> DataFrame:
        """Return the current rows, compacting first if change rows outnumber compacted rows."""
        versions_df = self.stored.read()
        is_compacted = F.col("revision") == _COMPACTED_REVISION
        if versions_df.agg(
            F.count_if(~is_compacted) > F.count_if(is_compacted)
        ).first()[0]:
            self.stored.overwrite(
                _with_change_metadata(self.read(), _COMPACTED_REVISION, removed=False)
            )
        return self.read()


def _with_change_metadata(df: DataFrame, revision: int, removed: bool) -> DataFrame:
    return df.withColumns(
        {"revision": F.lit(revision).cast("long"), "removed": F.lit(removed)}
    )
