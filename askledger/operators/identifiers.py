"""Generate deterministic ids that do not collide with those in existing tables."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unused_prefix(ids_df: DataFrame, base: str) -> str:
    """Return the first prefix of `base`-, `base`.2-, `base`.3-, ... unused in single-column `ids_df`."""
    prefixes = itertools.chain(
        [f"{base}-"], (f"{base}.{n}-" for n in itertools.count(2))
    )
    existing_id = F.col(ids_df.columns[0])
    return next(
        prefix
        for prefix in prefixes
        if ids_df.filter(existing_id.startswith(prefix)).isEmpty()
    )
