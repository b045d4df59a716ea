"""A many-to-one join that salts hot keys to mitigate data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.operators.frames import create_small_df
from vitalake.operators.hot_keys import get_hot_key_slice_counts


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join each row of ``df`` to the row of ``lookup_df`` with the same key, as an inner or a left join.

    A lookup table under the session's broadcast threshold is joined directly. Otherwise the join keys of ``df``
    are first scanned for hot keys; if that is expensive, pass a cheaper ``probe`` with a similar key distribution.
    Rows with a hot key are salted, and the matching lookup row is replicated for each salt. Null counts as a key,
    because an outer join would also send all null keys to a single task.

    The choice of salted keys never changes the result. The salt is a hash of the whole row, so task retries
    partition rows deterministically; ``df`` should therefore include a column that distinguishes its rows.
    """
    keys = list(keys)
    key_hash = F.xxhash64(*keys)
    salt_counts = (
        {}
        if fits_broadcast(lookup_df)
        else get_hot_key_slice_counts(df if probe is None else probe, key_hash)
    )
    if not salt_counts:
        return df.join(lookup_df, keys, how)

    hot_keys = F.broadcast(
        create_small_df(df.sparkSession, salt_counts.items(), "_hot long, _slices int")
    )
    num_salts = F.coalesce("_slices", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, key_hash == F.col("_hot"), "left")
            .withColumn("_salt", salt)
            .drop("_hot", "_slices")
        )

    replicated = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return (
        add_salt(df, F.pmod(F.hash(*df.columns), num_salts))
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark will broadcast ``df`` automatically. PySpark has no public API for this check."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
