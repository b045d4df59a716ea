"""Synthetic test corpora. None of the text comes from a real source."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.operators.frames import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "blocks",
    "component",
    "component_id",
    "copy",
    "count",
    "digest",
    "doc",
    "host",
    "ids",
    "key",
    "length",
    "n_links",
    "n_words",
    "offset",
    "part",
    "pattern",
    "point",
    "position",
    "rank",
    "rate",
    "score",
    "seed",
    "sequence_id",
    "size",
    "start",
    "target",
    "token",
    "toxic",
    "turns",
    "verdict",
    "version",
    "weight",
    "_salt",
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed: int, count: int) -> list[str]:
    """Generate random alphabetic words, nearly all distinct."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose name collisions in operators."""
    return with_conflicting_columns(create_small_df(spark, rows, schema)).repartition(3)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def brute_force_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node in ``range(num_nodes)``."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for member in components[src]:
                components[member] = components[src]
    return components


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
