"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the corpus directory. All but the last preserve their
input columns, including any extra ones. The first stage drops null and empty texts, the second drops null and
duplicate ids, and an empty corpus produces no sequences. See the operator modules for how each stage handles such
rows when run on its own.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.llm import jobs
from vitalake.llm.jaccard import drop_near_duplicates
from vitalake.llm.mixing import round_robin_weights, mix_sources
from vitalake.llm.quality import filter_by_quality
from vitalake.llm.secret_scan import redact_secrets
from vitalake.operators.frames import MaterializationScope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` if present. No documents are dropped."""
    redacted_df = redact_secrets(docs)
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Upsampled documents keep their ids."""
    return mix_sources(
        docs, round_robin_weights(jobs.SOURCE_WEIGHTS), jobs.MIX_TOTAL, jobs.MAX_REPEATS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents, returning one row per piece with its token ids and sequence position."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to the shared directory."""
    (_, first_stage), *remaining_stages = STAGES
    with MaterializationScope() as scope:
        docs = scope.save(
            first_stage(spark, jobs.read_table(spark, sf_dir, "documents"), sf_dir)
        )
        for _, stage in remaining_stages:
            previous_docs, docs = docs, scope.save(stage(spark, docs, sf_dir))
            scope.discard(previous_docs)
        return scope.keep(docs)
