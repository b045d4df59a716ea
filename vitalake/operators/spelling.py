"""An exact string similarity join for edit distances of at most two, without an all-pairs comparison.

If the shorter string of a pair is split into segments, two edits affect at most two of them, and the rest appear
in the other string at known offsets. Each string therefore gets a signature for every way of omitting two segments,
and only strings that share a signature are compared. This extends Li et al., "Pass-Join" (2011), to any number of
segments.

Fewer segments give fewer but less selective signatures. Strings with a hot signature are not dropped; they are
retried with more segments, and signatures that remain hot are salted.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.operators.frames import materialize, union_all
from vitalake.operators.lookup import lookup_join
from vitalake.session import get_shuffle_partitions

MAX_EDIT_DISTANCE = 2
SEGMENT_COUNTS = (3, 8, 24)

# Hash each bigram to one of 64 bits. An edit removes at most two bigrams and adds at most two,
# so comparing the bitmaps prunes most candidates cheaply.
_BIGRAM_BITMAP_SQL = "aggregate(sequence(1, length(text)), 0L, (bits, i) -> bits | shiftleft(1L, hash(substr(text, i, 2)) & 63))"
_BITS_PER_EDIT = 4


def find_similar_pairs(df: DataFrame, crowd: int = 256, tile: int = 1000) -> DataFrame:
    """Return all row pairs with the same ``block`` and similar ``text``, as ``id_a`` < ``id_b`` and edit ``distance``.

    ``df`` must have a unique ``id``, a ``block`` and a ``text``, and is read more than once. A signature shared by
    more than ``crowd`` strings is considered hot. Rows are deduplicated by block and text before comparison, and
    matches are then expanded to row pairs in buckets of about ``tile`` rows so that duplicates do not skew one task.
    Neither setting affects the result.
    """
    distinct = df.groupBy("block", "text").agg(
        F.min("id").alias("spelling"), F.count("*").alias("copies")
    )
    num_tiles_sql = f"int(ceil(copies / {tile})) AS tiles"
    spellings = materialize(
        distinct.selectExpr("*", num_tiles_sql, f"{_BIGRAM_BITMAP_SQL} AS outline")
    )
    duplicates = spellings.where("copies > 1")
    exact_matches = duplicates.selectExpr(
        "spelling AS spelling_a",
        "tiles AS tiles_a",
        "spelling AS spelling_b",
        "tiles AS tiles_b",
        "0 AS distance",
    )
    pairs = union_all([exact_matches, _find_similar_spellings(spellings, crowd)])

    # A spelling is identified by its lowest row id, so only duplicated spellings have more ids to look up.
    members = lookup_join(df, duplicates, ["block", "text"]).selectExpr(
        "id", "spelling", "pmod(hash(id), tiles) AS tile"
    )
    for side in "ab":
        pairs = pairs.withColumn(
            f"tile_{side}", F.expr(f"explode(sequence(0, tiles_{side} - 1))")
        )
        pairs = pairs.join(
            _suffix_columns(members, side), [f"spelling_{side}", f"tile_{side}"], "left"
        )
        pairs = pairs.withColumn(
            f"id_{side}", F.coalesce(f"id_{side}", f"spelling_{side}")
        )
    return pairs.where("spelling_a != spelling_b OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b", "distance"
    )


def _find_similar_spellings(spellings: DataFrame, crowd: int) -> DataFrame:
    matches = []
    for num_segments in SEGMENT_COUNTS[:-1]:
        signatures = _generate_signatures(spellings, num_segments)
        flagged = signatures.groupBy("signature").agg(
            F.expr(f"count(*) > {crowd} AND bool_or(is_own) AS is_common")
        )
        hot_signatures = materialize(flagged.where("is_common"))
        if hot_signatures.isEmpty():
            break
        signatures = lookup_join(signatures, hot_signatures, ["signature"], "left")
        matches.append(_compare_candidates(signatures.where("is_common IS NULL")))
        remaining = materialize(
            signatures.where("is_common").select(*spellings.columns).distinct()
        )
        # Repartition despite the small data size: each string is about to expand to over a hundred signatures.
        spellings = remaining.repartition(
            get_shuffle_partitions(remaining.sparkSession), "spelling"
        )
    else:
        signatures = _salt_hot_signatures(
            materialize(_generate_signatures(spellings, SEGMENT_COUNTS[-1]).distinct()),
            crowd,
        )
    return union_all([*matches, _compare_candidates(signatures)]).distinct()


def _salt_hot_signatures(signatures: DataFrame, crowd: int) -> DataFrame:
    """Salt each hot signature into buckets of about ``crowd`` ``is_own`` rows; each of its strings probes every bucket."""
    salt_counts = (
        signatures.where("is_own")
        .groupBy("signature")
        .agg(F.expr(f"ceil(count(*) / {crowd}) AS parts"))
    )
    return (
        lookup_join(signatures, salt_counts, ["signature"])
        .withColumn("part", F.expr("explode(sequence(0, parts - 1))"))
        .withColumn("is_own", F.expr("is_own AND part = pmod(hash(spelling), parts)"))
        .withColumn("signature", F.xxhash64("signature", "part"))
    )


def _generate_signatures(spellings: DataFrame, num_segments: int) -> DataFrame:
    """Generate each string's own signatures, plus probe signatures for similar strings of equal or shorter length.

    ``shorter`` is the length difference, at most two. Segments ``first`` and ``second`` are omitted. If they are
    not adjacent, each contains one edit, and the first edit offsets the segments between them by ``shift``.
    """
    layouts = ", ".join(
        f"struct({first} AS first, {second} AS second, {length_diff} AS shorter, {shift} AS shift)"
        for first, second in combinations(range(num_segments), 2)
        for length_diff in range(MAX_EDIT_DISTANCE + 1)
        for shift in ((0,) if second == first + 1 else range(length_diff - 1, 2))
    )

    def offset_sql(segment: str) -> str:
        return f"int(({segment}) * size div {num_segments})"

    substrings = [
        f"substring(text, 1, {offset_sql('first')})",
        f"substring(text, 1 + {offset_sql('first + 1')} + shift, {offset_sql('second')} - {offset_sql('first + 1')})",
        f"substring(text, 1 + {offset_sql('second + 1')} + shorter)",
    ]
    return (
        spellings.selectExpr("*", f"inline(array({layouts}))")
        .withColumn("size", F.expr("length(text) - shorter"))
        .where("size >= 0")
        .selectExpr(
            *spellings.columns,
            f"xxhash64(block, size, {', '.join(substrings)}) AS signature",
            "shorter = 0 AND shift = 0 AS is_own",
        )
    )


def _compare_candidates(signatures: DataFrame) -> DataFrame:
    """Verify pairs that share a signature by edit distance. Side ``a`` is the shorter string, or the lower id on a tie."""
    probe_df = signatures.select(
        "signature", "block", "spelling", "tiles", "outline", "text"
    )
    # Spark estimates the signatures at their pre-explode size, and might broadcast them without the merge hint.
    index_df = signatures.where("is_own").select(*probe_df.columns).hint("merge")
    is_candidate = F.expr(
        f"bit_count(outline_a ^ outline_b) <= {_BITS_PER_EDIT * MAX_EDIT_DISTANCE}"
    )
    is_ordered = F.expr("(length(text_a), spelling_a) < (length(text_b), spelling_b)")
    # Use a conditional to run the cheap checks first; with separate filters, Spark could evaluate Levenshtein first.
    distance = F.when(
        is_candidate & is_ordered,
        F.levenshtein("text_a", "text_b", threshold=MAX_EDIT_DISTANCE),
    )
    return (
        _suffix_columns(index_df, "a")
        .join(
            _suffix_columns(probe_df, "b"),
            F.expr("signature_a = signature_b AND block_a = block_b"),
        )
        .withColumn("distance", distance)
        .where("distance >= 0")
        .select("spelling_a", "tiles_a", "spelling_b", "tiles_b", "distance")
    )


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{column}_{suffix}" for column in df.columns))
