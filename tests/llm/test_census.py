import pyarrow as pa

from tests.llm.made_up import make_documents_df, random_words
from tests.sessions import changed_settings
from vitalake.llm import census
from vitalake.llm.words import Words


def test_finds_window_shared_by_all_partitions_without_group_skew(spark, monkeypatch):
    docs = make_documents_df(
        spark,
        [
            (doc_id, " ".join(["the same", *random_words(doc_id, 1)]))
            for doc_id in range(64)
        ],
    )
    docs = docs.repartitionByRange(64, "doc_id")

    def run() -> list[tuple[int, int]]:
        with changed_settings(spark, {"spark.sql.shuffle.partitions": "64"}):
            return census.find_repeated_windows(
                docs, lambda texts: Words.of(texts).windows(2), max_fan_out=8
            ).collect()

    def count_group_entries(packed_entries: pa.Table) -> pa.Table:
        return pa.table(
            {
                "doc_id": [len(census._unpack_entries(packed_entries))],
                "position": pa.array([0], pa.int32()),
            }
        )

    assert sorted(run()) == [(doc_id, 0) for doc_id in range(64)]
    monkeypatch.setattr(census, "_find_repeats", count_group_entries)
    group_sizes = [size for size, _ in run()]
    assert sum(group_sizes) == 128
    assert max(group_sizes) < 24
