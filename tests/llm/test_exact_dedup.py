"""Test that streaming exact deduplication is unaffected by arrival order, batching and hash collisions."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from hearthline.llm import exact_dedup, jobs
from hearthline.llm.exact_dedup import find_exact_duplicate_groups
from hearthline.sources.store import VersionedTable
from hearthline.streaming.runner import TriggerConfig
from tests.llm.texts import collect_by_id, make_documents_df
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.failures import Stopped, fail_on_call
from tests.support.reads import measure_bytes_read

INPUT_BATCHES = [
    {5: "a b", 6: "a \n b", 7: "a c", 8: " a b"},
    {2: "a\tb", 9: "a\r\nc", 6: "a \n b", 10: "A b"},
    {1: "a c", 11: "\n\na b", 12: "a\xa0b"},
]
DUPLICATE_GROUPS = {2: [2, 5, 6], 1: [1, 7, 9], 8: [8, 11], 10: [10], 12: [12]}
EXPECTED = {
    doc_id: (doc_id, keep_id, len(ids), doc_id == keep_id)
    for keep_id, ids in DUPLICATE_GROUPS.items()
    for doc_id in ids
}


def append_batch(spark, input_dir, texts) -> None:
    make_documents_df(spark, texts).coalesce(1).write.mode("append").parquet(
        str(input_dir)
    )


def test_state_persists_across_runs(spark, tmp_path):
    for texts in INPUT_BATCHES:
        append_batch(spark, tmp_path / "new texts", texts)
        groups_df = find_exact_duplicate_groups(
            spark, str(tmp_path / "new texts"), str(tmp_path / "out")
        )
    assert collect_by_id(groups_df.drop("digest")) == EXPECTED
    assert list((tmp_path / "out/checkpoint/state").rglob("*.changelog"))


def test_hash_collisions_and_batch_replay_do_not_affect_results(spark, tmp_path):
    for texts in INPUT_BATCHES:
        append_batch(spark, tmp_path / "in", texts)
    args = (
        spark,
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        TriggerConfig(files_per_batch=1),
    )

    def run_dedup():
        return find_exact_duplicate_groups(
            *args, digest=lambda text: length(text).cast("string")
        )

    with fail_on_call(VersionedTable, "write", 2, after=True), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_dedup()
    with fail_on_call(exact_dedup, "_verdicts", 1), pytest.raises(Stopped):
        run_dedup()
    assert collect_by_id(run_dedup().drop("digest")) == EXPECTED


def test_bytes_read_scale_with_matches_not_file_size(spark, tmp_path, record_property):
    rng = random.Random(1)
    input_dir = tmp_path / "in"
    bytes_read = []
    written_texts = []
    input_dir.mkdir()

    def append_texts(texts: list[str]) -> None:
        table = pa.table(
            {
                "doc_id": range(len(written_texts), len(written_texts) + len(texts)),
                "text": texts,
            }
        )
        pq.write_table(
            table, input_dir / f"part [{len(written_texts)}].parquet", row_group_size=10
        )
        written_texts.extend(texts)

    def run_dedup():
        return find_exact_duplicate_groups(
            spark,
            str(input_dir),
            str(tmp_path / "out"),
            TriggerConfig(files_per_batch=1),
        )

    for _ in range(4):
        append_texts([rng.randbytes(5_000).hex() for _ in range(1_000)])
    run_dedup()
    for num_batches in (1, 18, 1):
        for _ in range(num_batches):
            append_texts(
                [
                    written_texts[start + rng.randrange(1_000)]
                    for start in range(0, 4_000, 1_000)
                ]
            )
        bytes_read.append(measure_bytes_read(spark, run_dedup) / num_batches)
    bytes_stored = sum(file.stat().st_size for file in input_dir.iterdir())
    record_property("bytes stored, and read per batch", (bytes_stored, bytes_read))
    assert (
        max(bytes_read) < min(bytes_stored / 20, 2 * bytes_read[0])
        and run_dedup().filter("NOT kept").count() == 80
    )


def test_job_matches_python_reference(spark, sample_dir):
    groups = {}
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        groups.setdefault(
            re.sub(r"[\x20\x09-\x0D]+", " ", doc["text"] or ""), []
        ).append(doc["doc_id"])
    assert collect_by_id(jobs.exact_copies(spark, sample_dir)) == {
        doc_id: (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    }


def test_handles_empty_input(spark, tmp_path, no_docs):
    no_docs.write.parquet(str(tmp_path / "in"))
    assert find_exact_duplicate_groups(spark, str(tmp_path / "in")).collect() == []


def test_handles_edge_cases(spark, tmp_path, odd_docs):
    odd_docs.write.parquet(str(tmp_path / "in"))
    groups_df = find_exact_duplicate_groups(spark, str(tmp_path / "in")).select(
        "doc_id", "keep_id", "group_size"
    )
    singletons = [(doc_id, doc_id, 1) for doc_id in (-(2**62), 3, 6, 7, 7)]
    assert collect_sorted_rows(groups_df) == sorted(
        [(1, 1, 2), (2, 1, 2), (4, 4, 2), (5, 4, 2), *singletons]
    )


def test_job_matches_sql_reference(spark, sample_dir):
    assert_matches_sql(
        jobs.exact_copies(spark, sample_dir), jobs.EXACT_DUPLICATES_SQL, sample_dir
    )
