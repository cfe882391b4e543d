from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import to_multiset
from waybill.llm.training_order import (
    permute,
    read_shards,
    stream_sequences,
    write_shards,
)
from waybill.session import session_settings

ROWS = [(n, generate_text(n, 3 * n)) for n in range(60)] + EDGE_CASE_ROWS
SHARD_OPTIONS = {"sequence_tokens": 100, "sequences_per_shard": 300}


@pytest.fixture(scope="module")
def written(spark, vocabularies, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("shards"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        return output_dir, write_shards(
            create_documents_df(spark, ROWS),
            vocabularies["byte"][0],
            output_dir,
            key=7,
            **SHARD_OPTIONS,
        )


def read_shard_bytes(output_dir):
    return {
        path.parent.name: path.read_bytes()
        for path in Path(output_dir).glob("shards/*/part-*")
    }


@settings(deadline=None)
@given(st.integers(0, 1100), st.integers())
def test_permutation_is_bijective_and_invertible(count, key):
    slots = permute(np.arange(count), count, key)
    assert (
        sorted(slots)
        == list(range(count))
        == permute(slots, count, key, inverse=True).tolist()
    )


def test_permutation_decorrelates_adjacent_indices_and_depends_on_key():
    indices = np.arange(10_000)
    slots_a, slots_b = (permute(indices, 10**13, key) for key in (1, 2))
    assert (
        np.abs(
            np.corrcoef([indices, slots_a, slots_b, np.roll(slots_a, 1)]) - np.eye(4)
        ).max()
        < 0.05
    )
    assert slots_a[17] == permute(indices[17:18], 10**13, 1)[0]


def test_documents_round_trip_through_shards(spark, vocabularies, written):
    output_dir, layout = written
    shuffled_sequences = np.array(list(stream_sequences(output_dir)))
    token_ids = (
        shuffled_sequences[permute(np.arange(layout.sequences), layout.sequences, 7)]
        .ravel()
        .tolist()
    )
    doc_index = (
        spark.read.parquet(f"{output_dir}/documents").orderBy("first_token").collect()
    )
    decoded = [
        (doc_id, vocabularies["byte"][1].decode(token_ids[start : start + n], False))
        for doc_id, start, n in doc_index
    ]
    assert to_multiset(decoded) == to_multiset(
        (doc_id, (text or "") + "<|endoftext|>") for doc_id, text in ROWS
    )
    assert [row.doc_id for row in doc_index[2:]] == sorted(
        doc_id for doc_id, _ in ROWS if doc_id is not None
    )
    assert sum(row.n_tokens for row in doc_index) == layout.tokens and set(
        token_ids[layout.tokens :]
    ) == {layout.end_id}


def test_shards_have_fixed_stride_and_reads_resume_from_any_slot(spark, written):
    output_dir, layout = written
    sizes = [
        len(read_shard_bytes(output_dir)[f"shard={shard_id}"])
        for shard_id in range(layout.shards)
    ]
    assert (
        set(sizes[:-1]) == {300 * layout.stride}
        and sum(sizes) == layout.sequences * layout.stride
    )
    all_sequences = [ids.tobytes() for ids in stream_sequences(output_dir)]
    for slot in (300, 451, layout.sequences, layout.sequences + 1):
        assert [
            ids.tobytes() for ids in stream_sequences(output_dir, slot)
        ] == all_sequences[slot:]
    records = read_shards(spark, output_dir, 451).orderBy("slot").collect()
    assert [bytes(row.ids) for row in records] == all_sequences[451:]
    assert records[0][:3] == (451, 1, 151 * layout.stride)
    assert permute(np.array([records[0].sequence]), layout.sequences, 7) == [451]


def test_shard_bytes_are_independent_of_partitioning_and_pass_count(
    spark, vocabularies, written, tmp_path
):
    write_shards(
        create_documents_df(spark, ROWS[::-1]),
        vocabularies["byte"][0],
        str(tmp_path),
        key=7,
        passes=1,
        **SHARD_OPTIONS,
    )
    assert read_shard_bytes(tmp_path) == read_shard_bytes(written[0])


def test_empty_input_writes_no_shards_and_existing_output_is_not_overwritten(
    spark, vocabularies, tmp_path
):
    args = create_documents_df(spark, []), vocabularies["word"][0], str(tmp_path), 7
    assert write_shards(*args).shards == 0
    assert read_shards(spark, str(tmp_path)).isEmpty() and not list(
        stream_sequences(str(tmp_path))
    )
    with pytest.raises(FileExistsError):
        write_shards(*args)
