import random
import struct
import zlib
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from pulcro.llm.packing import build_sequences, chunk_documents, pack_chunks
from pulcro.llm.packing_plan import (
    pack_best_fit_decreasing,
    apply_linear_grouping,
    plan_bins,
)
from pulcro.llm.queries import packed_documents
from tests.helpers import assert_rows, sort_rows, write_tables
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_df,
    make_documents_df,
    with_conflicting_columns,
)


def count_sequences(bin_groups):
    return sum(bin_group.count for bin_group in bin_groups)


def assert_gapless(placements, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, max_examples=150)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 30) | st.integers(1, 10**12)),
    st.integers(1, 20),
)
def test_plan_contains_exactly_the_input_chunks(histogram, n_groups):
    planned_counts = Counter()
    for bin_group in plan_bins(histogram, 60, n_groups, 0.125):
        assert (
            bin_group.count > 0
            and 60
            > bin_group.room
            == 60 - sum(size * count for size, count in bin_group.content)
            >= 0
        )
        for length, count in bin_group.content:
            planned_counts[length] += count * bin_group.count
    assert planned_counts == histogram


def test_linear_grouping_produces_equal_sized_groups():
    assert apply_linear_grouping({90: 1, 80: 4, 70: 1, 60: 2, 50: 1}, 3) == {
        90: 3,
        80: 3,
        60: 3,
    }


def test_plan_beats_best_fit_decreasing_on_its_worst_case():
    histogram = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert count_sequences(pack_best_fit_decreasing([], histogram, 1000)) == 1100
    assert count_sequences(plan_bins(histogram, 1000, 50, 0.125)) == 900


def test_packs_all_documents_and_edge_cases_with_little_padding(
    spark, small_dir, documents, byte_ids, tmp_path
):
    boundary_texts = [" a" * 2047, " a" * 2048, " a" * 4095]
    rows = [
        *documents,
        documents[0],
        *({"text": text} for text in EDGE_CASE_TEXTS + boundary_texts),
    ]
    expected = []
    for doc in rows:
        ids = [*byte_ids(doc["text"]), 0]
        for chunk_index, end in enumerate(
            range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)
        ):
            chunk = ids[max(end - 2048, 0) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append(
                (doc.get("doc_id"), chunk_index, end - len(chunk), len(chunk), checksum)
            )
    placements = packed_documents(
        spark, write_tables(tmp_path, small_dir, documents=rows)
    ).collect()
    assert sort_rows(row[:5] for row in placements) == sort_rows(expected)
    assert (
        assert_gapless(placements, 2048)
        <= sum(row.length for row in placements) / 2048 * 1.01 + 1
    )


def test_documents_round_trip_through_packed_sequences(spark, byte_ids):
    texts = ["one two three " * n for n in range(12)]
    chunks_df = chunk_documents(
        make_documents_df(spark, texts), capacity=16, end_id=50256, with_ids=True
    )
    placements_df = pack_chunks(chunks_df.drop("ids"), capacity=16)
    sequences = {
        row.sequence_id: row.ids
        for row in build_sequences(placements_df, chunks_df).collect()
    }
    reconstructed = defaultdict(list)
    for row in sorted(placements_df.collect()):
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert reconstructed == {
        doc_id: [*byte_ids(text), 50256] for doc_id, text in enumerate(texts)
    }


def test_skewed_lengths_invalid_lengths_and_conflicting_columns(spark, many_partitions):
    rng = random.Random(1)
    rows = [(7, 0, 30)] * 1000 + [
        (doc_id, 0, rng.randint(1, 100)) for doc_id in range(2000)
    ]
    invalid_rows = [(None, None, None), (1, 1, 0), (1, 2, 101)]
    chunks_df = with_conflicting_columns(
        make_df(spark, rows + invalid_rows, "doc_id bigint, piece int, length int"),
        "times",
        "offset",
    )
    placements_df = pack_chunks(chunks_df, capacity=100)
    assert_rows(
        placements_df.where("sequence_id IS NULL").select("doc_id", "piece", "length"),
        invalid_rows,
    )
    packed = placements_df.where("sequence_id IS NOT NULL").collect()
    assert len(packed) == len(rows) and {row.times for row in packed} == {"times"}
    assert assert_gapless(packed, 100) <= count_sequences(
        pack_best_fit_decreasing([], Counter(row[2] for row in rows), 100)
    )


def test_empty_input_produces_no_sequences(spark):
    assert pack_chunks(chunk_documents(make_documents_df(spark, []))).collect() == []
