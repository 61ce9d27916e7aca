"""Test WAL frame queries against a sequential reference model, using site and fuzzed captures.

The frames built here are synthetic, and some are deliberately corrupted.
"""

import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from changeflow.functions.pg_types import to_source_dtypes
from changeflow.queries import frames
from changeflow.queries.tables import WIDENED_LOAN_DDL, read
from tests import frame_samples as made
from tests.frame_model import CaptureModel
from tests.frame_samples import COMMIT, INT8, TEXT, UNCHANGED
from tests.support import (
    assert_same_rows,
    load,
    collect_rows,
    run_queries,
    to_sorted_tuples,
    write_site_tables,
)

NOTES_COLUMNS = [(0, "notes", TEXT, -1), (1, "id", INT8, -1)]


def load_capture_model(data_dir: str) -> CaptureModel:
    return CaptureModel(load(data_dir, "wal_frames"), load(data_dir, "catalog_columns"))


def write_wal_tables(tmp_path, payloads) -> str:
    catalog = made.make_fuzz_catalog(["db"])
    return write_site_tables(
        tmp_path, wal_frames=made.make_frames(payloads), catalog_columns=catalog
    )


@pytest.fixture(scope="module")
def unruly(spark, tmp_path_factory):
    fuzzed_frames = [
        frame
        for seed, source in enumerate(["north", "south"])
        for frame in made.make_frames(made.make_fuzz_payloads(seed), source, seed)
    ]
    random.Random(0).shuffle(fuzzed_frames)
    catalog = made.make_fuzz_catalog(["north", "south"])
    data_dir = tmp_path_factory.mktemp("unruly")
    return write_site_tables(
        data_dir, wal_frames=fuzzed_frames, catalog_columns=catalog
    )


@pytest.fixture(scope="module", params=["site", "unruly"])
def capture(request, data_root, unruly):
    data_dir = unruly if request.param == "unruly" else f"{data_root}/sf0.01"
    return data_dir, load_capture_model(data_dir)


@pytest.fixture(scope="module")
def results(request, spark, capture):
    return run_queries(request, spark, capture[0])


@pytest.fixture(scope="module")
def sliced_results(request, slicing_spark, unruly):
    return run_queries(request, slicing_spark, unruly)


def test_every_change_frame_is_either_assembled_or_rejected(spark, capture):
    data_dir, model = capture
    assembled_keys = {(row["source"], row["seq"]) for row in model.stream_tx_assemble()}
    expected = sorted(
        (frame["source"], frame["seq"])
        for frame in model.wal_decode()
        if frame["is_malformed"] or frame["tag"] in "IUDT"
        if (frame["source"], frame["seq"]) not in assembled_keys
    )
    assert (
        to_sorted_tuples(frames.rejected_frames(spark, data_dir), "source", "seq")
        == expected
    )


def test_decode_flags_exactly_the_malformed_frames(spark, capture):
    data_dir, model = capture
    decoded = collect_rows(frames.wal_decode(spark, data_dir))
    assert all((row.pop("error") is not None) == row["is_malformed"] for row in decoded)
    assert_same_rows(decoded, model.wal_decode())


def test_combines_loan_changes_from_all_sources_into_typed_log(spark, capture):
    data_dir, model = capture
    dtypes = to_source_dtypes(StructType.fromDDL(WIDENED_LOAN_DDL))
    assert_same_rows(
        frames.change_envelope(spark, data_dir), model.typed_log("public.loan", dtypes)
    )


def test_decodes_begin_message_from_known_bytes(spark, tmp_path):
    payload = bytes.fromhex("42 00000000000000C8 00000000000F4240 FFFFFFFE")
    decoded_df = frames.wal_decode(spark, write_wal_tables(tmp_path, [payload]))
    expected_commit_ts = datetime(2000, 1, 1, 0, 0, 1, tzinfo=UTC)
    assert to_sorted_tuples(decoded_df, "tx_lsn", "commit_ts", "xid") == [
        (200, expected_commit_ts, 2**32 - 2)
    ]


def test_unchanged_toast_value_propagates_through_long_chain_of_key_changes(
    spark, tmp_path
):
    key_updates = [
        made.update(1, [UNCHANGED, str(n + 1)], [None, str(n)]) for n in range(20)
    ]
    payloads = [
        *(
            made.encode_relation(1, "loan", NOTES_COLUMNS),
            made.encode_begin(1),
            made.insert(1, ["large", "0"]),
        ),
        *(*key_updates, made.update(1, [UNCHANGED, "20"])),
        *(made.insert(1, ["gone", "50"]), made.delete(1, [None, "50"])),
        made.update(1, [UNCHANGED, "50"]),
    ]
    replica_df = frames.wal_to_replica(spark, write_wal_tables(tmp_path, payloads))
    assert to_sorted_tuples(replica_df, "key_values", "cell_values") == [
        (["20"], ["large", "20"]),
        (["50"], [None, "50"]),
    ]


CELLS_STRATEGY = st.lists(
    st.none() | st.just(UNCHANGED) | st.text() | st.binary(max_size=3), max_size=5
)
VALID_PAYLOAD_STRATEGY = st.builds(made.insert, st.just(1), CELLS_STRATEGY) | st.builds(
    made.delete, st.just(1), CELLS_STRATEGY
)
OLD_TUPLE_KIND_STRATEGY = st.sampled_from([b"K", b"O", b"X"])
VALID_PAYLOAD_STRATEGY |= st.builds(
    made.update,
    st.just(1),
    CELLS_STRATEGY,
    st.none() | CELLS_STRATEGY,
    OLD_TUPLE_KIND_STRATEGY,
)
CORRUPT_PAYLOAD_STRATEGY = st.builds(
    lambda payload, offset, replacement: payload[:offset]
    + replacement
    + payload[offset + 1 :] * bool(replacement),
    VALID_PAYLOAD_STRATEGY,
    st.integers(1, 30),
    st.binary(max_size=1),
)
