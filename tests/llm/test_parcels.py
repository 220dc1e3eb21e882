import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortkit.llm import parcels
from cohortkit.llm.parcels import ColumnEncoding, shuffle_packed, pack, unpack
from tests.support import assert_rows_equal, physical_plan

PACKINGS = {
    "key": ColumnEncoding.HASHES,
    "number": ColumnEncoding.NUMBERS,
    "text": ColumnEncoding.LINES,
}


@given(
    st.lists(
        st.tuples(
            st.integers(0, 3),
            st.integers(-(2**63), 2**63 - 1),
            st.sampled_from([b"", b"a b"]),
        )
    )
)
def test_pack_unpack_round_trip_preserves_order_within_buckets(entries):
    buckets, numbers = (
        np.array([entry[i] for entry in entries], np.int64) for i in (0, 1)
    )
    texts = pa.array([entry[2] for entry in entries], pa.binary())
    packed = pa.table(
        pack(
            buckets,
            {"key": buckets.astype(np.uint32), "number": numbers, "text": texts},
            PACKINGS,
        )
    )
    unpacked = [
        pa.table(unpack(packed.slice(i, 1), PACKINGS)).to_pylist()
        for i in range(packed.num_rows)
    ]
    assert [tuple(entry.values()) for batch in unpacked for entry in batch] == sorted(
        entries, key=lambda entry: entry[0]
    )


@pytest.mark.parametrize(
    ("fan_out", "tasks", "hops"), [(4_096, 3, 1), (3, 3, 1), (3, 7, 2), (3, 20, 3)]
)
def test_colocates_entries_by_route_for_any_number_of_shuffle_stages(
    spark, monkeypatch, fan_out, tasks, hops
):
    def map_entries(ids, texts):
        yield {
            "route": ids % 20,
            "key": (ids % 20).astype(np.uint32),
            "number": ids,
            "text": pa.array(texts),
        }

    def reduce_entries(entries):
        return {"key": np.unique(entries["key"]), "ids": [sorted(entries["number"])]}

    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    monkeypatch.setattr(parcels, "shuffle_width", lambda session: tasks)
    docs = spark.range(200).selectExpr("id AS doc_id", "string(id) AS text")
    shuffled = shuffle_packed(
        docs, map_entries, PACKINGS, 20, reduce_entries, "key int, ids array<bigint>"
    )
    assert physical_plan(shuffled).count(") Exchange") == hops
    assert_rows_equal(shuffled, [(key, list(range(key, 200, 20))) for key in range(20)])
