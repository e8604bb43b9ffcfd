from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfline.llm import lots
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("counts", [[[]], [[0, 14, 15]], [[1, 16], [255, 2**40]]])
def test_packed_counts_round_trip(counts):
    assert (
        lots.unpack_counts(lots.pack_counts(np.array(counts, np.int64))).tolist()
        == counts
    )


@pytest.mark.parametrize(
    "keys", [[], [5, 3, 5], [2**64 - 1, 3, 2, 0, 3, 2**63, 2**64 - 2, 2]]
)
def test_keys_differing_only_in_low_bits_are_grouped_separately(keys):
    first_indices, group_ids = lots.group_equal_keys(np.array(keys, np.uint64))
    distinct_keys = sorted(set(keys))
    assert first_indices.tolist() == [keys.index(key) for key in distinct_keys]
    assert group_ids.tolist() == [distinct_keys.index(key) for key in keys]


def test_each_aggregation_pass_requests_only_its_key_range(spark):
    boundaries = [shard * 2**64 // 6 for shard in range(7)]
    keys = sorted([*boundaries[:-1], *(boundary - 1 for boundary in boundaries[1:])])
    keys_per_batch = [keys, keys[::2], keys[:6]]
    rows = [
        (7, len(batch_keys), [lots.pack(np.array(batch_keys, np.uint64))])
        for batch_keys in keys_per_batch
    ]

    def count_keys_in_range(batch, min_key, max_key):
        assert max_key - min_key < 2**63
        batch_keys = lots.unpack(batch.parts[0]).view(np.uint64)
        batch_keys = batch_keys[(batch_keys >= min_key) & (batch_keys <= max_key)]
        return batch_keys, np.ones((1, len(batch_keys)), np.int64)

    def get_key_totals(batch):
        return pa.table(
            {"key": lots.unpack(batch.parts[0]), "total": batch.totals(1).values[0]}
        )

    with lots.saved_lots(
        spark.createDataFrame(rows, lots.LOT_SCHEMA), 2, 2
    ) as saved_batches:
        saved_batches.add_up(
            1, count_keys_in_range, lambda keys, totals: np.array([len(keys)]), 3
        )
        actual = collect_sorted_rows(
            saved_batches.apply(get_key_totals, "key long, total long")
        )
    expected_counts = Counter(
        key for batch_keys in keys_per_batch for key in batch_keys
    )
    assert Counter((key % 2**64, total) for key, total in actual) == {
        (key, count): count for key, count in expected_counts.items()
    }
