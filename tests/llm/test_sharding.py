import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from arpent.llm.bin_packing import best_fit_decreasing, load, pack_into_bins
from arpent.llm.sharding import assign_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_df, to_sorted_tuples

SIZES = st.lists(st.integers(1, 60), max_size=80)


def reference_bin_packing(sizes: list[int], capacity: int) -> list[Counter]:
    bins: list[list[int]] = []
    for size in sorted(sizes, reverse=True):
        if candidate_bins := [items for items in bins if sum(items) + size <= capacity]:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return list(map(Counter, bins))


@given(SIZES, st.integers(1, 150))
def test_histogram_packing_matches_per_item_reference(sizes, capacity):
    assert best_fit_decreasing(Counter(sizes), capacity) == reference_bin_packing(
        sizes, capacity
    )


@given(SIZES, st.integers(1, 9))
def test_fixed_bin_count_balance_cannot_be_improved_by_moving_one_item(sizes, num_bins):
    bins = pack_into_bins(Counter(sizes), num_bins)
    assert len(bins) == num_bins and sum(bins, Counter()) == Counter(sizes)
    assert all(
        load(items) - min(map(load, bins)) <= min(items, default=0) for items in bins
    )


def test_packs_billions_of_items_without_deep_recursion():
    bins = best_fit_decreasing({1000: 3_000_000_000, 7: 1_000_000_000}, 1_000_000_000)
    assert len(bins) == 3008 and max(map(load, bins)) <= 1_000_000_000


def test_fixed_capacity_shards_match_best_fit_decreasing():
    rng = random.Random(0)
    rows = [
        (index, rng.choice([None, *map(str, range(60))]), rng.randint(1, 40))
        for index in range(200)
    ]
    rows.append((200, "oversized", 999))
    sharded_df = assign_shards(
        make_df("doc_id long, host string, n long", rows),
        250,
        size="n",
        group_by=["host"],
    )
    group_sizes = (
        sharded_df.toPandas().groupby(["shard", "host"], dropna=False)["size"].sum()
    )
    assert len(group_sizes) == len({host for _, host, _ in rows})
    assert [
        Counter(sizes) for _, sizes in group_sizes.groupby("shard")
    ] == reference_bin_packing(group_sizes.tolist(), 250)


def test_shards_are_balanced_with_colocated_duplicates_and_contiguous_slots(configure):
    docs_df = documents(
        [generate_text(1 + seed % 150, seed % 400) for seed in range(600)]
        + EDGE_CASE_TEXTS[:4]
    )
    sharded_df = assign_shards(docs_df, shards=8)
    sharded_pdf = sharded_df.toPandas()
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(8))
        and shard_sizes.max() < 1.002 * shard_sizes.min()
    )
    assert sharded_pdf.groupby("text", dropna=False)["shard"].nunique().max() == 1
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard")["slot"]
    )
    configure("spark.arpent.maxGroupRows", 2)
    assert to_sorted_tuples(
        assign_shards(docs_df.repartition(5), shards=8)
    ) == to_sorted_tuples(sharded_df)


def test_skewed_group_gets_dedicated_shard_and_others_stay_balanced():
    docs_df = documents(
        [generate_text(99, 0)] * 150 + [generate_text(9, seed) for seed in range(300)]
    )
    sharded_pdf = assign_shards(docs_df, shards=4).toPandas()
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert sorted(sharded_pdf[sharded_pdf.shard == 0].doc_id) == list(range(150))
    assert shard_sizes[1:].max() < 1.02 * shard_sizes[1:].min()


def test_written_shards_read_back_in_slot_order(tmp_path):
    sharded_df = assign_shards(
        documents(generate_text(5, seed) for seed in range(50)), shards=2
    )
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=10)
    files = sorted(tmp_path.glob("shards/shard=*/part=*/*.parquet"))
    written_texts = [
        text for file in files for text in pq.read_table(file)["text"].to_pylist()
    ]
    assert written_texts == [
        text for _, _, text in to_sorted_tuples(sharded_df, "shard", "slot", "text")
    ]


@pytest.mark.parametrize("options", [{}, {"capacity": 5, "shards": 2}, {"shards": 0}])
def test_requires_exactly_one_positive_capacity_or_shard_count(options):
    with pytest.raises(ValueError):
        assign_shards(documents(["a"]), **options)
