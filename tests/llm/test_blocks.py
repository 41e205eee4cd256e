from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import blocks
from tallyhouse.llm.de_bruijn import remove_repeated_passages
from tallyhouse.llm.jaccard_join import near_duplicate_groups
from tallyhouse.llm.pivot_search import PivotTable
from tallyhouse.llm.previous_factors import remove_repeated_bytes
from tests.llm.support import to_multiset, documents, make_text

TEXT = make_text(0, 60)
LARGE_GROUP_SIZE = 300


@pytest.fixture
def crowded(spark, monkeypatch):
    """Return a skewed corpus in which the duplicates of one row would fill many blocks."""
    monkeypatch.setattr(blocks, "PORTION_BYTES", 10_000)
    return documents(
        spark, [(1, TEXT), (2, make_text(2, 60))] + [(None, TEXT)] * LARGE_GROUP_SIZE
    )


def test_skewed_keys_are_spread_across_partitions_without_losing_rows(spark):
    rows = (
        [(doc_id, "own") for doc_id in range(1000)]
        + [(None, None)] * 700
        + [(7, "same")] * 301
    )
    partitioned_df, num_partitions = blocks.assign_partitions(
        spark.createDataFrame(rows, "id long, text string"),
        ["id", "text"],
        F.lit(1),
        100,
    )
    assert (
        num_partitions == 21 and max(to_multiset(partitioned_df, "part").values()) < 150
    )
    assert to_multiset(partitioned_df, "id", "text") == Counter(rows)


def test_near_duplicates_are_grouped_across_partitions(crowded):
    actual = to_multiset(
        near_duplicate_groups(crowded), "doc_id", "component_id", "group_size"
    )
    assert actual == {
        (1, 1, LARGE_GROUP_SIZE + 1): 1,
        (None, 1, LARGE_GROUP_SIZE + 1): LARGE_GROUP_SIZE,
        (2, 2, 1): 1,
    }


@pytest.mark.parametrize(
    "remove, size", [(remove_repeated_passages, 60), (remove_repeated_bytes, len(TEXT))]
)
def test_repeated_text_is_removed_across_partitions(crowded, remove, size):
    assert to_multiset(remove(crowded), "doc_id", "n_removed") == {
        (1, 0): 1,
        (2, 0): 1,
        (None, size): LARGE_GROUP_SIZE,
    }


def test_duplicate_vectors_are_spread_across_blocks_and_ranked_separately(spark):
    vectors_df = spark.createDataFrame(
        [(0, [1, 1]), (1, [9, 9])] + [(2, [3, 4])] * LARGE_GROUP_SIZE,
        ["vec_id", "vector"],
    )
    index = PivotTable.build(vectors_df, block_rows=50)
    assert max(to_multiset(index.rows, "block").values()) < 75
    assert to_multiset(
        index.top_k(vectors_df.where("vec_id = 0"), k=5), "vec_id", "score"
    ) == {(1, 18): 1, (2, 7): 4}
