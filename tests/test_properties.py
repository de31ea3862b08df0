"""Property-based tests of rollup invariants on generated seasons."""

from collections import Counter

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tests.support import (
    PARAMS,
    assert_same_rows,
    create_engagement_df,
    make_engagement_row,
)
from watchthrough.operators.metrics import (
    COUNT_SPECS,
    SEQUENTIAL_VIEWERS,
    STARTERS,
    SURVIVORS,
)
from watchthrough.operators.rollup import completion_rollup
from watchthrough.schema import POSITION
from watchthrough.sources.tables import Tables

TOTAL = 40

# Each history is a run of consecutive episodes from the start plus arbitrary extras, which may be duplicates.
histories = st.tuples(st.integers(0, TOTAL), st.lists(st.integers(0, 60), max_size=4))


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(
    first=st.sampled_from([1, -20, 14, 101]),
    users=st.lists(histories, min_size=25, max_size=40),
)
def test_counts_match_definitions_and_subset_invariants(spark, first, users):
    watched = [[0]] + [
        [*range(run_length), *extra_offsets] for run_length, extra_offsets in users
    ]
    rows = [
        make_engagement_row(user, first + offset, episodes_intended_total=str(TOTAL))
        for user, offsets in enumerate(watched)
        for offset in offsets
    ]
    curve = (
        completion_rollup(create_engagement_df(spark, rows), PARAMS)
        .orderBy(POSITION)
        .collect()
    )

    positions = range(1, TOTAL + 1)
    sequential_counts = Counter(
        x
        for offsets in watched
        for x in positions
        if sum(offset < x for offset in offsets) == x
    )
    assert [row[SEQUENTIAL_VIEWERS] for row in curve] == [
        sequential_counts[x] for x in positions
    ]
    assert [row[SURVIVORS] for row in curve] == [
        sum(len(offsets) >= x for offsets in watched) for x in positions
    ]
    assert curve[0][SURVIVORS] == curve[0][STARTERS]
    for row in curve:
        assert row[SEQUENTIAL_VIEWERS] <= row[SURVIVORS] <= row[STARTERS]
        assert all(
            row[name] <= row[spec.among]
            for name, spec in COUNT_SPECS.items()
            if spec.among
        )


def test_rollup_is_independent_of_row_order_and_partitioning(spark, rough_dir):
    source_df = Tables(spark, rough_dir).read("episode_engagement")
    repartitioned_df = source_df.repartition(5).sortWithinPartitions(
        "episode_watch_minutes"
    )
    assert_same_rows(
        completion_rollup(repartitioned_df, PARAMS),
        completion_rollup(source_df, PARAMS),
    )
