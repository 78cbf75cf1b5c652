import pytest

from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    recorded_stages,
    settings,
)
from wardhouse.operators.frames import create_small_df
from wardhouse.plans.incremental import _filter_by_keys, _exclude_by_keys

AFFECTED_ROWS = [
    ("moved", "e1"),
    ("p1", "mended"),
    ("moved", "mended"),
    ("moved", None),
] * 2
UNAFFECTED_ROWS = [(f"p{n}", f"e{n}") for n in range(3000)] + [
    (None, None),
    ("mended", "moved"),
]


@pytest.mark.parametrize(
    ("pick", "expected"),
    [(_filter_by_keys, AFFECTED_ROWS), (_exclude_by_keys, UNAFFECTED_ROWS)],
)
def test_unaffected_rows_are_not_shuffled(spark, pick, expected):
    existing_df = create_small_df(
        spark, AFFECTED_ROWS + UNAFFECTED_ROWS, "patient string, encounter string"
    )
    updated_keys = {
        "patient": create_small_df(spark, [("moved",)], "id string"),
        "encounter": create_small_df(spark, [("mended",), (None,)], "id string"),
    }
    with settings(spark, NO_BROADCAST_CONF), recorded_stages(spark) as stages:
        assert_rows_equal(pick(existing_df, updated_keys), expected)
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 300
