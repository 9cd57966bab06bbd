import random
import statistics

import pytest

from panelcast.operators.ranking import exact_median, with_row_numbers
from tests.builders import create_df
from tests.compare import to_sorted_tuples

rng = random.Random(7)


@pytest.mark.parametrize(
    "values",
    [
        [3.0],
        [1.0, 4.0],
        [0.0] * 2000,
        [0.0] * 1000 + [1.0] * 1000,
        [5.0] * 900 + [rng.gauss(5, 1) for _ in range(1801)],
        [rng.lognormvariate(0, 30) for _ in range(5000)],
        [rng.uniform(-1, 1) for _ in range(4999)],
    ],
    ids=[
        "one",
        "two",
        "constant",
        "two halves",
        "a third tied",
        "long tail",
        "odd count",
    ],
)
@pytest.mark.parametrize("max_sorted", [1, 100_000])
def test_median_is_exact_regardless_of_sort_limit(spark, values, max_sorted):
    df = create_df(spark, "amount double", [(value,) for value in [*values, None]])
    assert exact_median(df, "amount", max_sorted) == statistics.median(values)


def test_row_numbers_are_exact_for_ids_beyond_double_precision(spark):
    ids = sorted(
        {
            -(2**63),
            *(2**62 + offset for offset in range(50)),
            *rng.sample(range(10**6), 300),
        }
    )
    df = create_df(
        spark,
        "run string, id bigint",
        [("a", id) for id in ids[::-1]] + [("b", id) for id in ids[::7]],
    )
    assert to_sorted_tuples(with_row_numbers(df, "id", "place", ["run"])) == [
        *(("a", id, row_number) for row_number, id in enumerate(ids, start=1)),
        *(("b", id, row_number) for row_number, id in enumerate(ids[::7], start=1)),
    ]
