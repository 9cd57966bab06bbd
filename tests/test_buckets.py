import pytest

from panelcast.sources.buckets import compute_num_buckets

BYTES_PER_READING = 5


@pytest.mark.parametrize("readings", [15_000_000, 150_000_000, 900_000_000])
def test_buckets_are_sized_for_in_memory_sort(readings):
    assert (
        500_000
        < readings / compute_num_buckets(readings * BYTES_PER_READING)
        < 1_750_000
    )
