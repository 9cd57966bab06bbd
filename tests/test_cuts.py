import numpy as np
import pytest

from panelcast.models.cuts import cuts_below


@pytest.mark.parametrize("count", [0, 1, 32, 33, 64, 254, 255, 256, 700])
def test_large_arrays_are_binned_without_searchsorted(count, monkeypatch):
    rng = np.random.default_rng(count)
    cuts = np.sort(rng.normal(size=count))
    values = np.concatenate(
        [
            rng.normal(size=5000),
            cuts,
            np.nextafter(cuts, 9),
            [np.nan, np.inf, -np.inf, -0.0],
        ]
    )
    expected = np.searchsorted(cuts, values)
    assert cuts_below(cuts, values[-9:]).tolist() == expected[-9:].tolist()
    monkeypatch.setattr(
        np, "searchsorted", lambda *_: pytest.fail("Values were searched one by one")
    )
    assert cuts_below(cuts.tolist(), values).tolist() == expected.tolist()
