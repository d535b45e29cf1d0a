import numpy as np
import pytest

from barwright.functions import sliding


@pytest.mark.parametrize("length", [1, 2, 7, 20])
def test_windows_as_computed_one_by_one(length):
    rng = np.random.default_rng(length)
    x, known = 1e6 + rng.normal(size=300), rng.random(300) < 0.7
    means, deviations = sliding.means(x, known, 0, length), sliding.deviations(x, known, 0, length)
    for i in range(300):
        own = x[max(0, i - length + 1) : i + 1][known[max(0, i - length + 1) : i + 1]]
        assert np.isnan(means[i]) if not len(own) else means[i] == pytest.approx(own.mean(), rel=1e-12)
        assert np.isnan(deviations[i]) if len(own) < 2 else deviations[i] == pytest.approx(own.std(ddof=1), abs=1e-9)


def test_values_do_not_depend_on_where_a_computation_begins():
    x, known = np.random.default_rng(1).normal(size=200), np.ones(200, bool)
    for first in (17, 60, 101):
        assert (sliding.means(x[first:], known[first:], first, 50)[49:] == sliding.means(x, known, 0, 50)[first + 49 :]).all()
        assert (sliding.deviations(x[first:], known[first:], first, 20)[39:] == sliding.deviations(x, known, 0, 20)[first + 39 :]).all()


def test_a_value_that_is_not_a_number_spoils_its_own_windows_only():
    x = np.arange(100.0)
    x[30] = np.nan
    for values in (sliding.means(x, np.ones(100, bool), 0, 10), sliding.deviations(x, np.ones(100, bool), 0, 10)):
        assert np.flatnonzero(np.isnan(values[1:]) if np.isnan(values[0]) else np.isnan(values)).tolist() in (list(range(30, 40)), list(range(29, 39)))
