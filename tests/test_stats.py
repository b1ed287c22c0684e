"""Tail probabilities against textbook values."""

import pytest

from riskline.functions.stats import chi2_sf, kolmogorov_sf, normal_two_sided


def test_normal():
    assert normal_two_sided(1.959964) == pytest.approx(0.05, abs=1e-6)
    assert normal_two_sided(0.0) == pytest.approx(1.0)


def test_chi_square():
    assert chi2_sf(3.841459, 1) == pytest.approx(0.05, abs=1e-6)
    assert chi2_sf(11.0705, 5) == pytest.approx(0.05, abs=1e-5)
    assert chi2_sf(float("inf"), 2) == 0.0 and chi2_sf(0.0, 3) == 1.0


def test_kolmogorov():
    assert kolmogorov_sf(1.358) == pytest.approx(0.05, abs=5e-4)
    assert kolmogorov_sf(1.0) == pytest.approx(0.27, abs=1e-3)
    assert kolmogorov_sf(1.17) == pytest.approx(kolmogorov_sf(1.19), abs=0.02)
