"""Check that a recurrent epoch, which reuses computation across overlapping windows, matches per-window results."""

import numpy as np
import pyarrow as pa
import pytest

from gaugeworks.models import recurrent
from gaugeworks.models.encoding import Encoder
from gaugeworks.models.settings import LifeModelConfig


@pytest.mark.parametrize("anomaly", [False, True])
def test_epoch_processes_each_run_once_and_matches_per_window_sums(
    monkeypatch, anomaly
):
    rng = np.random.default_rng(0)
    splits = [None] * 9 + ["fit"] * 200
    runs = [
        {"features": rng.normal(size=3), "rul_share": rng.random(), "side_10": split}
        for split in splits
    ]
    blocks = pa.RecordBatch.from_pylist([{"runs": runs}])
    detector = recurrent._init_reservoir(3, 5, 1) | {
        "coding": rng.random((6, 2)),
        "readout": rng.random((3, 30)),
    }
    detector |= {"code_mean": rng.random(3), "code_deviation": 1 + rng.random(3)}
    encoder = Encoder(10, recurrent.reconstruct, detector) if anomaly else Encoder(10)
    head_weights = {
        "coefficients": rng.normal(size=21 + 2 * anomaly),
        "focus": rng.normal(size=10),
    }
    weights = recurrent._init_reservoir(3 + anomaly, 5, 0) | head_weights
    *inputs, targets = encoder.examples(blocks, "fit")
    jacobian = recurrent._jacobian_from_inputs(weights, *inputs)
    residuals = targets - recurrent.predict(weights, *inputs)
    huber_weights = 1 / np.maximum(np.abs(residuals), 1)

    input_sizes, original_fed = [], recurrent._fed
    monkeypatch.setattr(
        recurrent,
        "_fed",
        lambda input_weights, values: input_sizes.append(values.size)
        or original_fed(input_weights, values),
    )
    sums = recurrent._Regressor(
        LifeModelConfig(anomaly=anomaly, huber=True), encoder
    ).sums(weights, blocks)
    np.testing.assert_allclose(
        sums["curvature"], (huber_weights * jacobian.T) @ jacobian, atol=1e-10
    )
    np.testing.assert_allclose(
        sums["pull"], (huber_weights * residuals) @ jacobian, atol=1e-10
    )
    assert sum(input_sizes) <= 7 * len(runs)
