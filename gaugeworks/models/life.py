"""Batch training, scoring and persistence for linear and recurrent remaining-life models."""

import itertools
import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeworks.models import linear, recurrent
from gaugeworks.models.encoding import Encoder, Reconstruct, fit_scaled_encoders
from gaugeworks.models.settings import (
    DEFAULT_TRAINING_CONFIG,
    FitResult,
    LifeModelConfig,
    Training,
)
from gaugeworks.models.sums import Arrays, serialize_arrays, deserialize_arrays
from gaugeworks.models.window_set import (
    METADATA_SCHEMA,
    WindowSelection,
    WindowSet,
    few_blocks,
    window_tensor,
)
from gaugeworks.operators.batches import map_batches
from gaugeworks.operators.vectors import Scaling
from gaugeworks.sources.storage import read_bytes, write_bytes

_SCORE_SCHEMA = "pred_share double, ae_error double"


@dataclass(frozen=True)
class ModelFamily:
    """Training and inference functions that implement a model family."""

    fit_detectors: Callable[
        [WindowSet, Sequence[LifeModelConfig], Training], list[FitResult]
    ]
    reconstruct: Reconstruct
    fit_regressors: Callable[
        [WindowSet, Sequence[tuple[LifeModelConfig, Encoder]], Training],
        list[FitResult],
    ]
    predict: Callable[[Arrays, np.ndarray, np.ndarray], np.ndarray]


MODEL_FAMILIES = {
    "linear": ModelFamily(
        linear.fit_detectors, linear.reconstruct, linear.fit_regressors, linear.predict
    ),
    "recurrent": ModelFamily(
        recurrent.fit_detectors,
        recurrent.reconstruct,
        recurrent.fit_regressors,
        recurrent.predict,
    ),
}


@dataclass(frozen=True)
class Preprocessing:
    """Preprocessing parameters for raw features: medians by feature name, in input order, and scaling statistics."""

    medians: dict[str, float]
    scaling: Scaling


@dataclass(frozen=True)
class LifeModel:
    """A regressor and its optional upstream anomaly detector. Anomaly-only models have no regressor."""

    family: str
    settings: LifeModelConfig
    encoder: Encoder
    detector: FitResult | None
    regressor: FitResult | None

    @property
    def validation_rmse(self) -> float:
        """Validation RMSE of the remaining-life fraction at the regressor's selected epoch."""
        return self.regressor.losses[self.regressor.best_epoch - 1]

    def scorer(self) -> Callable[[np.ndarray], list[np.ndarray]]:
        """Return a scoring function for use in Spark tasks.

        It maps an array of shape (windows, runs, features) to remaining-life fractions and reconstruction errors.
        """
        encoder = self.encoder
        weights = self.regressor.weights
        predict = MODEL_FAMILIES[self.family].predict

        def score(x: np.ndarray) -> list[np.ndarray]:
            encoded = encoder.encode(x)
            return [predict(weights, *encoded.inputs()), encoded.error]

        return score

    def predict(self, windows: DataFrame) -> DataFrame:
        """Replace ``x`` with ``pred_share`` (remaining-life fraction) and ``ae_error`` (0 without a detector)."""
        window_size = self.settings.window_size
        score = self.scorer()
        passthrough_cols = [name for name in windows.columns if name != "x"]
        return map_batches(
            windows,
            lambda batch: score(window_tensor(batch["x"], window_size)),
            _SCORE_SCHEMA,
            passthrough_cols,
        )


def predict_all(
    windows: WindowSet, models: Mapping[str, LifeModel], splits: Sequence[str]
) -> DataFrame:
    """Score the given splits with every model in a single pass, storing the model name in ``experiment``."""
    schema = StructType.fromDDL(
        f"{METADATA_SCHEMA}, experiment string, window_size int, side string, {_SCORE_SCHEMA}"
    )
    arrow_schema = to_arrow_schema(schema)
    metadata_cols = StructType.fromDDL(METADATA_SCHEMA).names
    scorers = [
        (name, model.settings.window_size, model.scorer())
        for name, model in models.items()
    ]

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in itertools.chain.from_iterable(map(few_blocks, batches)):
            for (name, window_size, score), split in itertools.product(scorers, splits):
                selection = WindowSelection(window_size, split)
                if len(end_indices := selection.last_runs(blocks)):
                    metadata = [
                        blocks["runs"].flatten().field(column).take(end_indices)
                        for column in metadata_cols
                    ]
                    tags = [
                        [tag] * len(end_indices) for tag in (name, window_size, split)
                    ]
                    yield pa.record_batch(
                        [*metadata, *tags, *score(selection.take(blocks)[0])],
                        arrow_schema,
                    )

    return windows.on_sides(*splits).mapInArrow(score_partition, schema)


def _anomaly_settings(config: LifeModelConfig) -> LifeModelConfig:
    """Return a config with only the settings that affect the anomaly detector."""
    return LifeModelConfig(config.window_size, config.anomaly, config.latent_size)


def fit_anomaly_models(
    windows: WindowSet,
    configs: Sequence[LifeModelConfig],
    training: Training = DEFAULT_TRAINING_CONFIG,
    pretrained: Sequence[LifeModel] = (),
) -> list[LifeModel]:
    """Return an anomaly-only model for each config, fitting each distinct detector once.

    Detectors are reused from ``pretrained`` models, which must have been fitted on the same windows with the same
    training settings.
    """
    if empty_sizes := {
        config.window_size
        for config in configs
        if not windows.counts[config.window_size].fit
    }:
        raise ValueError(
            f"The training tools give no window of {min(empty_sizes)} runs to fit on"
        )
    family = MODEL_FAMILIES[training.family]
    cache_keys = [_anomaly_settings(config) for config in configs]
    cache = {
        key: (Encoder(key.window_size), None) for key in cache_keys if not key.anomaly
    }
    cache |= {
        _anomaly_settings(model.settings): (model.encoder, model.detector)
        for model in pretrained
    }
    if missing_keys := [key for key in dict.fromkeys(cache_keys) if key not in cache]:
        fits = family.fit_detectors(windows, missing_keys, training)
        detectors = [
            (key.window_size, fit.weights) for key, fit in zip(missing_keys, fits)
        ]
        cache |= zip(
            missing_keys,
            zip(fit_scaled_encoders(windows, family.reconstruct, detectors), fits),
        )
    return [
        LifeModel(training.family, config, *cache[key], None)
        for config, key in zip(configs, cache_keys)
    ]


def fit_life_models(
    windows: WindowSet,
    configs: Sequence[LifeModelConfig],
    training: Training = DEFAULT_TRAINING_CONFIG,
    pretrained: Sequence[LifeModel] = (),
) -> list[LifeModel]:
    """Fit one model per config on the 'fit' split. All models share the same passes over the data."""
    models = fit_anomaly_models(windows, configs, training, pretrained)
    regressor_specs = [(model.settings, model.encoder) for model in models]
    fits = MODEL_FAMILIES[training.family].fit_regressors(
        windows, regressor_specs, training
    )
    return [replace(model, regressor=fit) for model, fit in zip(models, fits)]


def save_life_model(
    spark: SparkSession, model_dir: str, model: LifeModel, preprocessing: Preprocessing
) -> None:
    """Save the scoring artifacts: ``model.json``, plus ``anomaly.npz`` and ``regressor.npz`` where applicable."""
    if model.detector:
        write_bytes(
            spark, f"{model_dir}/anomaly.npz", serialize_arrays(model.encoder.weights)
        )
    if model.regressor:
        write_bytes(
            spark,
            f"{model_dir}/regressor.npz",
            serialize_arrays(model.regressor.weights),
        )
    metadata = {
        "family": model.family,
        "settings": asdict(model.settings),
        "has_regressor": model.regressor is not None,
        "medians": preprocessing.medians,
        "means": preprocessing.scaling.mean.tolist(),
        "deviations": preprocessing.scaling.deviation.tolist(),
    }
    write_bytes(
        spark, f"{model_dir}/model.json", json.dumps(metadata, indent=1).encode()
    )


def load_life_model(
    spark: SparkSession, model_dir: str
) -> tuple[LifeModel, Preprocessing]:
    """Load the model and preprocessing parameters saved by :func:`save_life_model`."""
    metadata = json.loads(read_bytes(spark, f"{model_dir}/model.json"))
    family = metadata["family"]
    config = LifeModelConfig(**metadata["settings"])
    encoder = Encoder(config.window_size)
    detector = None
    regressor = None
    if config.anomaly:
        detector = FitResult(
            deserialize_arrays(read_bytes(spark, f"{model_dir}/anomaly.npz"))
        )
        encoder = Encoder(
            config.window_size, MODEL_FAMILIES[family].reconstruct, detector.weights
        )
    if metadata["has_regressor"]:
        regressor = FitResult(
            deserialize_arrays(read_bytes(spark, f"{model_dir}/regressor.npz"))
        )
    scaling = Scaling(np.array(metadata["means"]), np.array(metadata["deviations"]))
    return LifeModel(family, config, encoder, detector, regressor), Preprocessing(
        metadata["medians"], scaling
    )
