"""Default pipeline settings and overrides loaded from a parameter file."""

from __future__ import annotations

import json
import re
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from shelfrank.sources import files

SEED = 42
DEFAULT_TOP_K = 10
DEFAULT_MODEL_TYPE = "itemknn"


@dataclass(frozen=True)
class SplitSettings:
    """Chronological split fractions and k-core thresholds for the training split."""

    validation_share: float = 0.2
    test_share: float = 0.2
    min_user_rows: int = 2
    min_item_rows: int = 5

    def __post_init__(self) -> None:
        shares = (self.validation_share, self.test_share)
        if min(shares) < 0 or sum(shares) >= 1:
            raise ValueError(
                f"The shares {shares} must not be negative and must sum to below 1"
            )
        if min(self.min_user_rows, self.min_item_rows) < 1:
            raise ValueError("The k-core thresholds must be at least 1")


@dataclass(frozen=True)
class PipelineParameters:
    """All parameters that determine the output of the train and evaluate stages.

    `grids` maps each model type to its hyperparameter search grid.
    """

    model_type: str = DEFAULT_MODEL_TYPE
    model_config: dict[str, Any] = field(default_factory=dict)
    split: SplitSettings = SplitSettings()
    k: int = DEFAULT_TOP_K
    grids: dict[str, dict[str, list]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError("The list length k must be at least 1")
        for model_type, grid in self.grids.items():
            if not all(isinstance(values, list) and values for values in grid.values()):
                raise ValueError(
                    f"Each setting in the grid of {model_type} needs a list of values"
                )

    @property
    def run_group(self) -> str:
        """The group name for runs with this model config, such as ``itemknn_n_neighbors50``."""
        config_parts = (
            f"{name}{value}" for name, value in sorted(self.model_config.items())
        )
        return "_".join([self.model_type, *config_parts])


PRODUCTION_PARAMETERS = PipelineParameters("itemknn", {"n_neighbors": 50})


def read_parameters(spark: SparkSession, path: str) -> PipelineParameters:
    """Read a JSON or YAML parameter file. All keys are optional; unknown keys raise `ValueError`.

    ``{"model": {"type": "itemknn", "config": {"n_neighbors": 50}}, "split": {...}, "k": 10,
    "grids": {"als": {"factors": [50, 100], "alpha": [15, 40]}}}``
    """
    parse = _parse_yaml if path.endswith((".yaml", ".yml")) else json.loads
    try:
        config = _validate_section(
            parse(files.read_text(spark, path)), ["model", "split", "k", "grids"]
        )
        model_section = _validate_section(config.get("model"), ["type", "config"])
        return PipelineParameters(
            model_type=model_section.get("type", DEFAULT_MODEL_TYPE),
            model_config=_validate_section(model_section.get("config")),
            split=SplitSettings(
                **_validate_section(config.get("split"), asdict(SplitSettings()))
            ),
            k=config.get("k", DEFAULT_TOP_K),
            grids={
                name: _validate_section(grid)
                for name, grid in _validate_section(config.get("grids")).items()
            },
        )
    except (TypeError, ValueError) as error:
        raise ValueError(f"Invalid parameter file {path}: {error}") from error


def _validate_section(
    section: Any, allowed_keys: Collection[str] | None = None
) -> dict[str, Any]:
    if not isinstance(section or {}, dict):
        raise ValueError(f"expected names with values, not {section!r}")
    if unknown_keys := [
        key
        for key in section or {}
        if allowed_keys is not None and key not in allowed_keys
    ]:
        raise ValueError(
            f"unknown keys {unknown_keys}; choose from {list(allowed_keys)}"
        )
    return section or {}


def _parse_yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError as error:
        raise ValueError("YAML files need PyYAML; JSON files don't") from error

    class Loader(yaml.SafeLoader):
        """Safe loader that parses ``1e-3`` as a float; PyYAML treats it as a string by default."""

    Loader.add_implicit_resolver(
        "tag:yaml.org,2002:float", re.compile(r"\d+[eE][-+]?\d+$"), None
    )
    try:
        return yaml.load(text, Loader)
    except yaml.YAMLError as error:
        raise ValueError(error) from error
