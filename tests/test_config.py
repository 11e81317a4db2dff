import json
from pathlib import Path

import pytest

from larder import Config, Feature, FitSettings, ProductSpec, load_config
from larder.errors import ConfigError

PATHS_CONFIG = {"paths": {"root": "/data"}}
SALT_FEATURE = {"column": "salt", "nutrient": "salt", "low": 0, "high": 100}


def test_defaults_use_five_nutrients_and_k_from_two_to_eight():
    config = Config.from_dict(PATHS_CONFIG)
    assert config.products.ranges == {
        "energy_kcal": (0, 1000),
        "fat": (0, 100),
        "carbohydrates": (0, 100),
        "proteins": (0, 100),
        "sugars": (0, 100),
    }
    assert config.fit == FitSettings(
        min_k=2, max_k=8, seed=42, max_iter=50, tolerance=0.0001
    )
    assert config.ingest_cap is config.sample_cap is None


def test_config_file_overrides_features_fit_settings_and_sample_cap(tmp_path):
    raw_config = {
        **PATHS_CONFIG,
        "products": {"features": [SALT_FEATURE]},
        "fit": {"max_k": 3},
        "sample_cap": 10,
    }
    (tmp_path / "config.json").write_text(json.dumps(raw_config))
    config = load_config(str(tmp_path / "config.json"))
    assert config.products == ProductSpec((Feature("salt", "salt", 0, 100),))
    assert config.products.result_schema.names == ["code", "salt", "prediction"]
    assert list(config.fit.cluster_counts) == [2, 3] and config.sample_cap == 10


@pytest.mark.parametrize(
    "path", sorted((Path(__file__).parents[1] / "examples").glob("*.json"))
)
def test_example_configs_load(path):
    assert load_config(str(path)).paths.export


@pytest.mark.parametrize("content", [None, "", "{", "[1]", "3", '"text"'])
def test_missing_or_malformed_file_raises_config_error(tmp_path, content):
    if content is not None:
        (tmp_path / "config.json").write_text(content)
    with pytest.raises(ConfigError):
        load_config(str(tmp_path / "config.json"))


@pytest.mark.parametrize(
    "settings",
    [
        {"paths": {}},
        {"paths": {"root": ""}},
        {"sampel_cap": 10},
        {"sample_cap": 0},
        {"ingest_cap": 1.5},
        {"fit": {"min_k": 5, "max_k": 4}},
        {"fit": {"min_k": 1}},
        {"fit": {"max_k": 4.5}},
        {"fit": {"max_iter": 0}},
        {"fit": {"tolerance": "small"}},
        {"stream": {"half_life_days": 0}},
        {"products": {"features": []}},
        {"products": {"features": [SALT_FEATURE, SALT_FEATURE]}},
        {"products": {"features": [{**SALT_FEATURE, "column": "sea salt"}]}},
        {"products": {"features": [{**SALT_FEATURE, "column": "prediction"}]}},
        {"products": {"features": [{**SALT_FEATURE, "low": 100}]}},
    ],
)
def test_invalid_settings_raise_config_error(settings):
    with pytest.raises(ConfigError):
        Config.from_dict({**PATHS_CONFIG, **settings})
