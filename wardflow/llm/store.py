"""Save and load corpus models in the lake, so they can be trained once and reused on later deliveries.

Models are stored as plain arrays and JSON, which are safe to deserialize. Each save writes a new
directory and then points ``models/<name>/metadata.json`` at it, so a failed save leaves the previous
version intact.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from typing import Any

import numpy as np
import pyarrow as pa

from wardflow.llm.additive_model import AdditiveModel
from wardflow.llm.language_id import LanguageProfiles
from wardflow.llm.language_model import LanguageModel
from wardflow.llm.lexicon import Lexicon
from wardflow.llm.recurrent import Architecture, Network
from wardflow.llm.text_signals import SIGNALS
from wardflow.storage.audit import new_run_id
from wardflow.storage.lake import Lake


def save_quality_model(lake: Lake, model: AdditiveModel, name: str = "quality") -> None:
    tables = [[term, table.tolist()] for term, table in model.tables.items()]
    edges = dict(
        zip(
            SIGNALS,
            (signal_edges.tolist() for signal_edges in model.edges),
            strict=True,
        )
    )
    _save(lake, name, {**vars(model), "edges": edges, "tables": tables})


def load_quality_model(lake: Lake, name: str = "quality") -> AdditiveModel:
    saved = _load(lake, name)
    if tuple(saved["edges"]) != SIGNALS:
        raise ValueError(
            f"The model {name} was fitted on other measures than this version computes"
        )
    edges = list(map(np.array, saved["edges"].values()))
    tables = {tuple(k): np.array(v) for k, v in saved["tables"]}
    return AdditiveModel(saved["examples"], saved["intercept"], edges, tables)


def save_language_profiles(
    lake: Lake, profiles: LanguageProfiles, name: str = "language_profiles"
) -> None:
    _save(lake, name, vars(profiles))


def load_language_profiles(
    lake: Lake, name: str = "language_profiles"
) -> LanguageProfiles:
    saved = _load(lake, name)
    return LanguageProfiles(**saved | {"languages": tuple(saved["languages"])})


def save_language_model(
    lake: Lake, model: LanguageModel, name: str = "language_model"
) -> None:
    lexicon = model.lexicon.value
    counts = lake.stage(f"models/{name}/counts", model.counts)
    network = {
        "architecture": asdict(model.network.architecture),
        "weights": model.network.weights,
    }
    _save(
        lake,
        name,
        {
            **vars(lexicon),
            "words": lexicon.words.to_pylist(),
            **network,
            "counts": counts.address,
        },
    )


def load_language_model(lake: Lake, name: str = "language_model") -> LanguageModel:
    saved = _load(lake, name)
    network = Network(Architecture(**saved.pop("architecture")), saved.pop("weights"))
    counts_df = lake.read_version(saved.pop("counts"))
    lexicon = Lexicon(**saved | {"words": pa.array(saved["words"], pa.string())})
    return LanguageModel(counts_df, lake.spark.sparkContext.broadcast(lexicon), network)


def _save(lake: Lake, name: str, fields: Mapping[str, Any]) -> None:
    version_dir = f"models/{name}/{new_run_id()}"
    array_paths = {
        key: f"{version_dir}/{key}.npy"
        for key, value in fields.items()
        if isinstance(value, np.ndarray)
    }
    for key, path in array_paths.items():
        lake.write_array(path, fields[key])
    json_values = {
        key: value for key, value in fields.items() if key not in array_paths
    }
    lake.write_json(
        f"models/{name}/metadata.json", {"arrays": array_paths, "values": json_values}
    )


def _load(lake: Lake, name: str) -> dict[str, Any]:
    metadata = lake.read_json(f"models/{name}/metadata.json")
    return metadata["values"] | {
        key: lake.read_array(path) for key, path in metadata["arrays"].items()
    }
