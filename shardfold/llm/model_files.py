"""Save and load fitted classifiers, so that later batches of a corpus are scored by the same model.

A model is stored as one compressed NumPy archive containing its arrays and a JSON `layout` with its structure
and remaining values. Nothing is pickled, but rules and trees are compiled to SQL, so load only trusted files.
"""

from __future__ import annotations

import io
import json
from collections.abc import Mapping
from dataclasses import fields, is_dataclass

import numpy as np
from pyspark.sql import SparkSession

from shardfold.llm.forest import Split
from shardfold.llm.gru import AttentiveGru
from shardfold.llm.quality import Rule, RuleEnsemble
from shardfold.llm.secret_scan import SecretModel
from shardfold.llm.toxicity import ToxicityModel
from shardfold.llm.word_vectors import WordVectors
from shardfold.sources import files

Model = ToxicityModel | RuleEnsemble | SecretModel

_MODEL_CLASSES = {
    cls.__name__: cls
    for cls in (
        ToxicityModel,
        WordVectors,
        AttentiveGru,
        RuleEnsemble,
        Rule,
        SecretModel,
        Split,
    )
}


def save_model(spark: SparkSession, model: Model, location: str) -> None:
    """Save the model to a new file on any Spark-supported file system. Existing files are never overwritten."""
    if files.exists(spark, location):
        raise FileExistsError(location)
    arrays, buffer = {}, io.BytesIO()
    layout = json.dumps(_serialize(model, arrays))
    np.savez_compressed(buffer, layout=layout, **arrays)
    files.create_file(spark, files.qualify_path(spark, location), buffer.getvalue())


def load_model(spark: SparkSession, location: str) -> Model:
    with np.load(
        io.BytesIO(files.read_file(spark, location)), allow_pickle=False
    ) as archive:
        return _deserialize(json.loads(archive["layout"].item()), archive)


def _serialize(value: object, arrays: dict[str, np.ndarray]) -> object:
    """Convert a value to JSON-serializable types. NumPy arrays are added to `arrays` and referenced by name."""
    if isinstance(value, np.ndarray):
        name = f"array{len(arrays)}"
        arrays[name] = value
        return {"array": name}
    if is_dataclass(value):
        field_values = {
            field.name: _serialize(getattr(value, field.name), arrays)
            for field in fields(value)
        }
        return {"part": type(value).__name__, "fields": field_values}
    if isinstance(value, Mapping):
        return {"entries": _serialize(tuple(value.items()), arrays)}
    return (
        [_serialize(item, arrays) for item in value]
        if isinstance(value, tuple)
        else value
    )


def _deserialize(layout: object, arrays: Mapping[str, np.ndarray]) -> object:
    match layout:
        case {"array": name}:
            return arrays[name]
        case {"part": class_name, "fields": field_values}:
            return _MODEL_CLASSES[class_name](
                **{
                    name: _deserialize(value, arrays)
                    for name, value in field_values.items()
                }
            )
        case {"entries": entries}:
            return dict(_deserialize(entries, arrays))
        case list():
            return tuple(_deserialize(item, arrays) for item in layout)
    return layout
