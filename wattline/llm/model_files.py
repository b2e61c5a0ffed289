"""Fitted models as files, so that one fit serves many runs and their verdicts stay comparable.

A model's folder holds one NumPy archive: its arrays, and a JSON outline of everything else.
Nothing is pickled, so loading a model runs no code from the file.
"""

import io
import json
import uuid
from dataclasses import fields, is_dataclass

import numpy as np
from pyspark.sql import SparkSession

from wattline.llm.language import LanguageModel
from wattline.llm.pii import SpanClassifier
from wattline.llm.quality_model import Network, QualityModel
from wattline.llm.toxicity import Link, ToxicityChain
from wattline.sources.filesystem import Folder

type Model = LanguageModel | QualityModel | SpanClassifier | ToxicityChain

_ARCHIVE_NAME = "model.npz"
_MODEL_CLASSES = {
    part.__name__: part
    for part in (
        LanguageModel,
        Link,
        Network,
        QualityModel,
        SpanClassifier,
        ToxicityChain,
    )
}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Store a model in a folder that holds none yet. It appears whole or not at all."""
    folder, arrays = Folder(spark, path), {}
    if folder.exists(_ARCHIVE_NAME):
        raise FileExistsError(f"{path} holds a model already")

    def outline(value: object) -> dict:
        if isinstance(value, np.ndarray):
            name = f"array_{len(arrays)}"
            arrays[name] = value
            return {"array": name}
        if isinstance(value, tuple):
            return {"tuple": list(map(outline, value))}
        if is_dataclass(value):
            inside = {
                field.name: outline(getattr(value, field.name))
                for field in fields(value)
            }
            return {"part": type(value).__name__, "fields": inside}
        return {"plain": value}

    described = json.dumps(outline(model))
    content = io.BytesIO()
    np.savez_compressed(content, outline=described, **arrays)
    draft = f"_draft-{uuid.uuid4().hex}"
    folder.write_bytes(draft, content.getvalue())
    folder.rename(draft, _ARCHIVE_NAME)


def load_model[M: Model](spark: SparkSession, kind: type[M], path: str) -> M:
    """The model in a folder. One of another kind is refused."""
    archive = np.load(
        io.BytesIO(Folder(spark, path).read_bytes(_ARCHIVE_NAME)), allow_pickle=False
    )

    def build(outline: dict) -> object:
        match outline:
            case {"array": name}:
                return archive[name]
            case {"tuple": members}:
                return tuple(map(build, members))
            case {"part": part, "fields": inside}:
                return _MODEL_CLASSES[part](
                    **{name: build(value) for name, value in inside.items()}
                )
        return outline["plain"]

    model = build(json.loads(archive["outline"].item()))
    if not isinstance(model, kind):
        raise ValueError(
            f"{path} holds a {type(model).__name__}, not a {kind.__name__}"
        )
    return model
