"""Save and load fitted models, so new corpora can be scored without labels or retraining.

A model is stored as a Parquet table with one row per array, on any storage Spark can access.
Nothing is pickled, so loading a model cannot execute arbitrary code.
"""

import inspect
import io
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from indicator_mart.sources.tables import create_inline_table

Model = TypeVar("Model")

_SCHEMA = StructType().add("name", "string").add("array", "binary")


def save_model(spark: SparkSession, model: object, folder: str) -> None:
    """Write a ``ByteNetwork`` or a ``LanguageModel`` to a new folder."""
    rows = [
        (name, _to_npy_bytes(getattr(model, name))) for name in _fields(type(model))
    ]
    create_inline_table(spark, rows, _SCHEMA).coalesce(1).write.parquet(folder)


def load_model(spark: SparkSession, model_cls: type[Model], folder: str) -> Model:
    """Load a saved model. Raise ValueError if the stored fields do not match ``model_cls``."""
    fields = _fields(model_cls)
    stored_arrays = dict(
        spark.read.schema(_SCHEMA).parquet(folder).take(len(fields) + 1)
    )
    if stored_arrays.keys() != set(fields):
        raise ValueError(f"{folder} holds no {model_cls.__name__}")
    return model_cls(
        **{name: np.load(io.BytesIO(array)) for name, array in stored_arrays.items()}
    )


def _fields(model_cls: type) -> list[str]:
    return list(inspect.signature(model_cls).parameters)


def _to_npy_bytes(values) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, values, allow_pickle=False)
    return buffer.getvalue()
