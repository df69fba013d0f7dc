"""JSON serialization for fitted models. Unlike pickle, the format is human-readable and cannot run code on load."""

from __future__ import annotations

import dataclasses
import importlib
import json
from collections.abc import Callable
from functools import partial
from typing import Any

import numpy as np

MAX_INLINED_VALUES = 1 << 16
_PACKAGE_NAME = __name__.partition(".")[0]


def dumps(model: Any, large_arrays: list[np.ndarray] | None = None) -> str:
    """Serialize a nested structure of this library's dataclasses, NumPy arrays and plain JSON values.

    If ``large_arrays`` is provided, large arrays are appended to it and the JSON stores only their indices.
    """
    return json.dumps(model, default=partial(_encode, large_arrays), ensure_ascii=False)


def loads(text: str, large_array: Callable[[int], np.ndarray] | None = None) -> Any:
    """Deserialize the output of ``dumps`` losslessly. ``large_array`` loads an externally stored array by index."""
    return json.loads(text, object_hook=partial(_decode, large_array))


def _encode(large_arrays: list[np.ndarray] | None, value: Any) -> Any:
    if isinstance(value, np.ndarray):
        if (
            large_arrays is not None
            and value.size > MAX_INLINED_VALUES
            and not value.dtype.hasobject
        ):
            large_arrays.append(value)
            return {"$large_array": len(large_arrays) - 1}
        return {
            "$array": value.dtype.name,
            "shape": value.shape,
            "values": value.ravel().tolist(),
        }
    if isinstance(value, np.generic):
        return value.item()
    if dataclasses.is_dataclass(value):
        fields = {
            field.name: getattr(value, field.name)
            for field in dataclasses.fields(value)
        }
        return {"$class": f"{type(value).__module__}.{type(value).__name__}", **fields}
    raise TypeError(f"cannot store a {type(value).__name__}")


def _decode(
    large_array: Callable[[int], np.ndarray] | None, fields: dict[str, Any]
) -> Any:
    if "$large_array" in fields:
        if large_array is None:
            raise ValueError(
                "this model keeps its large arrays in files of their own; load it through its store"
            )
        return large_array(int(fields["$large_array"]))
    if "$array" in fields:
        return np.array(fields["values"], fields["$array"]).reshape(fields["shape"])
    if "$class" not in fields:
        return fields
    module, _, class_name = fields.pop("$class").rpartition(".")
    model_class = (
        getattr(importlib.import_module(module), class_name)
        if module.startswith(f"{_PACKAGE_NAME}.")
        else None
    )
    if not dataclasses.is_dataclass(model_class):
        raise ValueError(f"{module}.{class_name} is not a model of this library")
    return model_class(**fields)
