"""Registry of transforms that a cleaning spec can reference by name."""

from __future__ import annotations

import inspect
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any, Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from pulcro.functions import casts, charsets, dates, paths, patterns, text
from pulcro.functions.date_formats import parse_with_format
from pulcro.functions.free_dates import parse_free_form, parse_iso

log = logging.getLogger(__name__)

_DATETIME_TYPES = (TimestampType, TimestampNTZType, DateType)
_PRIMITIVE_TYPES = {"str", "int", "float", "bool", "None"}


@dataclass(frozen=True)
class Transform:
    """A function that takes a column and keyword parameters and returns a column.

    ``takes`` selects its positional arguments: the unchanged column (``value``), the column cast to
    string (``text``), or the column followed by its Spark data type (``typed``).
    """

    function: Callable[..., Column]
    takes: Literal["value", "text", "typed"] = "value"


@dataclass(frozen=True)
class Step:
    """A single transform call in a chain, with its parameters."""

    name: str
    transform: Transform
    params: Mapping[str, Any] = field(default_factory=dict, hash=False)

    @property
    def infers_date_layout(self) -> bool:
        """Whether the step infers the layout from each file's first date, and so depends on other rows."""
        has_explicit_format = self.params.get("format") is not None or self.params.get(
            "day_first"
        )
        return self.transform.function is to_datetime and not has_explicit_format

    def apply(self, value: Column, dtype: DataType) -> Column:
        """Apply the step to the column ``value`` of type ``dtype``."""
        match self.transform.takes:
            case "text":
                return self.transform.function(
                    casts.to_text(value, dtype), **self.params
                )
            case "typed":
                return self.transform.function(value, dtype, **self.params)
        return self.transform.function(value, **self.params)


@dataclass(frozen=True)
class Registry:
    """An immutable set of named transforms."""

    transforms: Mapping[str, Transform]

    def with_transform(
        self,
        name: str,
        function: Callable[..., Column],
        takes: Literal["value", "text", "typed"] = "value",
    ) -> Registry:
        """Return a new registry with ``function`` registered as ``name``. Duplicate names raise ``ValueError``."""
        if name in self.transforms:
            raise ValueError(f"transform {name!r} is already registered")
        return Registry({**self.transforms, name: Transform(function, takes)})

    def step(self, name: str, /, **params: Any) -> Step:
        """Build a step for the transform ``name``. Unknown names and invalid parameters raise ``ValueError``."""
        if name not in self.transforms:
            raise ValueError(f"unknown transform {name!r}")
        transform = self.transforms[name]
        placeholder_args = [None, None] if transform.takes == "typed" else [None]
        try:
            inspect.signature(transform.function).bind(*placeholder_args, **params)
        except TypeError as error:
            raise ValueError(f"transform {name!r}: {error}") from error
        for key, value in params.items():
            _check_type(
                name, inspect.signature(transform.function).parameters.get(key), value
            )
        return Step(name, transform, params)


def _check_type(
    transform_name: str, parameter: inspect.Parameter | None, value: Any
) -> None:
    """Validate a value against its parameter's annotation, if that lists only primitive types a spec can express."""
    annotation = parameter and getattr(
        parameter.annotation, "__name__", str(parameter.annotation)
    )
    allowed_types = set((annotation or "").split(" | "))
    actual_type = "None" if value is None else type(value).__name__
    is_coercible_int = actual_type == "int" and (
        "float" in allowed_types or "bool" in allowed_types and value in (0, 1)
    )
    if (
        allowed_types <= _PRIMITIVE_TYPES
        and actual_type not in allowed_types
        and not is_coercible_int
    ):
        raise ValueError(
            f"transform {transform_name!r}: {parameter.name} must be {annotation}, not {value!r}"
        )


def to_datetime(
    value: Column, dtype: DataType, format: str | None = None, day_first: bool = False
) -> Column:
    """Parse dates with a ``strptime`` format, as ``ISO8601``, per value (``mixed``) or in any layout (``free-form``).

    ``day_first`` disambiguates dates like ``05/07/2025`` in the last two modes, and implies ``mixed`` without a format.
    If neither is set, a mapping infers the layout from each file's first date; see :func:`make_date_layout_step`.
    """
    if isinstance(dtype, _DATETIME_TYPES):
        return value.cast("timestamp_ntz")
    date_str = casts.to_text(value, dtype)
    match format:
        case None | "mixed":
            return dates.parse_mixed(date_str, bool(day_first))
        case "free-form":
            return parse_free_form(date_str, bool(day_first))
        case "ISO8601":
            return parse_iso(date_str)
    return parse_with_format(date_str, format)


def make_date_layout_step(layout: str) -> Step:
    """Build the step that replaces ``to_datetime`` once the column ``layout`` holds each file's date layout."""
    return Step(
        "to_datetime", Transform(_to_datetime_in_layout, "typed"), {"layout": layout}
    )


def _to_datetime_in_layout(value: Column, dtype: DataType, layout: str) -> Column:
    return (
        dates.parse_in_layout(value, layout)
        if isinstance(dtype, StringType)
        else to_datetime(value, dtype)
    )


def to_isoformat(value: Column, dtype: DataType) -> Column:
    """Format dates as ``YYYY-MM-DD HH:MM:SS``."""
    return dates.iso_text(to_datetime(value, dtype))


def cast_type(value: Column, dtype: DataType, to: str = "string") -> Column:
    """Cast to ``string``, ``int`` or ``float``. Values that cannot be cast become null."""
    converters = {
        "string": lambda col: col,
        "int": casts.to_int,
        "float": casts.to_float,
    }
    if to not in converters:
        log.warning("cast_type leaves values unchanged: unknown type %r", to)
        return value
    return converters[to](casts.to_text(value, dtype))


def reencode(
    value: Column, dtype: DataType, from_enc: str = "utf-16", to_enc: str = "utf-8"
) -> Column:
    """Drop characters that ``to_enc`` cannot encode. Binary values are first decoded with ``from_enc``."""
    if isinstance(dtype, BinaryType):
        return charsets.restrict_charset(
            charsets.decode_bytes(value, F.lit(from_enc), [from_enc]), to_enc
        )
    return charsets.restrict_charset(casts.to_text(value, dtype), to_enc)


BUILT_IN = Registry(
    {
        "normalize_text": Transform(text.normalize_text, "text"),
        "remove_pattern": Transform(patterns.remove_pattern, "text"),
        "regex_extract": Transform(patterns.regex_extract, "text"),
        "to_datetime": Transform(to_datetime, "typed"),
        "to_isoformat": Transform(to_isoformat, "typed"),
        "trim": Transform(text.strip, "text"),
        "cast_type": Transform(cast_type, "typed"),
        "strip_leading_zeros": Transform(text.strip_leading_zeros, "text"),
        "split_by": Transform(paths.split_by, "text"),
        "split_by_rest": Transform(paths.split_by_rest, "text"),
        "reencode": Transform(reencode, "typed"),
    }
)
