"""Cleaning specs: which files to read, how to clean them and where to write."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

import yaml
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pulcro.functions.patterns import delete_pattern, remove_pattern
from pulcro.functions.registry import BUILT_IN, Registry, Step, Transform
from pulcro.functions.text import is_missing
from pulcro.operators.mapping import Field, validate_step_chains
from pulcro.operators.schema import with_declared_types
from pulcro.sinks.formats import XlsxFormat

log = logging.getLogger(__name__)

DUPLICATE_ACTIONS = ("keep_latest", "drop", "mark")


class SpecError(ValueError):
    """Raised for an invalid spec, before any input is read."""


@dataclass(frozen=True)
class DuplicateRule:
    """How to handle rows within a file that have the same value in the ``key`` field."""

    key: str
    action: str
    latest_by: str | None = None


@dataclass(frozen=True)
class Rules:
    """How rows are cleaned: derive ``fields``, handle ``duplicates``, then enforce ``allowed_values``."""

    fields: tuple[Field, ...]
    duplicates: DuplicateRule | None = None
    allowed_values: Mapping[str, tuple[Any, ...]] = field(default_factory=dict)
    schema: Mapping[str, str] = field(default_factory=dict)
    fill_with_null: bool = False

    @property
    def names(self) -> list[str]:
        """The field names, in output order."""
        return [field.name for field in self.fields]

    def only(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields, for jobs that need only a subset."""
        return tuple(field for field in self.fields if field.name in names)

    def legacy(self) -> Rules:
        """Return a copy that uses the legacy ``remove_pattern``, which does not normalize whitespace."""
        legacy_transform = Transform(delete_pattern, "text")

        def to_legacy(step: Step) -> Step:
            return (
                replace(step, transform=legacy_transform)
                if step.transform.function is remove_pattern
                else step
            )

        return replace(
            self,
            fields=tuple(
                replace(f, steps=tuple(map(to_legacy, f.steps))) for f in self.fields
            ),
        )

    def typed(self) -> Rules:
        """Return a copy that applies ``schema`` and ``fill_with_null``, which are ignored by default."""
        fields = with_declared_types(self.fields, self.schema)
        if self.fill_with_null:
            fields = tuple(
                replace(f, steps=(_MISSING_TO_NULL, *f.steps)) for f in fields
            )
        return replace(self, fields=fields)

    def by_position(self) -> Rules:
        """Return the rules with positional names ``source_<n>`` and ``field_<n>``, so any header text is safe."""
        field_aliases = {name: f"field_{i}" for i, name in enumerate(self.names)}
        source_aliases = {header: name for name, header in self.sources().items()}
        rule = self.duplicates
        return Rules(
            tuple(
                Field(field_aliases[f.name], source_aliases[f.source], f.steps)
                for f in self.fields
            ),
            rule
            and DuplicateRule(
                field_aliases[rule.key], rule.action, field_aliases.get(rule.latest_by)
            ),
            {
                field_aliases[name]: values
                for name, values in self.allowed_values.items()
                if name in field_aliases
            },
        )

    def sources(self) -> dict[str, str]:
        """Map each source column of :meth:`by_position` to its original header."""
        return {
            f"source_{i}": header
            for i, header in enumerate(dict.fromkeys(f.source for f in self.fields))
        }

    def check(self, spark: SparkSession) -> None:
        """Raise :class:`SpecError` for an invalid pattern, format or other parameter value. Reads no data."""
        try:
            validate_step_chains(spark, self.by_position().fields)
        except Exception as error:
            # Transforms may be user-defined, so invalid parameters can raise any exception type.
            raise SpecError(str(error) or type(error).__name__) from error


def _missing_to_null(value: Column) -> Column:
    return F.when(~is_missing(value.cast("string")), value)


_MISSING_TO_NULL = Step("fill_with_null", Transform(_missing_to_null))


@dataclass(frozen=True)
class Output:
    """Output location and format. Without ``dir``, each cleaned file is written next to its input."""

    dir: str | None = None
    format: str = "xlsx"
    suffix: str = "_clean"
    sheet_name: str = "Sheet1"

    def __post_init__(self) -> None:
        if self.format == XlsxFormat.extension:
            try:
                XlsxFormat(self.sheet_name)
            except ValueError as error:
                raise SpecError(str(error)) from error


@dataclass(frozen=True)
class Spec:
    """The complete configuration of a cleaning job."""

    input_files: tuple[str, ...]
    rules: Rules
    output: Output = Output()

    def __post_init__(self) -> None:
        if not self.input_files:
            raise SpecError("the spec has no input_files")


def parse_spec(
    spec: Spec | Mapping[str, Any] | str, registry: Registry = BUILT_IN
) -> Spec:
    """Parse YAML text, or the equivalent dictionary, into a :class:`Spec`."""
    if isinstance(spec, Spec):
        return spec
    try:
        document = yaml.safe_load(spec) if isinstance(spec, str) else spec
    except (yaml.YAMLError, ValueError, RecursionError) as error:
        raise SpecError(f"invalid YAML: {error}") from error
    document = _parse_section(document, "the spec", required=True)
    output = _parse_section(document.get("output"), "output", required=True)
    settings = {
        name: str(output[name])
        for name in vars(Output())
        if output.get(name) is not None
    }
    input_files = tuple(
        map(str, _parse_list(document.get("input_files"), "input_files"))
    )
    return Spec(input_files, parse_rules(document, registry), Output(**settings))


def parse_rules(document: Mapping[str, Any], registry: Registry = BUILT_IN) -> Rules:
    """Parse the ``mappings``, ``quality`` and ``schema`` sections of a spec."""
    mappings = _parse_section(document.get("mappings"), "mappings")
    if not mappings:
        raise SpecError("the spec has no mappings")
    fields = {
        str(name): _parse_field(str(name), rule, registry)
        for name, rule in mappings.items()
    }
    quality = _parse_section(document.get("quality"), "quality")
    allowed = _parse_section(quality.get("allowed_values"), "allowed_values")
    for name in map(str, allowed.keys() - mappings.keys()):
        log.warning("allowed_values names %r, which is not a mapped field", name)
    return Rules(
        fields=tuple(fields.values()),
        duplicates=_parse_duplicate_rule(
            _parse_section(quality.get("duplicates"), "duplicates"), fields
        ),
        allowed_values={
            str(name): tuple(_parse_list(values, f"the list for {name}"))
            for name, values in allowed.items()
        },
        schema={
            str(name): str(dtype)
            for name, dtype in _parse_optional_section(document.get("schema")).items()
        },
        fill_with_null=bool(
            _parse_optional_section(quality.get("null_handling")).get("fill_with_null")
        ),
    )


def _parse_field(name: str, rule: Any, registry: Registry) -> Field:
    rule = _parse_section(rule, f"mapping {name!r}")
    if rule.get("source") is None:
        raise SpecError(f"mapping {name!r} has no source")
    steps = []
    for step_config in _parse_list(
        rule.get("transforms"), f"the transforms of {name!r}"
    ):
        params = {
            str(key): value
            for key, value in _parse_section(
                step_config, f"a transform of {name!r}"
            ).items()
        }
        try:
            steps.append(registry.step(str(params.pop("name", "")), **params))
        except ValueError as error:
            raise SpecError(f"mapping {name!r}: {error}") from error
    return Field(name, str(rule["source"]), tuple(steps))


def _parse_duplicate_rule(
    section: Mapping[str, Any], fields: Mapping[str, Field]
) -> DuplicateRule | None:
    key, action, latest_by = (
        str(section.get(name)) for name in ("key", "action", "latest_by")
    )
    if (
        key in fields
        and action in DUPLICATE_ACTIONS
        and (action != "keep_latest" or latest_by in fields)
    ):
        return DuplicateRule(
            key, action, latest_by if action == "keep_latest" else None
        )
    if section:
        log.warning(
            "the duplicates rule does nothing, as it names an unknown action or field: %s",
            dict(section),
        )
    return None


def _parse_section(value: Any, label: str, required: bool = False) -> Mapping[Any, Any]:
    if value is None and not required:
        return {}
    if not isinstance(value, Mapping):
        raise SpecError(f"{label} is missing or is not a set of keys and values")
    return value


def _parse_optional_section(value: Any) -> Mapping[Any, Any]:
    """Parse an opt-in section, ignoring non-mapping values so it cannot invalidate the spec."""
    return value if isinstance(value, Mapping) else {}


def _parse_list(value: Any, label: str) -> list[Any]:
    if not isinstance(value, (list, tuple, type(None))):
        raise SpecError(f"{label} must be a list")
    return list(value or ())
