"""JSON Schemas compiled into Spark expressions over variant values."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline.llm.documents import bind

SUPPORTED_KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
ANNOTATION_KEYWORDS = {"title", "description", "default", "examples", "$schema"}

# Maps the first character of a serialized JSON value to its type; all other values are numbers.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def find_schema_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Validate a variant value and return its violations as an array of ``keyword at path``. SQL null is always valid.

    Keywords outside :data:`SUPPORTED_KEYWORDS` and :data:`ANNOTATION_KEYWORDS` raise ``ValueError``, so a schema is
    never partially enforced.
    """
    if unsupported := set(schema) - SUPPORTED_KEYWORDS - ANNOTATION_KEYWORDS:
        raise ValueError(
            f"unsupported keywords at {path}: {', '.join(sorted(unsupported))}"
        )
    json_text = F.to_json(value)
    type_map = F.create_map(
        *(F.lit(item) for pair in _TYPE_BY_FIRST_CHAR.items() for item in pair)
    )
    json_type = F.coalesce(type_map[json_text.substr(1, 1)], F.lit("number"))
    number = F.when(json_type == "number", json_text.try_cast("double"))

    failure_conditions = {}
    if "type" in schema:
        types = (
            [schema["type"]]
            if isinstance(schema["type"], str)
            else list(schema["type"])
        )
        failure_conditions["type"] = ~(
            json_type.isin(types)
            | (F.lit("integer" in types) & (number % 1).eqNullSafe(0))
        )
    if "enum" in schema:
        failure_conditions["enum"] = ~json_text.isin(
            [
                F.to_json(F.parse_json(F.lit(json.dumps(option))))
                for option in schema["enum"]
            ]
        )
    if "minimum" in schema:
        failure_conditions["minimum"] = number < schema["minimum"]
    if "maximum" in schema:
        failure_conditions["maximum"] = number > schema["maximum"]

    violations = [
        true_condition_names(
            {
                f"{keyword} at {path}": condition
                for keyword, condition in failure_conditions.items()
            }
        )
    ]
    if "items" in schema:
        items = F.try_variant_get(value, "$", "array<variant>")
        violations.append(
            F.flatten(
                F.transform(
                    items,
                    lambda item: find_schema_violations(
                        item, schema["items"], f"{path}[]"
                    ),
                )
            )
        )
    if schema.keys() & {"properties", "required", "additionalProperties"}:
        members = F.try_variant_get(value, "$", "map<string,variant>")
        violations.append(
            F.when(
                json_type == "object",
                bind(
                    members,
                    lambda bound: _find_property_violations(bound, schema, path),
                ),
            )
        )
    all_violations = F.array_distinct(F.flatten(F.array_compact(F.array(*violations))))
    return F.when(value.isNotNull(), all_violations).otherwise(true_condition_names({}))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose conditions are true."""
    return F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in conditions.items())
        ).cast("array<string>")
    )


def _find_property_violations(members: Column, schema: Mapping, path: str) -> Column:
    properties = schema.get("properties", {})
    additional_schema = schema.get("additionalProperties", True)
    additional_members = F.map_filter(
        members, lambda name, _: ~name.isin(list(properties))
    )
    missing = {
        f"required at {path}.{name}": ~F.map_contains_key(members, name)
        for name in schema.get("required", [])
    }
    violations = [true_condition_names(missing)]
    violations += [
        find_schema_violations(members[name], subschema, f"{path}.{name}")
        for name, subschema in properties.items()
    ]
    if additional_schema is False:
        violations.append(
            true_condition_names(
                {f"additionalProperties at {path}": F.size(additional_members) > 0}
            )
        )
    elif additional_schema is not True:
        violations.append(
            F.flatten(
                F.transform(
                    F.map_values(additional_members),
                    lambda member: find_schema_violations(
                        member, additional_schema, f"{path}.*"
                    ),
                )
            )
        )
    return F.concat(*violations)
