"""Schema-based JSON parsing in which a type mismatch nulls only the affected value.

``from_json`` is fast but nulls an entire array if one element has the wrong type, so the few documents that
don't match the schema are reparsed one nesting level at a time. Only JSON numbers are accepted as doubles;
numeric strings and booleans, which Spark would coerce, become null. For duplicate keys, the last value is used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, DataType, DoubleType, StringType, StructType

from millrace.functions.columns import let_sql

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'misfit')"

# Each nesting level is parsed as strings, which would make "5" and 5 indistinguishable. All strings, including
# keys, are therefore prefixed with this marker, which no other JSON value starts with.
_STRING_MARKER = "s"
_STRING_BODY = r'((?:[^"\\]++|\\.)*+)'


def parse_json(text: str, schema: str) -> Column:
    """Parse the SQL expression ``text`` as JSON; return null if it is invalid or has trailing content."""
    # Spark stops after the first value. Input that closes the wrapping bracket would give both arrays the same length.
    is_single_value = "json_array_length('[' || json || ']') = 1 AND json_array_length('[' || json || ',0]') = 2"
    fast_path_sql = f"""from_json('{{"value":' || json || '}}', 'value {schema}, misfit string', {_STRICT_JSON_OPTIONS})"""
    fallback_sql = let_sql(
        "whole",
        f"get({_items(f"'[' || {_mark_strings('json')} || ']'")}, 0)",
        _conform_to_schema("whole", schema),
    )
    parse_sql = let_sql(
        "read", fast_path_sql, f"if(read.misfit IS NULL, read.value, {fallback_sql})"
    )
    return expr(let_sql("json", text, f"if({is_single_value}, {parse_sql}, NULL)"))


def parse_leading_json(text: str, schema: str) -> Column:
    """Parse the JSON array or object at the start of the SQL expression ``text``, ignoring trailing content."""
    return expr(
        let_sql("whole", _mark_strings(text), _conform_to_schema("whole", schema))
    )


def _mark_strings(text: str) -> str:
    return f"""regexp_replace({text}, r'"{_STRING_BODY}"', '"{_STRING_MARKER}$1"')"""


def _items(json_array: str) -> str:
    return f"from_json({json_array}, 'array<string>', {_STRICT_JSON_OPTIONS})"


def _conform_to_schema(fragment: str, schema: str | DataType, depth: int = 0) -> str:
    """Build SQL that parses ``fragment``, a JSON value with marked strings, as ``schema``; mismatches become null."""
    data_type = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    lambda_var = f"level{depth}"
    if isinstance(data_type, ArrayType):
        array_sql = f"transform({_items(fragment)}, {lambda_var} -> {_conform_to_schema(lambda_var, data_type.elementType, depth + 1)})"
        return f"if(startswith({fragment}, '['), {array_sql}, NULL)"
    if isinstance(data_type, StructType):
        fields_ddl = ", ".join(
            f"{_STRING_MARKER}{name} string" for name in data_type.names
        )
        field_exprs = (
            f"'{field.name}', {_conform_to_schema(f'{lambda_var}.{_STRING_MARKER}{field.name}', field.dataType, depth + 1)}"
            for field in data_type
        )
        struct_sql = f"if({lambda_var}.misfit IS NULL, named_struct({', '.join(field_exprs)}), NULL)"
        raw_fields_sql = f"from_json({fragment}, '{fields_ddl}, misfit string', {_STRICT_JSON_OPTIONS})"
        return f"if(startswith({fragment}, '{{'), {let_sql(lambda_var, raw_fields_sql, struct_sql)}, NULL)"
    if isinstance(data_type, StringType):
        unmarked_sql = f"""regexp_replace({fragment}, r'"{_STRING_MARKER}{_STRING_BODY}"', '"$1"')"""
        return f"if(startswith({fragment}, '{_STRING_MARKER}'), substr({fragment}, 2), {unmarked_sql})"
    if isinstance(data_type, DoubleType):
        return f"if({fragment} RLIKE '^-?[0-9]', try_cast({fragment} AS double), NULL)"
    return f"try_cast({fragment} AS {data_type.simpleString()})"
