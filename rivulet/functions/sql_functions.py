"""SQL functions for queries over stream tables.

``MEL(path, message)`` reads inside a message:

* ``message.payload.a.b`` -- a dotted path into a JSON object payload;
* ``message.inboundProperties.k`` -- the inbound header with key exactly ``k``.

It returns a scalar VARIANT (strings, numbers, booleans); objects, arrays,
JSON null, missing paths and missing headers give NULL, and any other path
prefix raises an error.  Write ``MEL(...)::string`` to compare with text.

The typed helpers ``JSON_STRING``, ``JSON_NUMBER`` and ``JSON_INTEGER`` take
a VARIANT and return the value only when it has that JSON type, so the quoted
number ``"50.50"`` is not a number.

All are SQL functions: Spark inlines them into the plan, folds the path
handling away for a literal path and keeps the work in generated code.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from rivulet.sources.tables import ATTACHMENT, PROPERTY

_PAYLOAD = "message.payload."
_INBOUND = "message.inboundProperties."

_SCALAR = """CASE WHEN schema_of_variant({v}) LIKE 'OBJECT%' OR schema_of_variant({v}) LIKE 'ARRAY%'
  OR schema_of_variant({v}) = 'VOID' THEN NULL ELSE {v} END"""


def message_type_ddl() -> str:
    prop = "ARRAY<STRUCT<key: STRING, value: STRING>>"
    att = "ARRAY<STRUCT<name: STRING, content_type: STRING, data: BINARY>>"
    assert PROPERTY.fieldNames() == ["key", "value"] and ATTACHMENT.fieldNames() == ["name", "content_type", "data"]
    return (f"STRUCT<root_id: STRING, payload: VARIANT, payload_text: STRING, inbound_properties: {prop}, "
            f"outbound_properties: {prop}, inbound_attachments: {att}, outbound_attachments: {att}>")


def register(spark: SparkSession) -> None:
    """Register MEL and the typed JSON helpers as temporary SQL functions."""
    payload_value = f"try_variant_get(message.payload, concat('$.', substr(path, {len(_PAYLOAD) + 1})))"
    header_value = (f"CAST(try_element_at(filter(message.inbound_properties, p -> p.key = substr(path, {len(_INBOUND) + 1})), 1).value"
                    " AS VARIANT)")
    spark.sql(f"""
CREATE OR REPLACE TEMPORARY FUNCTION MEL(path STRING, message {message_type_ddl()})
RETURNS VARIANT
RETURN CASE
  WHEN startswith(path, '{_PAYLOAD}') THEN {_SCALAR.format(v=payload_value)}
  WHEN startswith(path, '{_INBOUND}') THEN {header_value}
  ELSE raise_error(concat('MEL: unsupported path ', path))
END""")
    spark.sql("""
CREATE OR REPLACE TEMPORARY FUNCTION JSON_STRING(v VARIANT) RETURNS STRING
RETURN CASE WHEN schema_of_variant(v) = 'STRING' THEN variant_get(v, '$', 'string') END""")
    spark.sql("""
CREATE OR REPLACE TEMPORARY FUNCTION JSON_NUMBER(v VARIANT) RETURNS DOUBLE
RETURN CASE WHEN schema_of_variant(v) IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT')
  OR schema_of_variant(v) LIKE 'DECIMAL%' THEN variant_get(v, '$', 'double') END""")
    spark.sql("""
CREATE OR REPLACE TEMPORARY FUNCTION JSON_INTEGER(v VARIANT) RETURNS BIGINT
RETURN CASE WHEN schema_of_variant(v) IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT')
  THEN variant_get(v, '$', 'bigint') END""")
