"""Declared schemas of the old-version snapshot tables.

Tables are read with these schemas, never with an inferred one, so a type
change in an export fails loudly instead of flowing on silently.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: Texts by language code.
TRANSLATED = T.MapType(T.StringType(), T.StringType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


L, S, B, I, D, TS = T.LongType(), T.StringType(), T.BooleanType(), T.IntegerType(), T.DateType(), T.TimestampNTZType()

SNAPSHOT_SCHEMAS: dict[str, T.StructType] = {
    "tenants": _struct(("id", L), ("name", S), ("parent_id", L), ("currency", S), ("active", B), ("create_date", TS)),
    "code_catalog": _struct(("id", L), ("code", S), ("name", S), ("active", B)),
    "users": _struct(
        ("id", L), ("login", S), ("person_id", L), ("tenant_id", L), ("external", B), ("active", B),
        ("template", B), ("lang", S), ("group_ids", T.ArrayType(L)), ("create_date", TS),
    ),
    "folders": _struct(
        ("id", L), ("name", TRANSLATED), ("parent_id", L), ("tenant_id", L), ("owner_id", L), ("active", B),
        ("own_only_read", B), ("own_only_write", B), ("description", S), ("sequence", I), ("create_date", TS),
    ),
    "group_grants": _struct(("folder_id", L), ("group_id", L), ("role", S)),
    "files": _struct(
        ("id", L), ("name", S), ("type", S), ("folder_id", L), ("owner_id", L), ("tenant_id", L), ("url", S),
        ("access_token", S), ("file_size", L), ("active", B), ("res_entity", S), ("res_id", L), ("create_date", TS),
    ),
    "products": _struct(
        ("id", L), ("code", S), ("name", TRANSLATED), ("tenant_id", L), ("category_id", L), ("active", B),
        ("catalog_code", S), ("lead_days", I), ("list_price", T.DecimalType(12, 2)), ("weight", T.DoubleType()),
        ("create_date", TS),
    ),
    "properties": _struct(
        ("id", L), ("field", S), ("entity", S), ("record_ref", S), ("tenant_id", L), ("value_type", S),
        ("value_integer", L), ("value_float", T.DoubleType()), ("value_text", S), ("value_datetime", TS),
        ("value_reference", S), ("create_date", TS),
    ),
    "contracts": _struct(
        ("id", L), ("employee_id", L), ("tenant_id", L), ("name", S), ("state", S), ("date_start", D),
        ("date_end", D), ("wage", T.DecimalType(12, 2)), ("rate", T.DecimalType(9, 4)), ("basis", S),
        ("loading", T.DecimalType(9, 4)), ("structure_code", S), ("active", B), ("create_date", TS),
    ),
    "messages": _struct(
        ("id", L), ("entity", S), ("row_id", L), ("author_id", L), ("message_type", S), ("date", TS),
        ("body", S), ("internal", B),
    ),
    "attachments": _struct(
        ("id", L), ("entity", S), ("field", S), ("row_id", L), ("name", S), ("mimetype", S),
        ("content", T.BinaryType()), ("checksum", S), ("create_date", TS),
    ),
    "registry": _struct(
        ("namespace", S), ("name", S), ("entity", S), ("row_id", L), ("pinned", B), ("create_date", TS),
    ),
}

# Further tables that single jobs read; a snapshot may come without them.
EXTRA_SCHEMAS: dict[str, T.StructType] = {
    "pay_structures": _struct(("id", L), ("code", S), ("name", S), ("active", B), ("create_date", TS)),
    "pay_rules": _struct(("id", L), ("structure_id", L), ("code", S), ("active", B), ("create_date", TS)),
    "person_access": _struct(("kind", S), ("doc_id", L), ("person_id", L), ("role", S)),
}

# Tables a later release may add; a step that needs one is skipped while it is absent.
OPTIONAL_SCHEMAS: dict[str, T.StructType] = {
    "tags": _struct(("id", L), ("name", TRANSLATED)),
}

REGISTRY_COLUMNS = ["namespace", "name", "entity", "row_id", "pinned"]
