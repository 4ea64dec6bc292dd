"""Input schemas and readers."""

from cohortlens.sources.tables import (
    CONVERSIONS,
    CONVERSIONS_SCHEMA,
    ORDERS,
    ORDERS_SCHEMA,
    SCHEMAS,
    SPEND,
    SPEND_SCHEMA,
    TARGETS,
    TARGETS_SCHEMA,
    Inputs,
    SchemaMismatch,
    load_inputs,
    read_table,
    scan_conversions,
    scan_orders,
    scan_spend,
    scan_targets,
    table_path,
    validate_schema,
)

__all__ = [
    "CONVERSIONS",
    "CONVERSIONS_SCHEMA",
    "ORDERS",
    "ORDERS_SCHEMA",
    "SCHEMAS",
    "SPEND",
    "SPEND_SCHEMA",
    "TARGETS",
    "TARGETS_SCHEMA",
    "Inputs",
    "SchemaMismatch",
    "load_inputs",
    "read_table",
    "scan_conversions",
    "scan_orders",
    "scan_spend",
    "scan_targets",
    "table_path",
    "validate_schema",
]
