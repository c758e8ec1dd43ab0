"""DataFrame operators: flattening, exploding, cleaning and feed presets."""

from feedload.operators.reshape import (
    FlattenCollisionError,
    apply_chain,
    declare_string_width,
    drop_columns,
    explode_records,
    fill_null_strings,
    flatten_leaf,
    flatten_prefixed,
    relax_nullability,
    stringify_arrays,
)
from feedload.operators.presets import (
    PRESETS,
    normalize_email_events,
    normalize_reader_events,
    normalize_tracking_events,
    preset_chain,
)

__all__ = [
    "FlattenCollisionError",
    "PRESETS",
    "apply_chain",
    "declare_string_width",
    "drop_columns",
    "explode_records",
    "fill_null_strings",
    "flatten_leaf",
    "flatten_prefixed",
    "normalize_email_events",
    "normalize_reader_events",
    "normalize_tracking_events",
    "preset_chain",
    "relax_nullability",
    "stringify_arrays",
]
