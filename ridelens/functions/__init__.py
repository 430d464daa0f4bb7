"""Column expressions shared by the jobs."""

from ridelens.functions.keys import entity_keys, entity_order, encoded_keys
from ridelens.functions.text import matches_any, fold_spelling
from ridelens.functions.timeutil import seconds_between, gap_minute
from ridelens.functions.hashing import record_text, row_hash

__all__ = [
    "entity_keys",
    "entity_order",
    "encoded_keys",
    "matches_any",
    "fold_spelling",
    "seconds_between",
    "gap_minute",
    "record_text",
    "row_hash",
]
