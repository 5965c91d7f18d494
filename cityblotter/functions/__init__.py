"""Column expressions shared by the jobs. Every function returns a native Spark ``Column``."""

from cityblotter.functions.parse import (is_number_text, parse_coordinate, parse_timestamp, blank)
from cityblotter.functions.text import normalize_text, canonical_lower, upper_or_null
from cityblotter.functions.keys import stable_key, legacy_name_hash
