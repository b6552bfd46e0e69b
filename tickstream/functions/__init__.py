"""Column expressions: symbol spelling, price cleaning and time formatting.

Every helper returns a built-in Spark ``Column`` so it stays inside whole-stage codegen.
"""

from tickstream.functions.prices import clip_abs, direction, nan_to_null, pct_change, zero_if_missing
from tickstream.functions.times import (
    floor_time,
    local_offset_text,
    parse_offset_time,
    wall_clock_text,
)

__all__ = [
    "clip_abs",
    "direction",
    "floor_time",
    "local_offset_text",
    "nan_to_null",
    "parse_offset_time",
    "pct_change",
    "wall_clock_text",
    "zero_if_missing",
]
