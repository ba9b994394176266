"""Column-expression helpers built from Spark's built-in functions (JVM side, codegen friendly)."""

from adpulse.functions.text import fold, join_parts, strip_ws, second_part
from adpulse.functions.numeric import ratio, round_ratio, to_dec
from adpulse.functions.timefn import round_to_second, whole_seconds_between, interval_seconds

__all__ = [
    "fold", "join_parts", "strip_ws", "second_part",
    "ratio", "round_ratio", "to_dec",
    "round_to_second", "whole_seconds_between", "interval_seconds",
]
