"""Reusable DataFrame operators: de-duplication, numbering, sessions, top-k and running sums."""

from adpulse.operators.dedupe import first_per_key
from adpulse.operators.numbering import dense_number
from adpulse.operators.topk import top_per_group

__all__ = ["first_per_key", "dense_number", "top_per_group"]
