"""Reusable DataFrame operators: skew-safe matching, global ranking and reshaping."""
from paytrail.operators.ranking import global_rank
from paytrail.operators.reshape import columns_to_rows

__all__ = ["columns_to_rows", "global_rank"]
