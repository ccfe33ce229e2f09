"""Reusable DataFrame operators built from Spark's own relational operators."""

from tillroll.operators.combinations import combinations_of_three, combinations_of_two
from tillroll.operators.ranking import top_k, top_ties
from tillroll.operators.sequence import distinct_history, with_next
from tillroll.operators.shares import share_of_group

__all__ = [
    "combinations_of_three",
    "combinations_of_two",
    "distinct_history",
    "share_of_group",
    "top_k",
    "top_ties",
    "with_next",
]
