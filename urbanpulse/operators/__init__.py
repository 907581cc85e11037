"""Dataset-independent DataFrame operators used by the analyses."""

from urbanpulse.operators.aggregates import (
    approx_unique, argmax_by, count_by, count_rows, mean_by,
    row_copies, sum_by, unique_values_by,
)
from urbanpulse.operators.filters import filter_day, filter_months
from urbanpulse.operators.joins import join_probes, probe_instants, semi_join_probes
from urbanpulse.operators.ordering import by_measure_order, sort_by_measure, top_n
from urbanpulse.operators.sequences import (
    chain_spells, chain_starts, gap_to_previous, top_with_ties,
)

__all__ = [
    "approx_unique", "argmax_by", "by_measure_order", "chain_spells", "chain_starts",
    "count_by", "count_rows", "filter_day", "filter_months", "gap_to_previous", "join_probes", "mean_by", "probe_instants",
    "row_copies", "semi_join_probes", "sort_by_measure", "sum_by", "top_n",
    "top_with_ties", "unique_values_by",
]
