"""Composed jobs: the historical evaluation, the feature export, the live
rule, and table-reading entry points for every query."""
