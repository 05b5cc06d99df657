"""Exact, distributed evaluation of model scores.

The operators take *scored rows*: a ``score`` in [0, 1], a binary ``label`` and, when individual
rows are ranked, an ``id`` that breaks ties. Grouping columns evaluate each group separately.
"""
