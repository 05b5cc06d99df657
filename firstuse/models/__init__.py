"""Spark ML models and supporting estimators.

They are trained on *examples*: rows with a unique ``id``, a ``label`` and an array of ``features``.
"""
