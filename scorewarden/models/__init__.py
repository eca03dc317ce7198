"""Fraud models: scoring, explanation, training and persistence.

Every model has a ``scaler`` and three methods:

- ``score(df, *keep)`` returns the ``keep`` columns and ``proba``;
- ``explain(df, background, *keep)`` also returns the ``contributions`` array, in feature order;
- ``scoring_function()`` returns a function that scores a matrix of model inputs, for use inside tasks.
"""
