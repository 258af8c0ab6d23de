"""Transformations from DataFrames to DataFrames or fitted models, independent of the storage layout.

Unless a docstring says otherwise, a ``ratings``, ``train`` or ``test`` argument has the columns
``user_id``, ``movie_id``, ``rating`` and ``rated_at``, and contains only ratings on the star scale.
"""
