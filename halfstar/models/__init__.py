"""Rating prediction models: training, tuning, evaluation and serving.

Functions here expect valid ratings (see :func:`halfstar.operators.entities.filter_valid_ratings`).
"""
