"""Experiment analysis operators, implemented as DataFrame transformations.

Most operators take the *user fact* table (see :mod:`liftgate.operators.population`) and grouping
``keys``, so that one job evaluates any number of experiments.
"""
