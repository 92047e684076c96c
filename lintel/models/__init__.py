"""Fitting, tuning, saving and applying regression models."""
