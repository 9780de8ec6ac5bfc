"""Fit, validate and explain regression models. Tree models are trained with MLlib."""
