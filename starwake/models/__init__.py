"""Fitted models: regressions, forecasts, classifiers, clusters and recommendations."""
