"""Forecasting and prediction models. Fitted models are DataFrames and are stored like any table."""
