"""Forecasts, risk scores and usage profiles."""
