"""Prediction, forecasting and clustering models trained on the trending lists.

Models that take a `cutoff` train on data before that date and predict for debuts on or after it.
"""
