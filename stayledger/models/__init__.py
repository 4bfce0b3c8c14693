"""Forecasting, scoring and segmentation models trained on the stored tables."""
