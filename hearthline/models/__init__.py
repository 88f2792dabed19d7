"""Prediction, forecasting, clustering and suggestion models trained on the extracts."""
