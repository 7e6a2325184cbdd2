"""Modelling jobs over archived data: forecasting, risk scoring, clustering, calibration and incident detection."""
