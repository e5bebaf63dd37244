"""Forecasting models: global boosted trees and a per-series trend and seasonality model."""
