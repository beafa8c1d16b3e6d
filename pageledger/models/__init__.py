"""Imputation and forecasting models for the page table. Training and prediction both run on the cluster."""
