"""Regulatory reporting: risk-weighted exposure, capital and record retention."""
