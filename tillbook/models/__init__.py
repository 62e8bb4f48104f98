"""Fitted models that detect data quality issues missed by static rules."""
