"""Reusable DataFrame operators: record versions, activity joins, ranking,
quantiles and outlier detection."""
