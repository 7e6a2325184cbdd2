"""Reusable DataFrame operators that stay parallel when data is skewed by plate, radar or hour."""
