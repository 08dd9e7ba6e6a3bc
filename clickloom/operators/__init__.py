"""Skew-resistant relational operators that keep partitions balanced when there are hot keys."""
