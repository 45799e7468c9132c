"""Joins, sorting and model fitting that stay parallel under data skew."""
