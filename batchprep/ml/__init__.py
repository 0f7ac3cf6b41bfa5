"""Fraud scoring of the bank feed with Spark ML."""
