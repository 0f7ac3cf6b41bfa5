"""Parquet writers: overwrite, create-only and row-capped."""

from .parquet import OutputHoldsInputError, replace_partitions, write_parquet

__all__ = ["write_parquet", "replace_partitions", "OutputHoldsInputError"]
