"""Continuous and incremental maintenance of the exposure and injury tables."""
