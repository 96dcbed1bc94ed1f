"""Staged models and the jobs that read a data folder of raw tables."""
