"""Test helpers: synthetic data, pure Python reference implementations of the jobs, and row comparison."""
