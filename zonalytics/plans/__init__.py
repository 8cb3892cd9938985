"""Composed jobs: the analysis plan and the runnable query functions."""
