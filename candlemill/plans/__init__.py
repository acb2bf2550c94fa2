"""Restartable batch jobs that apply the operators to the warehouse tables."""
