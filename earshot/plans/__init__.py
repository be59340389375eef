"""Batch jobs that read inputs, compose operators, write outputs and log results."""
