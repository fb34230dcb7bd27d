"""Spark jobs for training and scoring, and the lightweight estimators that run inside their tasks."""
