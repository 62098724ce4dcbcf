"""Resumable pipelines that chain multiple jobs."""
