"""Restartable jobs that read from and write to a workspace."""
