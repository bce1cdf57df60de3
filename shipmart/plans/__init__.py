"""Runnable jobs: each reads a source folder and composes operators into one plan."""
