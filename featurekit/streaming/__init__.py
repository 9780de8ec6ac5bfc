"""Structured Streaming jobs that incrementally update features and scores as files arrive.

The jobs use no watermarks, so late rows are never dropped. Each stores its checkpoint and output
under one directory, and resumes from there without losing or duplicating rows.
"""
