"""Structured Streaming jobs that incrementally update a stored result as new files arrive.

These jobs use no watermarks, so late records are never dropped and the result always matches
that of the equivalent batch job over all data received so far.
"""
