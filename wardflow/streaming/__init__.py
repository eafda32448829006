"""Structured Streaming jobs that incrementally update tables as files and messages arrive.

Each job has two entry points. The core function takes a streaming DataFrame from any source and
an output directory, processes the available data, and returns the stored result. Rerunning it with
the same directory resumes from its checkpoint. A wrapper runs it on a table from a data directory.
"""
