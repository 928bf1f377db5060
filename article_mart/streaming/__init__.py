"""Structured Streaming jobs over landed export files and the article table.

Every job reads files from a landing folder with a declared schema, keeps its
progress and state in a checkpoint folder, and writes each micro-batch exactly
once, so a stopped job restarted on the same checkpoint neither drops nor
repeats rows.
"""
