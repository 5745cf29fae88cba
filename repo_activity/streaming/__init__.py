"""Structured Streaming jobs over landed event files and landed feed pages.

Every job reads a folder as a file stream with a declared schema, keeps its
progress in a checkpoint folder, and writes through ``foreachBatch`` in a
way that a replayed micro-batch overwrites what it wrote before, so a
restart from the checkpoint neither loses nor doubles anything.
"""
