"""Structured Streaming jobs over a landing folder of message files.

They reuse the batch operators unchanged; each sink is checkpointed, so a
stopped query resumes where it left off and every message is reflected once.
"""
