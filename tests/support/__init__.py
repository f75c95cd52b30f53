"""Test helpers: pure-Python codecs, brute-force reference implementations and synthetic tables."""
