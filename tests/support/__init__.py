"""Shared test utilities: edge-case input tables, pure-Python reference jobs and comparison helpers."""
