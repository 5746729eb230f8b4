"""Test data builders and result comparison helpers."""
