"""Test data builders and pure Python reference implementations of the library's rules."""
