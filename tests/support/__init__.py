"""Test helpers and single-machine reference implementations of the library's algorithms."""
