"""Tests for the training text preprocessing operators."""
