"""Exceptions raised by the library."""

from __future__ import annotations


class CannotOpenError(OSError):
    """An input is missing or cannot be read."""

    def __init__(self, path: str) -> None:
        super().__init__(f"Cannot open file {path}")
        self.path = path


class NetworkFormatError(ValueError):
    """A network file is malformed. ``line_no`` is None for file-level errors."""

    def __init__(self, code: str, message: str, line_no: int | None = None) -> None:
        location = "" if line_no is None else f" at line {line_no}"
        super().__init__(f"{code}{location}: {message}")
        self.code = code
        self.line_no = line_no


class StoredGraphError(ValueError):
    """A manifest is incomplete, or a stored graph table is missing required columns."""


class ConvergenceError(ArithmeticError):
    """An algorithm hit its iteration limit before converging to the requested tolerance."""
