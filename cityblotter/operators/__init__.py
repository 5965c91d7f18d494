"""Reusable ``DataFrame -> DataFrame`` operators. None of them knows about a particular feed."""
