"""Relational building blocks: plain ``DataFrame -> DataFrame`` functions."""
