"""Tests for the lakeferry library."""
