"""Tests for the trendstar library."""
