"""Tests for the corpus operators. All inline texts and pages are synthetic test data."""
