"""Conform upstream extracts to policy records, and inject faults to test the quality gate."""
