"""Tests for the corpus operators. All texts, pages and personal data here are synthetic."""
