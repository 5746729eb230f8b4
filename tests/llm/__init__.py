"""Tests for the corpus operators. All texts, names, numbers and keys are synthetic."""
