"""Tests for the corpus operators. All texts, labels and URLs defined here are synthetic."""
