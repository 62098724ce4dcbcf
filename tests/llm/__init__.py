"""Tests for the corpus operators. All inline texts and addresses are synthetic."""
