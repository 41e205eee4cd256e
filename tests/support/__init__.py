"""Test data builders and comparison helpers shared by the tests."""
