"""Tests for the fundloom package."""
