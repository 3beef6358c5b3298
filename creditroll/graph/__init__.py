"""Iterative algorithms on the credit graph of people and titles."""
