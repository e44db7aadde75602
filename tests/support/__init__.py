"""Test helpers: input builders, naive reference implementations and result assertions."""
