"""Operators for extracting and validating expense documents and maintaining the register."""
