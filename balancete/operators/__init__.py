"""DataFrame-to-DataFrame transformations.

Top-level modules provide general-purpose operators that stay parallel under heavy data skew.
Subpackages contain the business logic for each domain.
"""
