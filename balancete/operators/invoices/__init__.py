"""Type conversion, reports, audits and models for electronic invoices."""
