"""Jobs that load electronic invoices and report on them."""
