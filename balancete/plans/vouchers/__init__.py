"""Jobs that load HR workbooks and calculate meal vouchers."""
