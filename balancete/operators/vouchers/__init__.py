"""Meal vouchers (vale-refeição): build the roster of eligible employees from HR workbooks."""
