"""Column expressions for dates, missing values, forecast error metrics and inventory formulas."""
