"""Change plans for the mirror and the warehouse, as DataFrames that can be inspected before they are applied."""
