"""Column expressions for the ad-log business rules."""
