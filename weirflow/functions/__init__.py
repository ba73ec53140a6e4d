"""Column expressions whose results are independent of the session time zone and ANSI mode."""
