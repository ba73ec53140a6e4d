"""Feature preparation, fitting, tuning and evaluation on MLlib."""
