"""Column expressions shared by the feeds, the star, the reports and the models."""
