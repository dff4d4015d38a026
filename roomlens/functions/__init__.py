"""Column expressions shared by the plans: parsing, text cleaning and counting."""
