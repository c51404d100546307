"""Reading the raw order feeds under their declared layout, and storing models."""
