"""Jobs over the billing tables: each function takes a session and the folder holding the tables."""
