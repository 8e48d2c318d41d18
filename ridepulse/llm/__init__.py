"""Training-data preparation on Spark: scanning, filtering, deduplicating and encoding text.

Every operator takes a DataFrame with an integer id and a text column, reads
only those columns, and works on whole texts and whole tables. ``jobs`` names
one job per operator over a folder of tables.
"""
