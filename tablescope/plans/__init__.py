"""Jobs: each function takes (spark, folder) and returns a result DataFrame
with flat, named columns, ready to write or compare."""
