"""The jobs, grouped by subject; each is a function of (spark, tables folder) returning a lazy DataFrame."""
