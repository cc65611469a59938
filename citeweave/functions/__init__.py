"""Column functions: name keys and agreement, identifiers, abstracts, arrays, vectors, dates and SQL registration."""
