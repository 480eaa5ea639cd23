"""Table-level operators of the import: DataFrame in, DataFrame out."""
