"""Transformations of stacked tables. They take column names as arguments and pass other columns through."""
