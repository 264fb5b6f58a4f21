"""Feed readers (CSV or Parquet, bound by header name) and table writers."""
