"""Reading tables and rows, and writing results: overwrite, append, staged rewrite in place, named tables, previews."""
