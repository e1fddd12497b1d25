"""Jobs: each turns input layers into a result table."""
