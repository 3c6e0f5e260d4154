"""Column expressions shared by the jobs (text preparation, cleanup, HTML, EPUB)."""
