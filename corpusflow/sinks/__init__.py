"""Writers: stored tables, CSV reports and EPUB book files."""
