"""Web archives: `archive` writes pages as WARC files, and `index` reads them into one sorted capture index."""
