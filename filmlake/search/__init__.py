"""Full-text search over the catalogue, implemented as joins on a documents table and a postings table."""
